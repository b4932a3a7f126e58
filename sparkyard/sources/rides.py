"""Taxi ride and fare events: typed views, CSV message codecs and control lines.

Rides are START/END events sharing a ``ride_id``; the event's own time is the
pickup for START and the drop-off for END. Times are UTC instants and are
written as ``yyyy-MM-dd HH:mm:ss`` in UTC (the session time zone is UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from sparkyard.functions.times import ride_event_time
from sparkyard.sources.tables import project_once

RIDE_COLUMNS = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
                "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls",
                "total_fare"]
COORDS = ["start_lon", "start_lat", "end_lon", "end_lat"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"


# ---------------------------------------------------------------- typed views

def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", ride_event_time())


def arrival_order(df: DataFrame, keys: list[str], arrival: str = "ingest_time") -> list[Column]:
    """Sort order that :func:`earliest_per_key` resolves: arrival time, then
    each remaining column ascending with nulls last (a complete copy of a
    repeated delivery wins a tie with one that lost a value)."""
    others = [c for c in df.columns if c not in keys and c != arrival]
    return [F.col(arrival).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]


def earliest_per_key(df: DataFrame, keys: list[str], arrival: str = "ingest_time") -> DataFrame:
    """One row per key: the one that arrived first; ties on the arrival
    time go to the first row in :func:`arrival_order`.

    A grouped ``min`` of a struct led by the arrival time, with a null flag
    before every column so nulls sort last; it aggregates partially before
    the shuffle, so repeated deliveries shrink map-side."""
    others = [c for c in df.columns if c not in keys and c != arrival]
    fields = [F.col(arrival).isNull().alias("_n_arrival"), F.col(arrival)]
    for i, c in enumerate(others):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c)]
    best = F.min(F.struct(*fields))
    return (df.groupBy(*keys).agg(best.alias("_r"))
            .select(*keys, F.col(f"_r.{arrival}"), *[F.col(f"_r.{c}") for c in others]).select(*df.columns))


def ride_events(rides: DataFrame) -> DataFrame:
    """One event per (ride_id, is_start), earliest arrival winning, with event_time."""
    return with_event_time(earliest_per_key(rides, ["ride_id", "is_start"]))


def ride_starts(rides: DataFrame) -> DataFrame:
    return earliest_per_key(rides.filter(F.col("is_start")), ["ride_id"])


def ride_ends(rides: DataFrame) -> DataFrame:
    return earliest_per_key(rides.filter(~F.col("is_start")), ["ride_id"])


def unique_fares(fares: DataFrame) -> DataFrame:
    return earliest_per_key(fares, ["ride_id"])


# ---------------------------------------------------------------- number text

def plain_number(x: Column) -> Column:
    """Shortest decimal text of a number without exponent, which reads back to
    the same number; null stays null."""
    s = x.cast("string")
    sign, digits = F.regexp_extract(s, "^(-?)", 1), F.regexp_replace(F.regexp_extract(s, r"^-?(\d+(?:\.\d+)?)", 1), r"\.0$|\.", "")
    power = F.regexp_extract(s, r"[eE](-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.when(rest == "", whole).otherwise(F.concat(whole, F.lit("."), rest))
    return F.when(power.isNull(), s).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def utc_text(ts: Column) -> Column:
    return F.date_format(ts, TIME_FORMAT)


def utc_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a UTC instant; null unless valid."""
    def part(i):
        return F.regexp_extract(text, TIME_PATTERN, i).cast("int")
    return F.when(text.rlike(TIME_PATTERN), F.try_make_timestamp(
        part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")))


# ---------------------------------------------------------------- ride messages

def encode_ride_messages(rides: DataFrame) -> DataFrame:
    """CSV payload per ride row: id, START/END, own time, other time, the
    four coordinates, passengers, taxi and driver; null as an empty field."""
    own = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    other = F.when(F.col("is_start"), F.col("end_time")).otherwise(F.col("start_time"))
    fields = [F.col("ride_id").cast("string"), F.when(F.col("is_start"), "START").otherwise("END"),
              utc_text(own), utc_text(other)]
    fields += [plain_number(F.col(c)) for c in COORDS]
    fields += [F.col(c).cast("string") for c in ["passenger_cnt", "taxi_id", "driver_id"]]
    payload = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    return rides.select("ride_id", "is_start", payload.alias("payload"))


def _num(text: Column, kind: str) -> Column:
    pattern = INT_PATTERN if kind in ("bigint", "int", "smallint") else DECIMAL_PATTERN
    return F.when(text == "", F.lit(0).cast(kind)).when(text.rlike(pattern), text.try_cast(kind))


def parse_ride_lines(lines: DataFrame, line_col: str = "payload") -> DataFrame:
    """Typed ride events from CSV messages; empty coordinates and passenger
    counts become 0. A line without 11 fields or with a value that does not
    parse stops the job with an error naming the line."""
    split = project_once(lines, F.col(line_col).alias("_line"), F.split(F.col(line_col), ",", -1).alias("_f"))
    f = F.col("_f")
    kind = F.get(f, 1)
    t1, t2 = utc_time(F.get(f, 2)), utc_time(F.get(f, 3))
    is_start = F.when(kind == "START", True).when(kind == "END", False)
    typed = project_once(
        split, F.col("_line"), F.size(f).alias("_n"),
        F.when(F.get(f, 0).rlike(INT_PATTERN), F.get(f, 0).try_cast("bigint")).alias("ride_id"),
        is_start.alias("is_start"),
        F.when(is_start, t1).otherwise(t2).alias("start_time"),
        F.when(is_start, t2).otherwise(t1).alias("end_time"),
        _num(F.get(f, 4), "double").alias("start_lon"), _num(F.get(f, 5), "double").alias("start_lat"),
        _num(F.get(f, 6), "double").alias("end_lon"), _num(F.get(f, 7), "double").alias("end_lat"),
        _num(F.get(f, 8), "smallint").alias("passenger_cnt"),
        F.when(F.get(f, 9).rlike(INT_PATTERN), F.get(f, 9).try_cast("bigint")).alias("taxi_id"),
        F.when(F.get(f, 10).rlike(INT_PATTERN), F.get(f, 10).try_cast("bigint")).alias("driver_id"),
        t1.alias("event_time"),
    )
    ok = F.col("_n") == 11
    for c in RIDE_COLUMNS + ["event_time"]:
        ok = ok & F.col(c).isNotNull()
    checked = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    # raise_error is evaluated only for a bad line and fails the job naming it. It stands in
    # a filter, so that it also holds when no column is read.
    guard = F.when(~F.col("_ok"), F.raise_error(F.concat(F.lit("malformed ride line: "), F.col("_line"))))
    checked = checked.filter(F.coalesce(guard.cast("boolean"), F.lit(True)))
    cols = [F.col(c) for c in RIDE_COLUMNS + ["event_time"]]
    return checked.select(*cols)


# ---------------------------------------------------------------- fare messages

def encode_fare_lines(fares: DataFrame) -> DataFrame:
    """CSV line per fare: ride, taxi, driver, start time, payment type, tip,
    tolls, total; null as an empty field."""
    fields = [F.col("ride_id").cast("string"), F.col("taxi_id").cast("string"),
              F.col("driver_id").cast("string"), utc_text(F.col("start_time")), F.col("payment_type"),
              plain_number(F.col("tip")), plain_number(F.col("tolls")), plain_number(F.col("total_fare"))]
    return fares.select(F.concat_ws(",", *[F.coalesce(x, F.lit("")) for x in fields]).alias("line"))


def parse_fare_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed fares from 8-field CSV lines; empty amounts become 0 and the
    payment type is kept as written. Malformed lines stop the job."""
    split = project_once(lines, F.col(line_col).alias("_line"), F.split(F.col(line_col), ",", -1).alias("_f"))
    f = F.col("_f")
    typed = project_once(
        split, F.col("_line"), F.size(f).alias("_n"),
        F.when(F.get(f, 0).rlike(INT_PATTERN), F.get(f, 0).try_cast("bigint")).alias("ride_id"),
        F.when(F.get(f, 1).rlike(INT_PATTERN), F.get(f, 1).try_cast("bigint")).alias("taxi_id"),
        F.when(F.get(f, 2).rlike(INT_PATTERN), F.get(f, 2).try_cast("bigint")).alias("driver_id"),
        utc_time(F.get(f, 3)).alias("start_time"),
        F.get(f, 4).alias("payment_type"),
        _num(F.get(f, 5), "double").alias("tip"), _num(F.get(f, 6), "double").alias("tolls"),
        _num(F.get(f, 7), "double").alias("total_fare"),
    )
    ok = F.col("_n") == 8
    for c in FARE_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    checked = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    guard = F.when(~F.col("_ok"), F.raise_error(F.concat(F.lit("malformed fare line: "), F.col("_line"))))
    checked = checked.filter(F.coalesce(guard.cast("boolean"), F.lit(True)))
    cols = [F.col(c) for c in FARE_COLUMNS]
    return checked.select(*cols, F.col("start_time").alias("event_time"))


# ---------------------------------------------------------------- raw dumps

# 1-based fields of a raw fare dump line that the normalised form keeps.
RAW_FARE_FIELDS = [1, 2, 4, 5, 9, 10, 11]
RAW_FARE_NAMES = ["taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]


def normalize_raw_fare_lines(lines: DataFrame, order: list[Column], bucket: Column) -> DataFrame:
    """Strip every carriage return, number lines from 1 in ``order`` (the new
    ride id, ``line_no``) and keep the needed fields as text."""
    from sparkyard.operators.ordering import bucketed_row_number
    clean = lines.withColumn("_f", F.split(F.regexp_replace("line", "\r", ""), ",", -1))
    numbered = bucketed_row_number(clean, order, bucket, "line_no")
    return numbered.select("line_no", *[F.col("_f")[i - 1].alias(n)
                                        for i, n in zip(RAW_FARE_FIELDS, RAW_FARE_NAMES)])


def trips_to_events(raw_trips: DataFrame) -> DataFrame:
    """START and END events of completed trips ``(ride_id, taxi_id,
    driver_id, pickup, dropoff, passenger_cnt, four coordinates)``. START
    rows carry a 1970-01-01 end time; ``event_time`` is the event's own time."""
    epoch = F.timestamp_seconds(F.lit(0))
    both = F.array(
        F.struct(F.lit(True).alias("is_start"), F.col("pickup").alias("event_time"),
                 F.col("pickup").alias("start_time"), epoch.alias("end_time")),
        F.struct(F.lit(False).alias("is_start"), F.col("dropoff").alias("event_time"),
                 F.col("pickup").alias("start_time"), F.col("dropoff").alias("end_time")))
    return raw_trips.select("ride_id", "taxi_id", "driver_id", "passenger_cnt", *COORDS,
                            F.inline(both))


# ---------------------------------------------------------------- control lines

def parse_point_queries(lines: DataFrame) -> DataFrame:
    """Standing point queries from ``lon, lat`` lines (with ``query_id`` and
    ``query_time``): split at the first comma, both parts trimmed decimals;
    other lines are not ``ok``."""
    parts = lines.select(
        "query_id", "query_time", "line",
        F.regexp_replace(F.substring_index("line", ",", 1), r"^\s+|\s+$", "").alias("a"),
        F.when(F.instr("line", ",") > 0,
               F.regexp_replace(F.expr("substring(line, instr(line, ',') + 1)"), r"^\s+|\s+$", ""))
        .alias("b"))
    pat = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
    typed = parts.select("query_id", "query_time",
                         F.when(F.col("a").rlike(pat), F.col("a").try_cast("double")).alias("lon"),
                         F.when(F.col("b").rlike(pat), F.col("b").try_cast("double")).alias("lat"))
    return typed.withColumn("ok", F.col("lon").isNotNull() & F.col("lat").isNotNull())


def write_point_queries(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the parsed queries to ``<out_dir>/queries`` and, counted in that
    same pass, the numbers of lines read and dropped to ``<out_dir>/counts``.
    Returns the queries that were written."""
    spark, counted = lines.sparkSession, Observation()
    parsed = parse_point_queries(lines).observe(
        counted, F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("ok")).alias("dropped_lines"))
    parsed.filter("ok").select("query_id", "lon", "lat", "query_time").write.parquet(f"{out_dir}/queries")
    counts = counted.get
    spark.createDataFrame([(counts["lines"], counts["dropped_lines"])], "lines bigint, dropped_lines bigint").write.parquet(f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/queries")
