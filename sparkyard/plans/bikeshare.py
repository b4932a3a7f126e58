"""Bike-share jobs over raw trip and station CSV lines.

Every job starts from the validated parse in :mod:`sparkyard.sources.bikeshare`
and is one lazy DataFrame; nothing is collected except the few control values
the farthest-pair search needs. Each public function takes ``(spark,
data_dir)`` and reads the ``trip_csv`` / ``station_csv`` line tables there;
the ``*_of`` variants take DataFrames and hold the logic.
"""

from __future__ import annotations

from functools import reduce

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.functions import geo
from sparkyard.operators import linalg, relational
from sparkyard.operators.aggregates import aggregate_with_combiner, reduce_groups
from sparkyard.operators.ordering import bucketed_row_number, bucketed_running_sum, ranked_rows
from sparkyard.operators.spatial import farthest_pair
from sparkyard.session import shared_dir, stored
from sparkyard.sources import bikeshare as src
from sparkyard.sources.tables import read_lines_for_parsing, read_table

HEAVY_USER_SECONDS = 10800
VISIT_BIKE = 8888
VISIT_FROM = dt.datetime(2024, 1, 1)
VISIT_TO = dt.datetime(2024, 3, 1)


def _trip_lines(spark, data_dir):
    return read_lines_for_parsing(spark, data_dir, "trip_csv")


def _station_lines(spark, data_dir):
    return read_table(spark, data_dir, "station_csv")


def _trips(spark, data_dir, distinct_lines=True):
    return src.trip_rows(_trip_lines(spark, data_dir), distinct_lines)


def _day_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(F.to_timestamp(ts)) / F.lit(86_400_000_000))


def _rank_by(df: DataFrame, value: str, ties: list[str], name: str = "rank",
             descending: bool = True) -> DataFrame:
    """Rank rows by ``value``, then by ``ties`` ascending."""
    order = [F.desc(value) if descending else F.asc(value)] + [F.asc(c) for c in ties]
    out = ranked_rows(df, order, name)
    return out.withColumn(name, F.col(name).cast("int"))


# ---------------------------------------------------------------- ingest

def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips; identical lines give one row (rejects: ``trip_quarantine``)."""
    return _trips(spark, data_dir)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.trip_quarantine(_trip_lines(spark, data_dir))


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stations; identical lines give one row (rejects: ``station_quarantine``)."""
    return src.station_rows(_station_lines(spark, data_dir))


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.station_quarantine(_station_lines(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.ingest_audit(_trip_lines(spark, data_dir), _station_lines(spark, data_dir))


def split_station_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.split_fields(_station_lines(spark, data_dir))


def trip_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip lines read back through Spark's CSV reader with a header,
    inferred column types and ``M/d/y H:m`` timestamps.

    The header (first line) names the columns. Types are inferred from the
    valid lines; all other lines are then read with these types, and a value
    that doesn't fit its column is null."""
    lines = _trip_lines(spark, data_dir)
    header = lines.orderBy("line_id").select("line").first()
    if header is None:
        return spark.createDataFrame([], "id string")
    names = [n.strip() for n in src.drop_trailing_cr_text(header[0]).split(",")]
    first_id = lines.agg(F.min("line_id")).first()[0]
    texts = lines.filter(F.col("line_id") != first_id).select("line_id", src.drop_trailing_cr(F.col("line")).alias("value"))
    valid, every = shared_dir(spark, "trip_csv_valid"), shared_dir(spark, "trip_csv_text")
    texts.join(trip_quarantine(spark, data_dir).select("line_id"), "line_id", "left_anti").select("value").write.text(valid)
    texts.select("value").write.text(every)
    reader = spark.read.option("header", False).option("timestampFormat", "M/d/y H:m")
    schema = reader.option("inferSchema", True).csv(valid).schema
    return reader.schema(schema).csv(every).toDF(*names) if schema else reader.csv(every).toDF(*names)


# ---------------------------------------------------------------- fleet answers

def fleet_size_of(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count_distinct("bike_id").alias("bike_count"))


def fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_size_of(_trips(spark, data_dir, distinct_lines=False))


def bike_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bike_id").agg(F.sum("duration").cast("bigint").alias("total_seconds"))


def busiest_bike_of(trips: DataFrame) -> DataFrame:
    """The bike with the largest summed duration, ties to the smallest id."""
    return (bike_totals(trips).orderBy(F.desc("total_seconds"), "bike_id").limit(1)
            .select("bike_id", "total_seconds"))


def busiest_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_bike_of(_trips(spark, data_dir))


def heavy_user_groups(trips: DataFrame, seconds: int = HEAVY_USER_SECONDS) -> DataFrame:
    return (trips.filter(~F.col("zip_code").rlike(src.BLANK_PATTERN))
            .groupBy("subscription_type", "zip_code")
            .agg(F.sum("duration").cast("bigint").alias("total_seconds"))
            .filter(F.col("total_seconds") > seconds))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = heavy_user_groups(_trips(spark, data_dir))
    ranked = _rank_by(groups, "total_seconds", ["subscription_type", "zip_code"])
    return ranked.select("rank", "subscription_type", "zip_code", "total_seconds")


def farthest_station_pair_of(spark: SparkSession, stations: DataFrame) -> DataFrame:
    pts = stations.select(F.col("station_id").alias("id"), "name", "lat", "lon")
    return farthest_pair(spark, pts)


def farthest_station_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return farthest_station_pair_of(spark, src.station_rows(_station_lines(spark, data_dir)))


def bike_path_of(trips: DataFrame, bike: DataFrame) -> DataFrame:
    """Station sequence of ``bike`` (one row: bike_id) in start order.

    Trips are numbered per bike in parallel day buckets; each trip's
    predecessor comes from an equi-join on that number, and step numbers are
    a bucketed running sum of names emitted, so a bike with a large share of
    all trips is never handled by one task."""
    own = stored(trips.join(bike.select("bike_id"), "bike_id", "left_semi"), "bike_path")
    numbered = bucketed_row_number(own, [F.col("start_date"), F.col("trip_id")],
                                   _day_bucket(F.col("start_date")), "k", ["bike_id"])
    prev = numbered.select("bike_id", (F.col("k") + 1).alias("k"),
                           F.col("end_station_name").alias("prev_end"))
    walked = numbered.join(prev, ["bike_id", "k"], "left")
    emits_start = (F.col("k") == 1) | (F.col("start_station_name") != F.col("prev_end"))
    walked = walked.withColumn("emits_start", F.coalesce(emits_start, F.lit(True)))
    steps = bucketed_running_sum(walked, [F.col("k")], F.floor(F.col("k") / 65536),
                                 F.when(F.col("emits_start"), 2).otherwise(1), "last_step", ["bike_id"])
    starts = steps.filter("emits_start").select(
        "bike_id", (F.col("last_step") - 1).alias("step"), F.col("start_station_name").alias("station_name"))
    ends = steps.select("bike_id", F.col("last_step").alias("step"),
                        F.col("end_station_name").alias("station_name"))
    return (starts.unionByName(ends)
            .select("bike_id", F.col("step").cast("int").alias("step"), "station_name"))


def bike_path(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir)
    return bike_path_of(trips, busiest_bike_of(trips))


def _counted_lines(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The different lines with their number of copies, parsed and stored once."""
    flags = ["text", "ok", "is_header"]
    return stored(parsed.groupBy(*flags, *columns).agg(F.count(F.lit(1)).alias("copies")), "bike_lines")


def bike_share_job(spark: SparkSession, trip_lines: DataFrame, station_lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole bike-share job: writes the one-row report and the busiest
    bike's path under ``out_dir``, prints the report and returns it."""
    trip_text = _counted_lines(src.parse_trip_lines(trip_lines), src.TRIP_COLUMNS)
    station_text = _counted_lines(src.parse_station_lines(station_lines), src.STATION_COLUMNS)
    trips = trip_text.filter("ok").select(*src.TRIP_COLUMNS)

    def audit(lines: DataFrame, name: str) -> DataFrame:
        def copies(kind):
            return F.coalesce(F.sum(F.when(kind, F.col("copies"))), F.lit(0))
        return lines.agg(copies(F.col("ok")).alias(f"valid_{name}"),
                         copies(~F.col("ok") & ~F.col("is_header")).alias(f"skipped_{name}"))

    busiest = stored(busiest_bike_of(trips), "busiest_bike")
    far = farthest_station_pair_of(spark, station_text.filter("ok").select(*src.STATION_COLUMNS)).select(
        F.col("id_a").cast("int").alias("far_a"), F.col("id_b").cast("int").alias("far_b"), F.col("km").alias("far_km"))
    heavy = heavy_user_groups(trips).agg(F.count(F.lit(1)).alias("heavy_groups"))
    # Every part has one row at most and its own columns; the maximum over all
    # parts skips the nulls that each leaves in the others' columns.
    parts = [audit(trip_text, "trips"), audit(station_text, "stations"), fleet_size_of(trips),
             busiest.select(F.col("bike_id").alias("busiest_bike_id"), F.col("total_seconds").alias("busiest_seconds")), far, heavy]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    stacked.agg(*[F.max(c).alias(c) for c in stacked.columns]).write.mode("overwrite").parquet(f"{out_dir}/report")
    bike_path_of(trips, busiest).write.mode("overwrite").parquet(f"{out_dir}/bike_path")
    report = spark.read.parquet(f"{out_dir}/report")
    report.show(truncate=False)
    return report


def bike_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of :func:`bike_share_job`, with its outputs below the shared folder."""
    return bike_share_job(spark, _trip_lines(spark, data_dir), _station_lines(spark, data_dir),
                          shared_dir(spark, "bike_share_report"))


def run_bike_share_job(spark: SparkSession, trip_path: str, station_path: str, out_dir: str) -> DataFrame:
    """Entry point of the bike-share job over two stored line tables."""
    return bike_share_job(spark, spark.read.parquet(trip_path), spark.read.parquet(station_path), out_dir)


# ---------------------------------------------------------------- station reports

def avg_duration_by_station_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("start_station_name").agg(
        F.avg("duration").alias("mean_duration"), F.count(F.lit(1)).alias("trips"))


def avg_duration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    out = avg_duration_by_station_of(_trips(spark, data_dir))
    return out.orderBy(F.desc("mean_duration"), "start_station_name")


def first_trip_per_station_of(trips: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("start_date", "trip_id", *[c for c in src.TRIP_COLUMNS
                                                          if c not in ("start_date", "trip_id")]))
    return (trips.groupBy("start_station_name").agg(earliest.alias("t"))
            .select("start_station_name", *[F.col("t." + c).alias(c) for c in src.TRIP_COLUMNS
                                            if c != "start_station_name"]))


def first_trip_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    out = first_trip_per_station_of(_trips(spark, data_dir))
    return out.select("start_station_name", "trip_id", "duration", "start_date", "start_station_id",
                      "end_date", "end_station_name", "end_station_id", "bike_id",
                      "subscription_type", "zip_code")


def top_stations_by_mean_duration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    means = avg_duration_by_station_of(_trips(spark, data_dir))
    top = means.orderBy(F.desc("mean_duration"), "start_station_name").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("mean_duration"), "start_station_name"))
                      .cast("int").alias("rank"), "start_station_name", "mean_duration")


def station_duration_job(trip_lines: DataFrame, means_dir: str, first_dir: str) -> DataFrame:
    """Write one text line per start station with its rank and mean duration,
    and each station's first trip as CSV text; return the ranked means."""
    trips = src.trip_rows(trip_lines)
    ranked = _rank_by(avg_duration_by_station_of(trips), "mean_duration", ["start_station_name"]).select(
        "rank", "start_station_name", "mean_duration")
    ranked.select(F.to_csv(F.struct(*ranked.columns)).alias("value")).write.mode("overwrite").text(means_dir)
    first = first_trip_per_station_of(trips)
    (first.select(F.to_csv(F.struct(*[F.col(c).cast("string") for c in first.columns])).alias("value"))
     .write.mode("overwrite").text(first_dir))
    return ranked


def station_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per start station name with rank; means and first trips
    are also written as text below the shared folder."""
    out = shared_dir(spark, "station_duration_report")
    return station_duration_job(_trip_lines(spark, data_dir), f"{out}/means", f"{out}/first_trips")


def bike_relocations_of(parsed: DataFrame) -> DataFrame:
    """Moves between the end of a bike's trip and the start of its next one,
    per pair of stations. Each trip leaves its end station at the place of the
    bike's next trip, where both meet without a self-join."""
    trips = parsed.filter("ok").groupBy(
        "text", "bike_id", "start_date", "trip_id", "start_station_id", "end_station_id").agg(F.min("line_id").alias("line_id"))
    placed = bucketed_row_number(trips, [F.col("start_date"), F.col("trip_id"), F.col("line_id")],
                                 _day_bucket(F.col("start_date")), "pos", ["bike_id"])
    none = F.lit(None).cast("int")
    ends = F.array(F.struct(F.col("pos").alias("pos"), none.alias("left_at"), F.col("start_station_id").alias("found_at")),
                   F.struct((F.col("pos") + 1).alias("pos"), F.col("end_station_id").alias("left_at"), none.alias("found_at")))
    between = placed.select("bike_id", F.inline(ends)).groupBy("bike_id", "pos").agg(
        F.max("left_at").alias("from_station_id"), F.max("found_at").alias("to_station_id"))
    return between.filter("from_station_id <> to_station_id").groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("bike_id").alias("bikes"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes moved between stations without a recorded trip."""
    return bike_relocations_of(src.parse_trip_lines(_trip_lines(spark, data_dir)))


# ---------------------------------------------------------------- joins with stations

def trips_with_stations_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    st = stations.select("station_id", "name", "city", "lat", "lon")
    s = st.select(F.col("station_id").alias("start_station_id"), F.col("name").alias("start_name"),
                  F.col("city").alias("start_city"), F.col("lat").alias("start_lat"),
                  F.col("lon").alias("start_lon"))
    e = st.select(F.col("station_id").alias("end_station_id"), F.col("name").alias("end_name"),
                  F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon"))
    return trips.join(s, "start_station_id").join(e, "end_station_id")


def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    out = trips_with_stations_of(_trips(spark, data_dir), src.current_stations(_station_lines(spark, data_dir)))
    return out.select("trip_id", "start_date", "bike_id", "start_station_id", "start_name", "start_city",
                      "start_lat", "start_lon", "end_station_id", "end_name", "end_lat", "end_lon")


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    out = trips_with_stations_of(_trips(spark, data_dir), src.current_stations(_station_lines(spark, data_dir)))
    return out.select("trip_id", "start_station_id", "end_station_id",
                      geo.haversine_km("start_lat", "start_lon", "end_lat", "end_lon").alias("km"))


def filter_time_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo < col < hi``: both bounds exclusive."""
    return df.filter((F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi)))


def _ntz(ts: dt.datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def bike_station_visits(spark: SparkSession, data_dir: str, bike: int = VISIT_BIKE,
                        lo: dt.datetime = VISIT_FROM, hi: dt.datetime = VISIT_TO) -> DataFrame:
    trips = filter_time_range(_trips(spark, data_dir), "start_date", _ntz(lo), _ntz(hi))
    starts = trips.filter(F.col("bike_id") == bike).select(F.col("start_station_id").alias("station_id")).distinct()
    stations = src.current_stations(_station_lines(spark, data_dir))
    return starts.join(stations, "station_id").select("station_id", "name", "lat", "lon")


def assign_hex_cells(spark: SparkSession, data_dir: str, edge_km: float = 0.5) -> DataFrame:
    """Each current station with the hexagonal cell (edge ~``edge_km``) of its position."""
    stations = src.current_stations(_station_lines(spark, data_dir))
    return stations.select("station_id", "name", "lat", "lon",
                           geo.hex_cell("lat", "lon", edge_km).alias("cell"))


def bike_cell_contacts(spark: SparkSession, data_dir: str, bike: int = VISIT_BIKE,
                       lo: dt.datetime = VISIT_FROM, hi: dt.datetime = VISIT_TO,
                       edge_km: float = 0.5) -> DataFrame:
    """Trips in the open interval starting in any hexagonal cell the bike
    started from in that interval, numbered in time order (``pos``)."""
    stations = src.current_stations(_station_lines(spark, data_dir)).select(
        F.col("station_id").alias("start_station_id"), geo.hex_cell("lat", "lon", edge_km).alias("cell"))
    trips = filter_time_range(_trips(spark, data_dir), "start_date", _ntz(lo), _ntz(hi)).join(
        stations, "start_station_id")
    cells = trips.filter(F.col("bike_id") == bike).select("cell").distinct()
    contacts = trips.join(cells, "cell", "left_semi")
    out = bucketed_row_number(contacts, [F.col("start_date"), F.col("trip_id")],
                              _day_bucket(F.col("start_date")), "pos")
    return out.select("pos", "trip_id", "start_date", "bike_id", "start_station_id", "cell")


def trips_in_time_range(spark: SparkSession, data_dir: str, lo: dt.datetime = VISIT_FROM,
                        hi: dt.datetime = VISIT_TO) -> DataFrame:
    trips = filter_time_range(_trips(spark, data_dir, distinct_lines=False), "start_date", _ntz(lo), _ntz(hi))
    return trips.select("trip_id", "start_date", "start_station_id", "end_station_id", "bike_id", "duration")


# ---------------------------------------------------------------- groupings and profiles

def station_trip_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids per start station in start order.

    Lists are first built per (station, day) in parallel and then joined in
    day order, so a busy station's list is assembled from sorted pieces."""
    trips = _trips(spark, data_dir).withColumn("day", _day_bucket(F.col("start_date")))
    pieces = trips.groupBy("start_station_id", "day").agg(
        F.sort_array(F.collect_list(F.struct("start_date", "trip_id"))).alias("piece"))
    whole = pieces.groupBy("start_station_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "piece"))).alias("pieces"))
    ids = F.flatten(F.transform("pieces", lambda p: F.transform(p["piece"], lambda t: t["trip_id"])))
    return whole.select("start_station_id", F.size(ids).cast("bigint").alias("trips"), ids.alias("trip_ids"))


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, max of each numeric trip column, in one pass."""
    trips = _trips(spark, data_dir)
    cols = ["trip_id", "duration", "start_station_id", "end_station_id", "bike_id"]
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = trips.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n, mean, stddev, min, max)")
    return long.select("column_name", F.col("n").cast("bigint"), "mean",
                       F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max")


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir, distinct_lines=False)
    blank = [F.col(c).rlike(src.BLANK_PATTERN) for c in
             ["start_station_name", "end_station_name", "subscription_type", "zip_code"]]
    keep = ~(blank[0] | blank[1] | blank[2] | blank[3])
    return trips.filter(keep).select("trip_id", "bike_id", "subscription_type", "zip_code")


def station_pairs_used(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.project_distinct(_trips(spark, data_dir, False), ["start_station_id", "end_station_id"])


def _starts_ends(spark, data_dir):
    trips = _trips(spark, data_dir, False)
    return (trips.select(F.col("start_station_id").alias("station_id")),
            trips.select(F.col("end_station_id").alias("station_id")))


def stations_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _starts_ends(spark, data_dir)
    return relational.union_distinct(s, e)


def station_visits_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir, False)
    return relational.union_all(
        trips.select(F.col("start_station_id").alias("station_id"), F.lit("start").alias("role")),
        trips.select(F.col("end_station_id").alias("station_id"), F.lit("end").alias("role")))


def two_way_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _starts_ends(spark, data_dir)
    return relational.intersect_rows(s, e)


def start_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _starts_ends(spark, data_dir)
    return relational.except_rows(s, e)


def subscriber_mean_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir).filter(F.col("subscription_type") == "Subscriber")
    return (trips.groupBy(F.hour("start_date").cast("int").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("mean_duration")))


# ---------------------------------------------------------------- matrices over trips

def flow_matrix(trips: DataFrame) -> DataFrame:
    """Station-to-station trip counts as a sparse matrix ``(i, j, v)``."""
    return (trips.groupBy(F.col("start_station_id").alias("i"), F.col("end_station_id").alias("j"))
            .agg(F.count(F.lit(1)).alias("v")))


def station_flow_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    m = flow_matrix(_trips(spark, data_dir))
    docks = src.current_stations(_station_lines(spark, data_dir)).select(
        F.col("station_id").alias("j"), F.col("dock_count").cast("double").alias("v"))
    return linalg.matvec(m, docks).select("i", F.col("y").cast("double"))


def flow_matvec_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir)
    m = flow_matrix(trips)
    departures = trips.groupBy(F.col("start_station_id").alias("j")).agg(F.count(F.lit(1)).cast("double").alias("v"))
    return linalg.matvec_zero_fill(m, departures).select("i", F.col("y").cast("double"))


def two_hop_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    m = flow_matrix(_trips(spark, data_dir))
    return linalg.matmul(m, m).select("i", "k", F.col("v").cast("bigint").alias("p"))


def trip_flows_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    m = flow_matrix(_trips(spark, data_dir))
    membership = src.current_stations(_station_lines(spark, data_dir)).select(
        F.col("station_id").alias("i"), F.col("city").alias("j"), F.lit(1).alias("v"))
    return (linalg.matmul(m, membership).filter(F.col("v") != 0)
            .select("i", F.col("k").alias("city"), F.col("v").cast("bigint").alias("p")))


def station_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their difference per station and clock hour
    (departures by start time at the start station, arrivals by end time at
    the end station): where bikes pile up or run out.

    One union of the two event kinds and one grouped sum; the partial sum
    runs before the shuffle, so a busy station is folded map-side."""
    trips = _trips(spark, data_dir)
    deps = trips.select(F.col("start_station_id").alias("station_id"),
                        F.date_trunc("hour", "start_date").alias("hour"),
                        F.lit(1).alias("d"), F.lit(0).alias("a"))
    arrs = trips.select(F.col("end_station_id").alias("station_id"),
                        F.date_trunc("hour", "end_date").alias("hour"),
                        F.lit(0).alias("d"), F.lit(1).alias("a"))
    sums = deps.unionByName(arrs).groupBy("station_id", "hour").agg(
        F.sum("d").alias("departures"), F.sum("a").alias("arrivals"))
    return sums.select("station_id", F.col("hour").cast("timestamp_ntz").alias("hour"), "departures", "arrivals",
                       (F.col("departures") - F.col("arrivals")).alias("net"))


def station_stationary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir)
    m = flow_matrix(trips)
    nodes = (trips.select(F.col("start_station_id").alias("node"))
             .unionByName(trips.select(F.col("end_station_id").alias("node"))))
    r = linalg.stationary_distribution(spark, m.withColumnRenamed("v", "w"), nodes)
    return r.select(F.col("node").cast("int").alias("station_id"), "share")


# ---------------------------------------------------------------- user reduce and combiner

def _median_of_counts(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("duration")
    n = int(pdf["cnt"].sum())
    cum = pdf["cnt"].cumsum().to_numpy()
    vals = pdf["duration"].to_numpy()

    def kth(k):  # 0-based k-th smallest value
        return float(vals[(cum > k).argmax()])
    med = kth(n // 2) if n % 2 else (kth(n // 2 - 1) + kth(n // 2)) / 2.0
    return pd.DataFrame({"bike_id": [key[0]], "trips": [n], "median_duration": [med]})


def median_duration_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trip duration per bike by a user reduce per bike.

    Spark first folds each bike's trips to (duration, count) pairs with a
    partial aggregate, so the user function sees at most one row per
    distinct duration, however many trips a bike has."""
    counts = (_trips(spark, data_dir).groupBy("bike_id", "duration")
              .agg(F.count(F.lit(1)).alias("cnt")))
    return reduce_groups(counts, ["bike_id"], _median_of_counts,
                         "bike_id bigint, trips bigint, median_duration double")


def station_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, min, max and mean per start station by a user-defined
    mergeable aggregate: partial states per partition, merged per key."""
    trips = _trips(spark, data_dir).select("start_station_id", "duration")

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf.groupby("start_station_id", dropna=False)["duration"]
        return g.agg(trips="count", total_seconds="sum", min_seconds="min", max_seconds="max").reset_index()

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf.groupby("start_station_id", dropna=False)
        return g.agg(trips=("trips", "sum"), total_seconds=("total_seconds", "sum"),
                     min_seconds=("min_seconds", "min"), max_seconds=("max_seconds", "max")).reset_index()

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf["mean_seconds"] = pdf["total_seconds"] / pdf["trips"]
        return pdf

    state = "start_station_id int, trips bigint, total_seconds bigint, min_seconds int, max_seconds int"
    return aggregate_with_combiner(trips, ["start_station_id"], partial, merge, finish, state,
                                   state + ", mean_seconds double")
