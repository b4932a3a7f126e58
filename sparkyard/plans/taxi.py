"""Taxi ride and fare jobs (batch forms).

Each function takes ``(spark, data_dir)`` and reads ``taxi_rides``,
``taxi_fares`` or ``pickup_requests`` there. Streaming forms of the jobs that
run over event streams live in :mod:`sparkyard.streaming.taxi`; they share
the column logic defined here.

Skew notes: one taxi (and driver) can hold a large share of the events.
Per-key aggregates use partial aggregation; per-key orderings use the
bucketed numbering of :mod:`sparkyard.operators.ordering`, which splits a
key's rows into time buckets numbered in parallel.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from sparkyard.functions import geo
from sparkyard.functions.times import elapsed_ms
from sparkyard.operators import relational
from sparkyard.operators.ordering import bucketed_row_number, bucketed_running_sums, prior_max, ranked_rows, values_at_ranks
from sparkyard.session import shared_dir
from sparkyard.sources import rides as src
from sparkyard.sources.tables import read_table

LATE_DELAY_S = 60
LONG_RIDE = "2 hours"
LONG_RIDE_S = 7200
POPULAR_THRESHOLD = 20
MONEY = "decimal(38,10)"
AS_OF = dt.datetime(2024, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
ONGOING_MINUTES = 60
# Standing predicates of the dynamic filter: (query id, SQL predicate, effective UTC time).
DEFAULT_PREDICATES = [
    ("q1", "is_start", dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)),
    ("q2", "passenger_cnt >= 4", dt.datetime(2024, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)),
]


def rides_table(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "taxi_rides")


def fares_table(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "taxi_fares")


def _ts(t: dt.datetime) -> Column:
    return F.timestamp_seconds(F.lit(int(t.timestamp())))


def _minute(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def _all_coords_in_box() -> Column:
    return geo.in_box("start_lon", "start_lat") & geo.in_box("end_lon", "end_lat")


def _event_point_cell() -> Column:
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    return geo.grid_cell(lon, lat)


def _money_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(MONEY)).cast("double")


# ---------------------------------------------------------------- codecs

def encode_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.encode_ride_messages(rides_table(spark, data_dir))


# ---------------------------------------------------------------- cleansing and cells

def cleanse(rides: DataFrame) -> DataFrame:
    """Ride events that start and end inside the city box (edges inside)."""
    return rides.filter(_all_coords_in_box())


def cleanse_rides_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse(rides_table(spark, data_dir))


def cleanse_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed rides (main output) and gather, in that same pass,
    counters of rows read, kept, dropped and with a null/NaN coordinate."""
    rides = rides_table(spark, data_dir)
    keep = F.coalesce(_all_coords_in_box(), F.lit(False))
    missing = ~(geo.valid_coord("start_lon") & geo.valid_coord("start_lat")
                & geo.valid_coord("end_lon") & geo.valid_coord("end_lat"))
    obs = Observation("cleanse_counters")
    tagged = rides.withColumn("_keep", keep).withColumn("_missing", missing).observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count_if("_keep").alias("rows_kept"),
        F.count_if(~F.col("_keep")).alias("rows_dropped"), F.count_if("_missing").alias("null_coordinate_rows"))
    tagged.filter("_keep").drop("_keep", "_missing").write.parquet(shared_dir(spark, "cleansed_rides"))
    c = obs.get
    return spark.createDataFrame(
        [(c["rows_read"], c["rows_kept"], c["rows_dropped"], c["null_coordinate_rows"])],
        "rows_read bigint, rows_kept bigint, rows_dropped bigint, null_coordinate_rows bigint")


def ride_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_table(spark, data_dir).select("ride_id", "is_start", _event_point_cell().alias("cell"))


def grid_cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = rides_table(spark, data_dir).select(_event_point_cell().alias("cell")).filter("cell is not null")
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("events")).select(
        "cell", geo.cell_center_lon("cell").alias("center_lon"), geo.cell_center_lat("cell").alias("center_lat"),
        "events")


def ride_route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = src.ride_ends(rides_table(spark, data_dir)).filter(_all_coords_in_box())
    cells = geo.with_route_cells(ends, geo.grid_x("start_lon"), geo.grid_y("start_lat"), geo.grid_x("end_lon"), geo.grid_y("end_lat"))
    return cells.select("ride_id", (F.col("x") + geo.GRID_COLUMNS * F.col("y")).cast("int").alias("cell"))


# ---------------------------------------------------------------- per-ride measures

def _completed(spark, data_dir) -> DataFrame:
    return src.ride_ends(rides_table(spark, data_dir))


def ride_planar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = _completed(spark, data_dir)
    valid = geo.valid_coord("start_lon") & geo.valid_coord("start_lat") & geo.valid_coord("end_lon") \
        & geo.valid_coord("end_lat")
    km = geo.planar_km("start_lat", "start_lon", "end_lat", "end_lon")
    return ends.select("ride_id", F.when(valid, km).alias("km"))


def ride_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = _completed(spark, data_dir)
    valid = (geo.valid_coord("start_lon") & geo.valid_coord("start_lat") & geo.valid_coord("end_lon")
             & geo.valid_coord("end_lat")
             & ~((F.col("start_lon") == F.col("end_lon")) & (F.col("start_lat") == F.col("end_lat"))))
    angle = F.when(valid, geo.heading_angle("start_lat", "start_lon", "end_lat", "end_lon"))
    return ends.select("ride_id", angle.alias("angle")).select("ride_id", "angle", geo.sector(F.col("angle")).alias("sector"))


def ride_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = _completed(spark, data_dir)
    ms = elapsed_ms("start_time", "end_time")
    return ends.select("ride_id", ms.cast("bigint").alias("elapsed_ms"), (ms / F.lit(60000.0)).alias("elapsed_minutes"))


# ---------------------------------------------------------------- SQL functions

SQL_FUNCTIONS = {
    "ride_in_box": "CREATE OR REPLACE TEMPORARY FUNCTION ride_in_box(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN "
                   "RETURN lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) "
                   "AND lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41.0",
    "ride_cell": "CREATE OR REPLACE TEMPORARY FUNCTION ride_cell(lon DOUBLE, lat DOUBLE) RETURNS INT "
                 "RETURN CASE WHEN ride_in_box(lon, lat) THEN CAST("
                 "least(greatest(floor((lon + 74.05) / 0.0014), 0), 249) "
                 "+ 250 * least(greatest(floor((41.0 - lat) / 0.00125), 0), 399) AS INT) END",
    "cell_center_lon": "CREATE OR REPLACE TEMPORARY FUNCTION cell_center_lon(cell INT) RETURNS DOUBLE "
                       "RETURN -74.05 + (pmod(cell, 250) + 0.5) * 0.0014",
    "cell_center_lat": "CREATE OR REPLACE TEMPORARY FUNCTION cell_center_lat(cell INT) RETURNS DOUBLE "
                       "RETURN 41.0 - (floor(cell / 250) + 0.5) * 0.00125",
    "minutes_between": "CREATE OR REPLACE TEMPORARY FUNCTION minutes_between(a TIMESTAMP, b TIMESTAMP) "
                       "RETURNS DOUBLE RETURN timestampdiff(MILLISECOND, a, b) / 60000.0",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the box test, cell id, cell centre and time difference as
    SQL functions of the session; they are plain SQL expressions, so queries
    calling them keep whole-stage code generation."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)


def ride_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    register_sql_functions(spark)
    view = f"completed_rides_{abs(hash(data_dir)) % 10**8}"
    _completed(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT ride_id,
               ride_in_box(start_lon, start_lat) AND ride_in_box(end_lon, end_lat) AS in_box,
               CASE WHEN ride_in_box(start_lon, start_lat) AND ride_in_box(end_lon, end_lat)
                    THEN ride_cell(end_lon, end_lat) END AS end_cell,
               CASE WHEN ride_in_box(start_lon, start_lat) AND ride_in_box(end_lon, end_lat)
                    THEN cell_center_lon(ride_cell(end_lon, end_lat)) END AS center_lon,
               CASE WHEN ride_in_box(start_lon, start_lat) AND ride_in_box(end_lon, end_lat)
                    THEN cell_center_lat(ride_cell(end_lon, end_lat)) END AS center_lat,
               minutes_between(start_time, end_time) AS minutes
        FROM {view}""")


# ---------------------------------------------------------------- fares

def driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, summed totals and tips per driver and UTC day, each ride's fare
    counted once (earliest delivery). A grouped sum with a partial sum
    before the shuffle, so the busiest driver is folded map-side."""
    fares = src.unique_fares(fares_table(spark, data_dir))
    return (fares.groupBy("driver_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("fares"), _money_sum("total_fare").alias("total_fare"),
                 _money_sum("tip").alias("tips")))


def max_total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fares_table(spark, data_dir)
    return f.agg(F.max(F.when(~F.isnan("total_fare"), F.col("total_fare"))).alias("max_total_fare"))


def mean_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    f = src.unique_fares(fares_table(spark, data_dir))
    return f.agg(F.count("tip").alias("n"), F.avg(F.col("tip").cast(MONEY)).cast("double").alias("mean_tip"))


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    f = src.unique_fares(fares_table(spark, data_dir))
    return f.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("fares"),
        F.coalesce(_money_sum("tip"), F.lit(0.0)).alias("total_tip"),
        F.max("tip").alias("max_tip"))


def fare_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fares_table(spark, data_dir)
    return relational.project_columns(f, [
        F.col("ride_id").alias("fare_id"), F.col("payment_type").alias("paid_by"),
        (F.col("total_fare") - F.col("tip") - F.col("tolls")).alias("net_fare"),
        F.when(F.col("total_fare") != 0, F.col("tip") / F.col("total_fare")).alias("tip_share")])


def fares_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order of fares by total_fare descending (nulls last), ride_id, ingest_time."""
    f = fares_table(spark, data_dir).select("ride_id", "total_fare", "ingest_time")
    return ranked_rows(f, [F.desc_nulls_last("total_fare"), F.asc("ride_id"), F.asc("ingest_time")]).select(
        "pos", "ride_id", "total_fare", "ingest_time")


def fare_range_buckets(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 100.0,
                       n: int = 10) -> DataFrame:
    """Equal-width range buckets of total_fare (upper bounds inclusive, out
    of range values clamped to the end buckets), each numbered in order. Fares
    are sorted as a whole; a bucket's numbers start where it does."""
    width = (hi - lo) / n
    f = fares_table(spark, data_dir).filter(F.col("total_fare").isNotNull() & ~F.isnan("total_fare"))
    b = F.ceil((F.col("total_fare") - lo) / width) - 1
    f = f.select(F.least(F.greatest(b, F.lit(0)), F.lit(n - 1)).cast("int").alias("bucket"), "ride_id", "total_fare", "ingest_time")
    out = ranked_rows(f, [F.asc("total_fare"), F.asc("ride_id"), F.asc("ingest_time")])
    starts = out.groupBy("bucket").agg(F.min("pos").alias("first"))
    return out.join(starts, "bucket").select("bucket", (F.col("pos") - F.col("first") + 1).alias("pos"), "ride_id", "total_fare")


def large_fares(spark: SparkSession, data_dir: str, above: float = 50.0) -> DataFrame:
    f = fares_table(spark, data_dir).select("ride_id", "driver_id", "payment_type", "total_fare")
    return relational.select_rows(f, (F.col("total_fare") > above) & ~F.isnan("total_fare"))


def distinct_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.distinct_rows(fares_table(spark, data_dir))


# ---------------------------------------------------------------- rides and fares

def ride_fare_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = rides_table(spark, data_dir).filter("is_start").select(
        "ride_id", "taxi_id", "driver_id", "start_time", "passenger_cnt")
    fares = fares_table(spark, data_dir).select(
        "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "total_fare")
    return relational.natural_join(starts, fares)


def rides_without_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = rides_table(spark, data_dir).select("ride_id", "is_start", "taxi_id", "ingest_time")
    fares = fares_table(spark, data_dir).select("ride_id")
    return relational.subtract_keep_duplicates(rides, fares, on=["ride_id"])


def join_rides_fares_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = src.ride_starts(rides_table(spark, data_dir))
    fares = src.unique_fares(fares_table(spark, data_dir))
    return starts.select("ride_id", "taxi_id", "driver_id", "start_time", "passenger_cnt").join(
        fares.select("ride_id", "payment_type", "tip", "tolls", "total_fare"), "ride_id")


def ride_fare_match_status_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = src.ride_starts(rides_table(spark, data_dir)).select(
        "ride_id", "start_time", "taxi_id", "passenger_cnt")
    fares = src.unique_fares(fares_table(spark, data_dir)).select(
        F.col("ride_id").alias("f_ride_id"), F.col("start_time").alias("f_start_time"), "total_fare")
    j = starts.join(fares, (starts["ride_id"] == fares["f_ride_id"])
                    & (starts["start_time"] == fares["f_start_time"]), "full_outer")
    status = (F.when(F.col("ride_id").isNotNull() & F.col("f_ride_id").isNotNull(), "matched")
              .when(F.col("ride_id").isNotNull(), "ride_only").otherwise("fare_only"))
    return j.select(F.coalesce("ride_id", "f_ride_id").alias("ride_id"),
                    F.coalesce("start_time", "f_start_time").alias("start_time"), status.alias("status"),
                    "taxi_id", "passenger_cnt", "total_fare")


def ride_revenue_by_pickup_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = src.ride_starts(rides_table(spark, data_dir)).filter(geo.in_box("start_lon", "start_lat"))
    fares = src.unique_fares(fares_table(spark, data_dir)).select("ride_id", "total_fare")
    j = starts.join(fares, "ride_id")
    return (j.groupBy(geo.grid_cell("start_lon", "start_lat").alias("cell"),
                      F.window("start_time", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("rides"), _money_sum("total_fare").alias("revenue")))


# ---------------------------------------------------------------- windows over events

def rides_per_hour_of(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.window("event_time", "1 hour").alias("w"), "is_start")
            .agg(F.count(F.lit(1)).alias("rides"))
            .select(F.col("w.start").alias("window_start"), "is_start", "rides"))


def rides_per_hour_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    events = src.ride_events(rides_table(spark, data_dir))
    events.createOrReplaceTempView("ride_events_hourly")
    return spark.sql("""
        SELECT window(event_time, '1 hour').start AS window_start, is_start, count(*) AS rides
        FROM ride_events_hourly GROUP BY window(event_time, '1 hour'), is_start""")


def hourly_tips_of(fares: DataFrame) -> DataFrame:
    return (fares.groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
            .agg(F.sum(F.coalesce(F.col("tip"), F.lit(0.0)).cast(MONEY)).alias("tips_exact"))
            .select(F.col("w.end").alias("window_end"), "driver_id", "tips_exact"))


def hourly_tips_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    h = hourly_tips_of(src.unique_fares(fares_table(spark, data_dir)))
    return h.select("window_end", "driver_id", F.col("tips_exact").cast("double").alias("tips"))


def hourly_top_driver_of(hourly: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("tips_exact"), (-F.col("driver_id")).alias("neg_driver")))
    return (hourly.groupBy("window_end").agg(best.alias("b"))
            .select("window_end", (-F.col("b.neg_driver")).alias("driver_id"),
                    F.col("b.tips_exact").cast("double").alias("tips")))


def hourly_top_driver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_top_driver_of(hourly_tips_of(src.unique_fares(fares_table(spark, data_dir))))


def popular_counts(events: DataFrame) -> DataFrame:
    """Cleansed events counted per (15-minute window sliding by 5, cell, is_start)."""
    kept = events.filter(_all_coords_in_box()).withColumn("cell", _event_point_cell())
    return (kept.groupBy(F.window("event_time", "15 minutes", "5 minutes").alias("w"), "cell", "is_start")
            .agg(F.count(F.lit(1)).alias("popularity")))


def popular_places_of(counts: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    return counts.filter(F.col("popularity") >= threshold).select(
        geo.cell_center_lon("cell").alias("center_lon"), geo.cell_center_lat("cell").alias("center_lat"),
        F.col("w.end").alias("window_end"), "is_start", "popularity")


def popular_places_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_places_of(popular_counts(src.ride_events(rides_table(spark, data_dir))))


def popular_places_sql(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """SQL form: sliding-window counts per cell strictly above the threshold."""
    register_sql_functions(spark)
    src.ride_events(rides_table(spark, data_dir)).createOrReplaceTempView("ride_events_popular")
    return spark.sql(f"""
        SELECT cell_center_lon(cell) AS center_lon, cell_center_lat(cell) AS center_lat,
               w.start AS window_start, w.end AS window_end, is_start, popularity
        FROM (
          SELECT window(event_time, '15 minutes', '5 minutes') AS w, is_start,
                 CASE WHEN is_start THEN ride_cell(start_lon, start_lat) ELSE ride_cell(end_lon, end_lat) END AS cell,
                 count(*) AS popularity
          FROM ride_events_popular
          WHERE ride_in_box(start_lon, start_lat) AND ride_in_box(end_lon, end_lat)
          GROUP BY window(event_time, '15 minutes', '5 minutes'), is_start,
                   CASE WHEN is_start THEN ride_cell(start_lon, start_lat) ELSE ride_cell(end_lon, end_lat) END
          HAVING count(*) > {threshold})""")


def active_taxis_per_hour_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct taxis per hour; mergeable partial sketches."""
    events = src.with_event_time(rides_table(spark, data_dir))
    return (events.groupBy(F.window("event_time", "1 hour").start.alias("window_start"))
            .agg(F.approx_count_distinct("taxi_id", rsd).alias("taxis")))


def top_taxis_by_rides(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    counts = (rides_table(spark, data_dir).groupBy("taxi_id")
              .agg(F.count_distinct("ride_id").alias("rides")))
    order = [F.desc("rides"), F.desc("taxi_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "taxi_id", "rides")


# ---------------------------------------------------------------- orderings and lateness

def first_ride_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    events = src.with_event_time(rides_table(spark, data_dir))
    order = [F.asc("event_time"), F.asc("ride_id"), F.desc("is_start"), F.asc("ingest_time")]
    top = events.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "ride_id", "is_start", "event_time")


def first_rows_per_day(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` arrivals per UTC day of event time; the row-number
    filter is planned as a per-partition group limit before the shuffle."""
    events = src.with_event_time(rides_table(spark, data_dir)).withColumn(
        "shard", F.to_date(F.col("event_time")))
    w = Window.partitionBy("shard").orderBy(F.asc("ingest_time"), F.asc("ride_id"), F.desc("is_start"))
    ranked = events.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
    return ranked.select("shard", F.col("pos").cast("int"), "ride_id", "is_start", "ingest_time")


def tag_lateness(rides: DataFrame, delay_s: int = LATE_DELAY_S) -> DataFrame:
    """Status per arriving row: late when its event time is below the
    largest event time of strictly earlier arrivals minus ``delay_s``."""
    events = src.with_event_time(rides).withColumn("_arrival", F.unix_micros("ingest_time")) \
        .withColumn("_et", F.unix_micros("event_time"))
    tagged = prior_max(events, "_arrival", "_et", 1_000_000, "_wm")
    late = F.coalesce(F.col("_et") < F.col("_wm") - F.lit(delay_s * 1_000_000), F.lit(False))
    return tagged.withColumn("status", F.when(late, "late").otherwise("on_time")).drop("_arrival", "_et", "_wm")


def split_late_rides(rides: DataFrame, out_dir: str) -> DataFrame:
    """Write on-time rows to ``status=on_time`` and late rows to a side output,
    ``status=late``, below ``out_dir``, and return both read back."""
    tagged = tag_lateness(rides)
    tagged.write.partitionBy("status").parquet(out_dir)
    return rides.sparkSession.read.schema(tagged.schema).parquet(out_dir)


def route_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = split_late_rides(rides_table(spark, data_dir), shared_dir(spark, "routed_rides"))
    return routed.select("ride_id", "is_start", "event_time", "ingest_time", "status")


def late_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    late = tag_lateness(rides_table(spark, data_dir)).filter("status = 'late'")
    return (late.groupBy(F.window("ingest_time", "1 second").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("late_rows")))


def ride_event_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    on_time = tag_lateness(rides_table(spark, data_dir)).filter("status = 'on_time'")
    order = [F.asc("event_time"), F.asc("ride_id"), F.desc("is_start"), F.asc("ingest_time")]
    out = bucketed_row_number(on_time, order, _minute(F.col("event_time")), "seq")
    return out.select("seq", "ride_id", "is_start", "event_time", "ingest_time")


def running_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    events = src.ride_events(rides_table(spark, data_dir))
    order = [F.asc("event_time"), F.asc("ride_id"), F.desc("is_start")]
    # Minute buckets: a driver with a large share of the events still splits
    # into small, independently numbered pieces.
    out = bucketed_row_number(events, order, _minute(F.col("event_time")), "count_so_far", ["driver_id"])
    return out.select("driver_id", "ride_id", "is_start", "event_time", "count_so_far")


# ---------------------------------------------------------------- long rides

def long_ride_alerts_of(events: DataFrame, limit_s: int = LONG_RIDE_S, inclusive_timeout: bool = False) -> DataFrame:
    starts = events.filter("is_start").select("ride_id", "taxi_id", "driver_id", "start_time")
    ends = events.filter(~F.col("is_start")).select("ride_id", F.col("end_time").alias("_end"))
    j = starts.join(ends.hint("merge"), "ride_id", "left")
    gap = F.unix_micros("_end") - F.unix_micros("start_time")
    limit = F.lit(limit_s * 1_000_000)
    if inclusive_timeout:
        timeout = F.col("_end").isNull() | (F.col("_end") < F.col("start_time")) | (gap >= limit)
    else:
        timeout = F.col("_end").isNull() | (gap > limit)
    return j.filter(timeout).select("ride_id", "taxi_id", "driver_id", "start_time")


def long_ride_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_ride_alerts_of(src.ride_events(rides_table(spark, data_dir)))


def long_ride_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = long_ride_alerts_of(src.ride_events(rides_table(spark, data_dir)), inclusive_timeout=True)
    return out.select("ride_id", "taxi_id", "start_time")


# ---------------------------------------------------------------- per-taxi state

def latest_per_taxi_of(events: DataFrame) -> DataFrame:
    """Latest event per taxi: greatest event_time, END before START at equal
    times, then the smallest ride_id. A partial aggregate, so a busy taxi
    is folded map-side."""
    key = F.struct(F.col("event_time"), (~F.col("is_start")).alias("is_end"), (-F.col("ride_id")).alias("neg_id"))
    best = F.max_by(F.struct("ride_id", "is_start", "event_time", "start_time", "end_lon", "end_lat"), key)
    return events.groupBy("taxi_id").agg(best.alias("l")).select(
        "taxi_id", "l.ride_id", "l.is_start", "l.event_time", "l.start_time", "l.end_lon", "l.end_lat")


def latest_per_taxi_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    out = latest_per_taxi_of(src.ride_events(rides_table(spark, data_dir)))
    return out.select("taxi_id", "ride_id", "is_start", "event_time", "end_lon", "end_lat")


def ongoing_rides_of(latest: DataFrame, as_of: dt.datetime = AS_OF, minutes: int = ONGOING_MINUTES) -> DataFrame:
    elapsed = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("start_time")) / F.lit(60_000_000))
    return (latest.filter("is_start").withColumn("elapsed_minutes", elapsed.cast("bigint"))
            .filter(F.col("elapsed_minutes") >= minutes)
            .select("taxi_id", "ride_id", "start_time", "elapsed_minutes"))


def ongoing_rides_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                        minutes: int = ONGOING_MINUTES) -> DataFrame:
    seen = src.with_event_time(rides_table(spark, data_dir)).filter(F.col("event_time") <= _ts(as_of))
    events = src.ride_events(seen.drop("event_time"))
    return ongoing_rides_of(latest_per_taxi_of(events), as_of, minutes)


def latest_events(events: DataFrame) -> DataFrame:
    """Each taxi's latest event with all its columns, in the order of
    :func:`latest_per_taxi_of`."""
    key = F.struct("event_time", ~F.col("is_start"), -F.col("ride_id"))
    return events.groupBy("taxi_id").agg(F.max_by(F.struct(*events.columns), key).alias("l")).select("l.*")


def standing_filter(events: DataFrame, predicates: list[tuple[str, str, dt.datetime]],
                    active: tuple[str, str] | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Standing predicates over ride events. Each predicate is echoed
    (``QUERY``), runs once on every taxi's latest earlier event (``PBE``) and
    then on every event until the next predicate takes over (``PE``). ``active``
    holds until the first of ``predicates``; ``earlier`` has the latest events
    before ``events``."""
    def rows(found: DataFrame, query_id: str, status: str) -> DataFrame:
        return found.select(F.lit(query_id).alias("query_id"), F.lit(status).alias("status"), "ride_id", "is_start", "event_time")

    def holds(sql: str) -> Column:
        return F.coalesce(F.expr(sql).cast("boolean"), F.lit(False))

    predicates = sorted(predicates, key=lambda p: p[2])
    ends = [F.col("event_time") < _ts(p[2]) for p in predicates] + [F.lit(True)]
    parts = [rows(events.filter(ends[0] & holds(active[1])), active[0], "PE")] if active else []
    for (query_id, sql, start), end in zip(predicates, ends[1:], strict=True):
        before = events.filter(F.col("event_time") < _ts(start))
        before = latest_events(before if earlier is None else before.unionByName(earlier))
        echo = events.sparkSession.range(1).select(
            F.lit(None).cast("bigint").alias("ride_id"), F.lit(None).cast("boolean").alias("is_start"), _ts(start).alias("event_time"))
        parts += [rows(echo, query_id, "QUERY"), rows(before.filter(holds(sql)), query_id, "PBE"),
                  rows(events.filter((F.col("event_time") >= _ts(start)) & end & holds(sql)), query_id, "PE")]
    return reduce(DataFrame.unionByName, parts) if parts else rows(events.limit(0), "", "")


def dynamic_ride_filter(spark: SparkSession, data_dir: str, predicates=None) -> DataFrame:
    """Two predicates, one after the other, over all ride events."""
    return standing_filter(src.ride_events(rides_table(spark, data_dir)), predicates or DEFAULT_PREDICATES)


# ---------------------------------------------------------------- travel-time model

def travel_features(events: DataFrame) -> DataFrame:
    """Destination cell, heading sector (end towards start), planar km and
    minutes of events whose four coordinates lie in the box."""
    kept = events.filter(_all_coords_in_box())
    angle = geo.heading_angle("end_lat", "end_lon", "start_lat", "start_lon")
    return kept.select(
        "*", geo.grid_cell("end_lon", "end_lat").alias("cell"), geo.sector(angle).alias("sector"),
        geo.planar_km("start_lat", "start_lon", "end_lat", "end_lon").alias("x_km"),
        (elapsed_ms("start_time", "end_time") / F.lit(60000.0)).alias("y_min"))


def travel_sums(ends: DataFrame) -> DataFrame:
    """Per (cell, sector) of completed rides: their number, Σxy and Σxx."""
    return travel_features(ends).groupBy("cell", "sector").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x_km") * F.col("y_min")).alias("sxy"),
        F.sum(F.col("x_km") * F.col("x_km")).alias("sxx"))


def with_slope(sums: DataFrame) -> DataFrame:
    """Least squares through the origin: slope = Σxy/Σxx."""
    return sums.withColumn("slope", F.when((F.col("n") >= 2) & (F.col("sxx") != 0), F.col("sxy") / F.col("sxx")))


def fit_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_slope(travel_sums(src.ride_ends(rides_table(spark, data_dir))))


def travel_predictions(events: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """At each START, the model of END events of its (cell, sector) that
    ended strictly earlier: running sums per key in minute buckets (a hot
    cell splits into small pieces), START rows ordered before END rows at
    equal times. ``model`` has the sums of ENDs before all ``events``."""
    feats = travel_features(events)
    feats = feats.withColumn("_t", F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")))
    is_end = ~F.col("is_start")
    sums = bucketed_running_sums(
        feats, [F.col("_t"), F.desc("is_start"), F.col("ride_id")], _minute(F.col("_t")),
        {"n": F.when(is_end, 1).otherwise(0),
         "sxy": F.when(is_end, F.col("x_km") * F.col("y_min")).otherwise(0.0),
         "sxx": F.when(is_end, F.col("x_km") * F.col("x_km")).otherwise(0.0)},
        ["cell", "sector"])
    starts = sums.filter("is_start").select("ride_id", "cell", "sector", "x_km", "n", "sxy", "sxx")
    if model is not None:
        old = model.select("cell", "sector", *[F.col(c).alias(f"old_{c}") for c in ("n", "sxy", "sxx")])
        starts = starts.join(old, ["cell", "sector"], "left").withColumns(
            {c: F.col(c) + F.coalesce(F.col(f"old_{c}"), F.lit(0)) for c in ("n", "sxy", "sxx")})
    pred = F.when((F.col("n") >= 2) & (F.col("sxx") != 0),
                  (F.col("x_km") * F.col("sxy") / F.col("sxx")).cast("int")).otherwise(F.lit(-1))
    return starts.select("ride_id", "cell", "sector", pred.alias("prediction"))


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_predictions(src.ride_events(rides_table(spark, data_dir)))


def trip_events_in_order(raw_trips: DataFrame) -> DataFrame:
    """START and END events of raw completed trips, numbered from 1 by
    event time, ride id, START before END (minute buckets in parallel)."""
    events = src.trips_to_events(raw_trips)
    order = [F.asc("event_time"), F.asc("ride_id"), F.desc("is_start")]
    out = bucketed_row_number(events, order, _minute(F.col("event_time")), "seq")
    return out.select("seq", "ride_id", "is_start", "event_time", "start_time", "end_time", "taxi_id", "driver_id")


# ---------------------------------------------------------------- waits and use of the fleet

def fare_match_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival, how many ride starts get a fare and how long
    they wait for it (0 if the fare is there first): mean, 99th percentile
    and maximum in seconds."""
    first = F.min("ingest_time")
    rides = rides_table(spark, data_dir).filter("is_start").groupBy("ride_id").agg(first.alias("ride_in"))
    fares = fares_table(spark, data_dir).groupBy("ride_id").agg(first.alias("fare_in"))
    wait = F.unix_micros("fare_in") - F.unix_micros("ride_in")
    waits = rides.join(fares, "ride_id", "left").select(
        F.date_trunc("hour", "ride_in").alias("window_start"),
        F.when(wait.isNotNull(), F.greatest(wait, F.lit(0))).alias("wait"))
    hours = waits.groupBy("window_start").agg(
        F.count("wait").alias("matched"), F.count_if(F.col("wait").isNull()).alias("unmatched"),
        (F.avg("wait") / 1e6).alias("mean_wait"), (F.max("wait") / 1e6).alias("max_wait"))
    high = values_at_ranks(waits, ["window_start"], "wait", F.floor(F.col("wait") / 1_000_000),
                           {"p99": lambda n: F.ceil(n * 99 / 100)})
    return hours.join(high, "window_start", "left").select(
        "window_start", "matched", "unmatched", "mean_wait", (F.col("p99") / 1e6).alias("p99_wait"), "max_wait")


def taxi_busy_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of each UTC hour in which a taxi is on a ride. Overlapping
    rides count once; a ride adds to every hour that it touches."""
    hour = 3_600_000_000
    rides = src.ride_ends(rides_table(spark, data_dir)).filter("end_time > start_time").select(
        "taxi_id", F.unix_micros("start_time").alias("a"), F.unix_micros("end_time").alias("b"))
    touched = F.sequence(F.floor(F.col("a") / hour), F.floor((F.col("b") - 1) / hour))
    parts = rides.withColumn("h", F.explode(touched)).select(
        "taxi_id", "h", F.greatest("a", F.col("h") * hour).alias("a"), F.least("b", (F.col("h") + 1) * hour).alias("b"))
    earlier = Window.partitionBy("taxi_id", "h").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("b") - F.greatest("a", F.max("b").over(earlier)), F.lit(0))
    return parts.withColumn("busy", fresh).groupBy("taxi_id", "h").agg((F.sum("busy") / 1e6).alias("busy_seconds")).select(
        "taxi_id", F.timestamp_micros(F.col("h") * hour).alias("window_start"), "busy_seconds")
