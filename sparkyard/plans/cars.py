"""Connected-car jobs: ingest, sessions, stop-delimited segments, ordering.

Segments are found with a running count of stops per car (a bucketed
running sum, so a car sending a large share of the lines is not one task):
every moving event carries the number of stops before it, which names its
run, and a run is closed when the car has a later stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.operators.ordering import bucketed_row_number, bucketed_running_sums, prior_max
from sparkyard.sources import cars as src
from sparkyard.sources.tables import read_lines_for_parsing, read_table

SESSION_GAP_S = 15
SORT_DELAY_S = 30
# Erraticness labels: below 2.5 calm, below 5 busy, otherwise crazy.
CALM_BELOW, BUSY_BELOW = 2.5, 5.0


def _lines(spark, data_dir):
    return read_lines_for_parsing(spark, data_dir, "car_event_lines")


def _minute(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def label(erraticness: Column) -> Column:
    return (F.when(erraticness < CALM_BELOW, "calm").when(erraticness < BUSY_BELOW, "busy")
            .when(erraticness.isNotNull(), "crazy"))


def summary_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("events"), F.max("speed").cast("int").alias("max_speed"),
            F.stddev_pop("throttle").alias("erraticness")]


def ingest_car_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.car_event_rows(_lines(spark, data_dir))


def car_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.car_quarantine(_lines(spark, data_dir))


def driving_sessions_of(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Gap sessions per car; events exactly ``gap_s`` apart share a session.
    An event opens a session if the one before it, in its own minute or an
    earlier one, is further back; the sessions opened so far number them."""
    minutes = events.filter("ts is not null").withColumn("_minute", _minute(F.col("ts")))
    ends = minutes.groupBy("car_id", "_minute").agg(F.max("ts").alias("_end"))
    ends = ends.select("car_id", "_minute", F.lag("_end").over(Window.partitionBy("car_id").orderBy("_minute")).alias("_end"))
    inside = F.lag("ts").over(Window.partitionBy("car_id", "_minute").orderBy("ts"))
    before = F.unix_micros(F.coalesce("_inside", "_end"))
    opens = F.when(F.unix_micros("ts") - before <= gap_s * 1_000_000, 0).otherwise(1)
    opened = minutes.withColumn("_inside", inside).join(ends, ["car_id", "_minute"]).withColumn("_opens", opens)
    numbered = bucketed_running_sums(opened, [F.col("ts"), F.desc("_opens")], F.col("_minute"),
                                     {"_session": F.col("_opens")}, ["car_id"])
    s = numbered.groupBy("car_id", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), *summary_aggs())
    return s.select("car_id", "session_start", "session_end", "events", "max_speed", "erraticness",
                    label(F.col("erraticness")).alias("label"))


def driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving_sessions_of(src.unique_car_events(_lines(spark, data_dir)))


def segments_of(events: DataFrame, need_stop_before: bool) -> DataFrame:
    """Runs of moving events (speed != 0) followed by a stop, per car in
    (ts, id) order; with ``need_stop_before`` the run must also follow a stop."""
    is_stop = (F.col("speed") == 0)
    counted = bucketed_running_sums(
        events, [F.col("ts"), F.col("id")], _minute(F.col("ts")),
        {"stops_before": F.when(is_stop, 1).otherwise(0)}, ["car_id"], inclusive=False)
    totals = events.groupBy("car_id").agg(F.count_if(is_stop).alias("stops_total"))
    moving = counted.filter(~is_stop).join(totals, "car_id")
    closed = F.col("stops_before") < F.col("stops_total")
    if need_stop_before:
        closed = closed & (F.col("stops_before") > 0)
    seg = moving.filter(closed).groupBy("car_id", "stops_before").agg(
        F.min("ts").alias("segment_start"), *summary_aggs())
    return seg.select("car_id", "segment_start", "events", "max_speed", "erraticness",
                      label(F.col("erraticness")).alias("label"))


def stop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments_of(src.unique_car_events(_lines(spark, data_dir)), need_stop_before=False)


def bounded_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments_of(src.unique_car_events(_lines(spark, data_dir)), need_stop_before=True)


def driving_segments_per_car_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean length (in events) of the stop-delimited segments of
    each car, by the UTC hour in which a segment begins."""
    hour = F.date_trunc("hour", "segment_start").alias("window_start")
    return stop_segments(spark, data_dir).groupBy("car_id", hour).agg(
        F.count(F.lit(1)).alias("segments"), F.avg("events").alias("mean_length"))


def car_event_sort(spark: SparkSession, data_dir: str, delay_s: int = SORT_DELAY_S) -> DataFrame:
    """Per-car time order of the lines that were not late on arrival; a line
    is late when its time is more than ``delay_s`` below the largest time of
    all earlier lines (arrival = line_id)."""
    ev = src.car_event_rows(_lines(spark, data_dir)).withColumn("_t", F.unix_micros("ts"))
    tagged = prior_max(ev, "line_id", "_t", 100_000, "_wm")
    on_time = tagged.filter(F.col("_wm").isNull() | (F.col("_t") >= F.col("_wm") - F.lit(delay_s * 1_000_000)))
    out = bucketed_row_number(on_time, [F.col("ts"), F.col("id"), F.col("line_id")], _minute(F.col("ts")),
                              "seq", ["car_id"])
    return out.select("car_id", "seq", "line_id", "id", "ts")


def car_events_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = src.unique_car_events(_lines(spark, data_dir))
    return (ev.groupBy(F.window("ts", "1 second").start.alias("window_start"), "car_id")
            .agg(F.count(F.lit(1)).alias("events")))
