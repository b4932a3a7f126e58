"""Sessions, segments and ordered events of cars while their lines arrive.

Only the events of what is still open are carried: the current session of a car,
or what it has sent since its last stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.plans import cars as batch
from sparkyard.session import shared_dir
from sparkyard.sources import cars as src
from sparkyard.sources.tables import read_table_stream
from sparkyard.streaming.folds import SECOND, OrderedJob, Tables, numbering

LATE_S = 120
EVENT = ("line_id bigint, id string, car_id string, ts timestamp, lon double, lat double, consumption double, "
         "speed double, throttle double, engine_load double")


def car_events(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return src.car_event_rows(read_table_stream(spark, data_dir, "car_event_lines", files_per_batch))


def close_sessions(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """Sessions that no event can lengthen any more."""
    events = tables["open"].unionByName(ready)
    sessions = batch.driving_sessions_of(events)
    if until is None:
        return sessions, tables
    still_open = F.unix_micros("session_end") + batch.SESSION_GAP_S * SECOND >= until
    starts = sessions.filter(still_open).select("car_id", "session_start")
    kept = events.join(starts, "car_id").filter(F.col("ts") >= F.col("session_start")).select(*events.columns)
    return sessions.filter(~still_open), {"open": kept}


def close_segments(need_stop_before: bool):
    """A step that gives the segments that end in a released stop."""
    def step(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
        events = tables["open"].unionByName(ready)
        place = F.struct("ts", "id")
        stops = events.filter("speed = 0").groupBy("car_id").agg(F.max(place).alias("stop"))
        kept = events.join(stops, "car_id", "left").filter(F.col("stop").isNull() | (place >= F.col("stop")))
        return batch.segments_of(events, need_stop_before), {"open": kept.select(*events.columns)}
    return step


def count_per_second(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    return ready.groupBy(F.window("ts", "1 second").start.alias("window_start"), "car_id").agg(
        F.count(F.lit(1)).alias("events")), {}


def _once(step, **options) -> OrderedJob:
    """A job over single events: of repeated lines, the first counts."""
    return OrderedJob(**({"position": "unix_micros(ts)", "delay": LATE_S * SECOND, "keys": ("car_id", "id"),
                          "arrival": "line_id", "step": step} | options))


SESSIONS = _once(close_sessions, carried={"open": EVENT})
STOP_SEGMENTS = _once(close_segments(False), carried={"open": EVENT})
BOUNDED_SEGMENTS = _once(close_segments(True), carried={"open": EVENT})
# The events of one second share a position, so they are released together.
PER_SECOND = _once(count_per_second, position="unix_seconds(ts)", delay=LATE_S, remember=24 * 3600)
SORTED = OrderedJob(
    position="unix_micros(ts)", delay=batch.SORT_DELAY_S * SECOND, late_after=("line_id", 100_000), carried={"counts": "car_id string, n bigint"},
    step=numbering(["ts", "id", "line_id"], "floor(unix_micros(ts) / 60000000)", "seq", ["car_id"], ["car_id", "seq", "line_id", "id", "ts"]))


def _job(job: OrderedJob, name: str):
    def run(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
        return job.run(car_events(spark, data_dir, files_per_batch), base or shared_dir(spark, name))
    return run


driving_sessions_stream = _job(SESSIONS, "driving_sessions_stream")
stop_segments_stream = _job(STOP_SEGMENTS, "stop_segments_stream")
bounded_segments_stream = _job(BOUNDED_SEGMENTS, "bounded_segments_stream")
car_event_sort_stream = _job(SORTED, "car_event_sort_stream")
car_events_per_second_stream = _job(PER_SECOND, "car_events_per_second_stream")
