"""Connected-car telemetry lines.

A line has 23 fields separated by ',' or ';' (each separator may be followed
by white space). Field 0 is the car, 1 the event id, 7 consumption, 9 speed,
12 throttle, 19 engine load, 20 longitude, 21 latitude and 22 the time with
a UTC offset. Empty numbers read as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.sources.tables import project_once

SEPARATOR = r"[,;]\s*"
FIELD_COUNT = 23
NUMERIC_FIELDS = {"consumption": 7, "speed": 9, "throttle": 12, "engine_load": 19, "lon": 20, "lat": 21}
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EVENT_COLUMNS = ["line_id", "id", "car_id", "ts", "lon", "lat", "consumption", "speed", "throttle", "engine_load"]


def _number(text: Column) -> Column:
    return F.when(text == "", F.lit(0.0)).when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_car_lines(lines: DataFrame) -> DataFrame:
    split = project_once(lines, F.col("line_id"), F.col("line"), F.split(F.col("line"), SEPARATOR, -1).alias("f"))
    f = F.col("f")
    t = F.get(f, 22)
    ts = F.when(t.rlike(TIME_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))
    typed = project_once(
        split, F.col("line_id"), F.col("line"), F.size(f).alias("_n"), F.get(f, 1).alias("id"), F.get(f, 0).alias("car_id"), ts.alias("ts"),
        *[_number(F.get(f, i)).alias(name) for name, i in NUMERIC_FIELDS.items()])
    ok = F.col("_n") == FIELD_COUNT
    for c in ["ts"] + list(NUMERIC_FIELDS):
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def car_event_rows(lines: DataFrame) -> DataFrame:
    """Valid lines as typed events, repeats kept."""
    return parse_car_lines(lines).filter("ok").select(*EVENT_COLUMNS)


def car_quarantine(lines: DataFrame) -> DataFrame:
    return parse_car_lines(lines).filter(~F.col("ok")).select("line_id", "line")


def unique_car_events(lines: DataFrame) -> DataFrame:
    """One event per (car_id, id): the valid line with the smallest line_id."""
    ev = car_event_rows(lines)
    others = [c for c in EVENT_COLUMNS if c not in ("car_id", "id", "line_id")]
    best = F.min(F.struct("line_id", *others))
    return ev.groupBy("car_id", "id").agg(best.alias("e")).select("car_id", "id", "e.*").select(*EVENT_COLUMNS)
