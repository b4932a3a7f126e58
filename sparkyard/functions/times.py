"""Time column expressions shared by the ride, fare and car jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ride_event_time() -> Column:
    """The event's own time: pickup for START rows, drop-off for END rows."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def elapsed_ms(first, second) -> Column:
    """Signed ``second - first`` in whole milliseconds."""
    first = F.col(first) if isinstance(first, str) else first
    second = F.col(second) if isinstance(second, str) else second
    return F.timestamp_diff("MILLISECOND", first, second)


def elapsed_minutes(first, second) -> Column:
    """Signed ``second - first`` in fractional minutes."""
    return elapsed_ms(first, second) / F.lit(60000.0)


def micros(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)
