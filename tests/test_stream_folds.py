"""Stream jobs that carry state: over several micro-batches and a restart they
must return what their batch forms return over the whole tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from sparkyard.plans import taxi
from sparkyard.session import shared_dir
from sparkyard.sources.tables import read_table
from sparkyard.streaming import rides as ride_streams
from sparkyard.streaming import shapes as shape_streams


def deliver(spark, source: str, target: str, tables: dict[str, str], part: int, parts: int = 3) -> None:
    """Append one of ``parts`` files to each table of ``target``: the rows that
    arrive in that part of the time, by the given column."""
    for name, arrival in tables.items():
        rows = read_table(spark, source, name)
        at = F.unix_micros(arrival) if rows.schema[arrival].dataType.typeName() == "timestamp" else F.col(arrival)
        low, high = read_table(spark, source, next(iter(tables))).agg(F.min(at), F.max(at)).first() if arrival == "ingest_time" else rows.agg(F.min(at), F.max(at)).first()
        share = F.greatest(F.lit(0), F.least(F.lit(parts - 1), F.floor((at - low) * parts / (high - low + 1))))
        rows.filter(share == part).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


CAR_LINES = {"car_event_lines": "line_id"}
RIDES = {"taxi_rides": "ingest_time"}
REQUESTS = {"taxi_rides": "ingest_time", "pickup_requests": "query_time"}


def test_a_repeated_micro_batch_changes_nothing(spark, tiny_dir):
    """A job that stops between writing a micro-batch and committing it runs that
    micro-batch again."""
    target, base = shared_dir(spark, "arriving"), shared_dir(spark, "repeated")
    for part in range(2):
        deliver(spark, tiny_dir, target, RIDES, part)
    first = rows_of_spark(ride_streams.long_ride_alert_stream(spark, target, base, files_per_batch=1))
    commits = f"{base.removeprefix('file:')}/checkpoint/commits"
    for name in os.listdir(commits):
        if name.strip(".crc") == "1":
            os.remove(f"{commits}/{name}")
    again = rows_of_spark(ride_streams.long_ride_alert_stream(spark, target, base, files_per_batch=1))
    assert first and sorted(map(str, again)) == sorted(map(str, first))


def test_rules_that_arrive_later_hold_from_their_place(spark, tiny_dir):
    target, base, rules = (shared_dir(spark, name) for name in ("arriving", "late_rules", "rules"))
    items = sorted(tuple(r) for r in read_table(spark, tiny_dir, "shape_stream").select("seq", "shape", "color").collect())
    middle = items[len(items) * 3 // 4][0]
    known = [(-1, 1, "rectangle", "triangle"), (middle, 2, "circle", "circle")]
    for part, rule in ((0, known[0]), (1, known[1])):
        deliver(spark, tiny_dir, target, {"shape_stream": "seq"}, part, parts=2)
        spark.createDataFrame([rule], shape_streams.RULE).write.mode("append").parquet(rules)
        got = shape_streams.match_pair_rules_stream(spark, target, base, rule_dir=rules).collect()
    want, pending = [], {}
    for seq, shape, color in items:
        for since, rule, first, second in known:
            if seq > since:
                waiting = pending.setdefault((rule, color), [])
                if shape == second:
                    want += [(color, rule, s, seq) for s in waiting]
                    waiting.clear()
                if shape == first:
                    waiting.append(seq)
    assert {w[1] for w in want} == {1, 2} and sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_predicates_that_arrive_later_take_over(spark, tiny_dir):
    target, base, controls = (shared_dir(spark, name) for name in ("arriving", "late_predicates", "controls"))
    known = [("few", "passenger_cnt < 3", dt.datetime(2024, 3, 4, 6, tzinfo=dt.timezone.utc)),
             ("long", "taxi_id % 2 = 0", dt.datetime(2024, 3, 6, 12, tzinfo=dt.timezone.utc))]
    for part, predicate in ((0, known[0]), (1, known[1])):
        deliver(spark, tiny_dir, target, RIDES, part, parts=2)
        spark.createDataFrame([predicate], ride_streams.PREDICATE).write.mode("append").parquet(controls)
        got = ride_streams.dynamic_ride_filter_stream(spark, target, base, control_dir=controls)
    ok, message = same_rows(rows_of_spark(got), rows_of_spark(taxi.dynamic_ride_filter(spark, tiny_dir, known)))
    assert ok, message


def test_known_events_do_not_pass_through_the_driver(spark, tiny_dir):
    """Tables of a day's events are joined where they lie, however small."""
    job = ride_streams.LONG_RIDES
    rides = taxi.src.with_event_time(read_table(spark, tiny_dir, "taxi_rides")).select(*[c.split()[0] for c in ride_streams.RIDE.split(", ")])
    outputs, tables = job.fold(rides, {name: spark.createDataFrame([], schema) for name, schema in job.schemas(rides.schema).items()})
    for df in (outputs["out"], tables["open"]):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
