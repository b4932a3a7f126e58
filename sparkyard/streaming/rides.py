"""Taxi jobs that keep tables up to date while ride events arrive: the latest
event of every taxi, open rides, standing requests and predicates, and a
travel-time model that learns from every ride end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.plans import nearest, taxi as batch
from sparkyard.session import shared_dir
from sparkyard.sources import rides as src
from sparkyard.sources.tables import read_table_stream
from sparkyard.streaming.folds import SECOND, OrderedJob, Tables, behind_arrivals, fold_stream, numbering, written_rows

# Ride events arrive up to 45 minutes late.
LATE_S = 3600
RIDE = ("ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon double, start_lat double, end_lon double, "
        "end_lat double, passenger_cnt smallint, taxi_id bigint, driver_id bigint, ingest_time timestamp, event_time timestamp")
REQUEST = "query_id bigint, lon double, lat double, query_time timestamp"
MODEL = "cell int, sector int, n bigint, sxy double, sxx double"
ARRIVAL = ("unix_micros(ingest_time)", SECOND)
EVENT_KEY = ("ride_id", "is_start")


def ride_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    rides = src.with_event_time(read_table_stream(spark, data_dir, "taxi_rides", files_per_batch))
    return rides.select(*[c.split()[0] for c in RIDE.split(", ")])


# ---------------------------------------------------------------- lateness and order

def late_rides_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Write every ride event at once to one of two outputs, ``<base>/on_time``
    and ``<base>/late``, and return both. The largest event time so far is kept
    across micro-batches."""
    base, columns = base or shared_dir(spark, "late_rides_stream"), ["ride_id", "is_start", "event_time", "ingest_time"]

    def route(events: DataFrame, tables: Tables) -> tuple[Tables, Tables]:
        newest = tables["newest"].agg(F.max("position")).first()[0]
        tagged = behind_arrivals(events, "unix_micros(event_time)", ARRIVAL[0], batch.LATE_DELAY_S * SECOND, newest, ARRIVAL[1])
        seen = events.select(F.unix_micros("event_time").alias("position")).unionByName(tables["newest"])
        return ({"late": tagged.filter("late").select(*columns), "on_time": tagged.filter("not late").select(*columns)},
                {"newest": seen.agg(F.max("position").alias("position"))})

    stream = ride_stream(spark, data_dir, files_per_batch)
    fold_stream(stream, base, route, {"newest": "position bigint"})
    schema = stream.select(*columns).schema
    return written_rows(spark, base, "on_time", schema).withColumn("status", F.lit("on_time")).unionByName(
        written_rows(spark, base, "late", schema).withColumn("status", F.lit("late")))


def late_ride_counts_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Late ride events per second of arrival, from the output of late rides."""
    late = late_rides_stream(spark, data_dir, base, files_per_batch).filter("status = 'late'")
    return late.groupBy(F.window("ingest_time", "1 second").start.alias("window_start")).agg(F.count(F.lit(1)).alias("late_rows"))


EVENT_ORDER = ["event_time", "ride_id", "not is_start"]
MINUTE = "floor(unix_micros(event_time) / 60000000)"
SORTED = OrderedJob(
    position="unix_micros(event_time)", delay=batch.LATE_DELAY_S * SECOND, late_after=ARRIVAL, carried={"counts": "n bigint"},
    step=numbering([*EVENT_ORDER, "ingest_time"], MINUTE, "seq", [], ["seq", "ride_id", "is_start", "event_time", "ingest_time"]))


def _once(step, carried: dict[str, str], **options) -> OrderedJob:
    """A job over single events: of repeated deliveries, the first counts."""
    return OrderedJob(**({"position": "unix_micros(event_time)", "delay": LATE_S * SECOND, "keys": EVENT_KEY,
                          "step": step, "carried": carried} | options))


RUNNING_COUNT = _once(
    numbering(EVENT_ORDER, MINUTE, "count_so_far", ["driver_id"], ["driver_id", "ride_id", "is_start", "event_time", "count_so_far"]),
    {"counts": "driver_id bigint, n bigint"})


# ---------------------------------------------------------------- latest event per taxi

def keep_latest(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    return ready.limit(0), {"latest": batch.latest_events(tables["latest"].unionByName(ready))}


# Only repeats matter here, not the order of events, so none waits.
LATEST = _once(keep_latest, {"latest": RIDE}, delay=0, release_late=True)


def latest_events_table(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None,
                        until: dt.datetime | None = None) -> DataFrame:
    """The table of every taxi's latest event, brought up to date with the
    stream; with ``until``, as it was at that instant."""
    rides = ride_stream(spark, data_dir, files_per_batch)
    if until is not None:
        rides = rides.filter(F.col("event_time") <= F.lit(until))
    return LATEST.advance(rides, base or shared_dir(spark, "latest_events"))[1]["latest"]


# ---------------------------------------------------------------- long rides

def close_long_rides(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """Alerts of rides that can't end in time any more. Starts without an end
    wait until then, ends without a start for a day."""
    events = tables["open"].unionByName(ready)
    alerts, limit = batch.long_ride_alerts_of(events), batch.LONG_RIDE_S * SECOND
    if until is None:
        return alerts, tables
    whole = events.groupBy("ride_id").agg(F.count_distinct("is_start").alias("n")).filter("n = 2").hint("merge")
    waits = F.unix_micros("event_time") >= F.when(F.col("is_start"), until - limit).otherwise(until - 24 * 3600 * SECOND)
    return (alerts.filter(F.unix_micros("start_time") < until - limit),
            {"open": events.filter(waits).join(whole, "ride_id", "left_anti").select(*events.columns)})


LONG_RIDES = _once(close_long_rides, {"open": RIDE}, release_late=True)


# ---------------------------------------------------------------- travel-time model

def learn(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """Predict the time of starting rides, then learn from those that ended."""
    sums = tables["model"].unionByName(batch.travel_sums(ready.filter("not is_start")))
    model = sums.groupBy("cell", "sector").agg(*[F.sum(c).alias(c) for c in ("n", "sxy", "sxx")])
    return batch.travel_predictions(ready, tables["model"]), {"model": model}


TRAVEL_TIME = _once(learn, {"model": MODEL})


def travel_model_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The model after all ride ends that have arrived."""
    stream = ride_stream(spark, data_dir, files_per_batch)
    return batch.with_slope(TRAVEL_TIME.advance(stream, base or shared_dir(spark, "travel_model"))[1]["model"])


# ---------------------------------------------------------------- standing requests

def rides_and_requests(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ride ends and pickup requests as one stream."""
    ends = ride_stream(spark, data_dir, files_per_batch).filter("not is_start")
    return ends.unionByName(read_table_stream(spark, data_dir, "pickup_requests", files_per_batch), allowMissingColumns=True)


def _requests(events: DataFrame) -> DataFrame:
    return events.filter("query_id is not null").select("query_id", "lon", "lat", "query_time")


def _ends(events: DataFrame) -> DataFrame:
    """Ride ends of released events, which hold each ride end once."""
    return nearest.located_ends(events.filter("query_id is null"))


def offer_closer_taxis(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """Each closer end for the requests that are alive. A request is carried
    with its smallest distance until its time is up."""
    alive = tables["alive"].unionByName(_requests(ready), allowMissingColumns=True)
    found = nearest.nearest_taxi_updates_of(_ends(ready), alive).persist()
    closest = found.groupBy("query_id").agg(F.min("km").alias("km"))
    open_until = F.unix_micros("query_time") + nearest.QUERY_TTL_S * SECOND
    kept = alive.filter(open_until > (until or 0)).join(closest, "query_id", "left")
    return found, {"alive": kept.select("query_id", "lon", "lat", "query_time", F.least("best", "km").alias("best"))}


def keep_nearest(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """The nearest end so far of every request."""
    known = tables["nearest"].unionByName(_requests(ready), allowMissingColumns=True)
    found = nearest.nearest_taxi_of(ready.sparkSession, _ends(ready), known).select(
        "query_id", F.struct("km", "ride_id", "taxi_id").alias("new"))
    old = F.when(F.col("km").isNotNull(), F.struct("km", "ride_id", "taxi_id"))
    best = known.join(found, "query_id", "left").withColumn("best", F.least(old, "new"))
    return ready.limit(0), {"nearest": best.select("query_id", "lon", "lat", "query_time", "best.km", "best.ride_id", "best.taxi_id")}


STANDING = {"position": "unix_micros(coalesce(query_time, event_time))", "keys": (*EVENT_KEY, "query_id"),
            "source": "if(query_id is null, 'ends', 'requests')", "sources": 2}
CLOSER_TAXIS = _once(offer_closer_taxis, {"alive": f"{REQUEST}, best double"}, **STANDING)
NEAREST_TAXI = _once(keep_nearest, {"nearest": f"{REQUEST}, km double, ride_id bigint, taxi_id bigint"}, release_late=True, **STANDING)


def nearest_taxi_updates_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Each closer ride end of a request during its 15 minutes."""
    return CLOSER_TAXIS.run(rides_and_requests(spark, data_dir, files_per_batch), base or shared_dir(spark, "closer_taxis"))


def nearest_taxi_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The nearest ride end that has arrived for each request."""
    stream = rides_and_requests(spark, data_dir, files_per_batch)
    found = NEAREST_TAXI.advance(stream, base or shared_dir(spark, "nearest_taxi"))[1]["nearest"]
    return found.filter("ride_id is not null").select("query_id", "ride_id", "taxi_id", "km")


# ---------------------------------------------------------------- standing predicates

PREDICATE = "query_id string, predicate string, effective timestamp"


def apply_predicates(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """Run the predicate in force on the released events, and those that take
    over among them. A predicate is SQL that becomes part of the plan, so the
    few new ones are read by the driver."""
    controls = [tuple(r) for r in ready.filter("predicate is not null").select("query_id", "predicate", "effective")
                .orderBy("effective").collect()]
    events = ready.filter("predicate is null").drop("query_id", "predicate", "effective")
    active = [tuple(r) for r in tables["active"].collect()]
    found = batch.standing_filter(events, controls, active[0][:2] if active else None, tables["latest"])
    return found, {"latest": batch.latest_events(tables["latest"].unionByName(events)),
                   "active": ready.sparkSession.createDataFrame((active + controls)[-1:], PREDICATE)}


PREDICATES = _once(
    apply_predicates, {"latest": RIDE, "active": PREDICATE}, position="unix_micros(coalesce(effective, event_time))",
    keys=(*EVENT_KEY, "query_id", "effective"), source="if(predicate is null, 'rides', null)")


def dynamic_ride_filter_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None,
                               control_dir: str | None = None) -> DataFrame:
    """Filter ride events by predicates that a second stream changes while the
    job runs: Parquet files in ``control_dir`` with ``query_id``, ``predicate``
    (SQL over a ride event) and ``effective``. Without it, the predicates of the
    batch job are used."""
    if control_dir is None:
        control_dir = shared_dir(spark, "predicates")
        spark.createDataFrame(batch.DEFAULT_PREDICATES, "query_id string, predicate string, effective timestamp").write.parquet(control_dir)
    controls = spark.readStream.schema(PREDICATE).parquet(control_dir)
    stream = ride_stream(spark, data_dir, files_per_batch).unionByName(controls, allowMissingColumns=True)
    return PREDICATES.run(stream, base or shared_dir(spark, "dynamic_ride_filter"))


def _job(job: OrderedJob, name: str):
    def run(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
        return job.run(ride_stream(spark, data_dir, files_per_batch), base or shared_dir(spark, name))
    return run


ride_event_sort_stream = _job(SORTED, "ride_event_sort")
running_ride_count_stream = _job(RUNNING_COUNT, "running_ride_count")
long_ride_alert_stream = _job(LONG_RIDES, "long_ride_alerts")
travel_prediction_stream = _job(TRAVEL_TIME, "travel_predictions")
