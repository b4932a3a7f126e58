"""Trades enriched with customer profiles while both streams arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.plans import trades as batch
from sparkyard.session import shared_dir
from sparkyard.sources.tables import read_table_stream
from sparkyard.streaming.folds import SECOND, OrderedJob

PROFILE = ["customer_id", "version_id", "valid_from", "customer_info", "ingest_time"]
PROFILE_SCHEMA = "customer_id bigint, version_id bigint, valid_from timestamp, customer_info string, ingest_time timestamp"
LATE_S = 3600


def trades_and_profiles(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Both streams as one. ``id`` tells events apart: trades by their number,
    profile versions by all their values."""
    trades = read_table_stream(spark, data_dir, "trades", files_per_batch)
    profiles = read_table_stream(spark, data_dir, "trader_profiles", files_per_batch).select(*PROFILE)
    return trades.select(F.lit("trade").alias("source"), F.col("trade_id").alias("id"), *trades.columns).unionByName(
        profiles.select(F.lit("profile").alias("source"), F.xxhash64(*PROFILE).alias("id"), "*"), allowMissingColumns=True)


def _enrich(join, newest_by: list[str]):
    """A step that joins released trades to the released profiles and to the
    newest earlier profile of each customer, which is all that is carried."""
    def step(ready: DataFrame, tables: dict, until: int | None):
        profiles = tables["profiles"].unionByName(ready.filter("source = 'profile'").select(*PROFILE))
        trades = ready.filter("source = 'trade'").select("trade_id", "customer_id", "trade_time", "trade_info", "ingest_time")
        latest = profiles.groupBy("customer_id").agg(F.max_by(F.struct(*PROFILE[1:]), F.struct(*newest_by)).alias("p"))
        return join(trades, profiles), {"profiles": latest.select("customer_id", "p.*")}
    return step


ASOF = OrderedJob(
    position="unix_micros(coalesce(trade_time, valid_from))", delay=LATE_S * SECOND, keys=("source", "id"),
    step=_enrich(batch.asof_profile_join_of, ["valid_from", "ingest_time", "version_id"]),
    carried={"profiles": PROFILE_SCHEMA}, source="source", sources=2, release_late=True)
LATEST = OrderedJob(
    position="unix_micros(ingest_time)", delay=0, keys=("source", "id"),
    step=_enrich(batch.latest_profile_join_of, ["ingest_time", "version_id"]),
    carried={"profiles": PROFILE_SCHEMA}, source="source", sources=2, release_late=True)


def asof_profile_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each trade with the profile version valid at its time. A trade waits until
    no earlier version can arrive (an hour); one that is later still is answered
    at once, from the newest version known. ``base`` is the folder of an earlier
    run to go on from."""
    return ASOF.run(trades_and_profiles(spark, data_dir, files_per_batch), base or shared_dir(spark, "asof_profile_stream"))


def latest_profile_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each trade with the profile that had arrived last before it."""
    return LATEST.run(trades_and_profiles(spark, data_dir, files_per_batch), base or shared_dir(spark, "latest_profile_stream"))
