"""Trade enrichment with customer profile versions.

Both joins are temporal: the profile a trade gets is the latest one by an
order key (validity time, or arrival time) not after the trade. Trades and
profiles are merged into one ordered stream per customer and the latest
profile is carried forward as a running maximum of a struct led by that
order key. The running maximum is bucketed by minute, so a customer with a
large share of the trades is still processed in small parallel pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.ordering import bucketed_running_max
from sparkyard.sources.rides import earliest_per_key
from sparkyard.sources.tables import read_table


def _minute(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def unique_trades(trades: DataFrame) -> DataFrame:
    return earliest_per_key(trades, ["trade_id"])


def _carry_latest(trades: DataFrame, profiles: DataFrame, t_trade: str, t_profile: str,
                  key_fields: list[str]) -> DataFrame:
    """For each trade, the profile with the greatest struct(key_fields)
    among profiles of its customer with ``t_profile <= t_trade``."""
    prof = profiles.select(
        "customer_id", F.col(t_profile).alias("_t"), F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in key_fields], "version_id", "customer_info").alias("_p"),
        F.lit(None).cast("bigint").alias("trade_id"))
    trd = trades.select(
        "customer_id", F.col(t_trade).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(prof.schema["_p"].dataType).alias("_p"), "trade_id")
    merged = prof.unionByName(trd)
    carried = bucketed_running_max(merged, [F.col("_t"), F.col("_kind")], _minute(F.col("_t")),
                                   F.col("_p"), "_latest", ["customer_id"])
    found = carried.filter(F.col("_kind") == 1).select("trade_id", "_latest")
    return trades.join(found, "trade_id", "left")


def asof_profile_join_of(trades: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of each trade to the version valid at its event time:
    greatest valid_from <= trade_time, then greatest ingest_time, then
    greatest version_id."""
    t = unique_trades(trades)
    j = _carry_latest(t, profiles, "trade_time", "valid_from", ["valid_from", "ingest_time"])
    return j.select("trade_id", "customer_id", "trade_time", "trade_info",
                    F.col("_latest.version_id").alias("version_id"),
                    F.col("_latest.customer_info").alias("customer_info"))


def asof_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof_profile_join_of(read_table(spark, data_dir, "trades"),
                                read_table(spark, data_dir, "trader_profiles"))


def latest_profile_join_of(trades: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each trade with the profile that arrived last at or before the
    trade's arrival (ties: greatest version_id); never revised."""
    t = unique_trades(trades)
    j = _carry_latest(t, profiles, "ingest_time", "ingest_time", ["ingest_time"])
    return j.select("trade_id", "customer_id", "trade_time",
                    F.col("_latest.version_id").alias("version_id"),
                    F.col("_latest.customer_info").alias("customer_info"))


def latest_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_profile_join_of(read_table(spark, data_dir, "trades"),
                                  read_table(spark, data_dir, "trader_profiles"))
