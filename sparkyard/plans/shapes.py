"""Pair rules over a keyed item stream.

Rule ``(first, second)``: per key, walking items in sequence order, an item
of shape ``second`` pairs with every pending ``first`` item and clears them;
then, if its shape is ``first``, it becomes pending. Equivalently, each
``first`` item pairs with the next ``second`` item strictly after it. That
partner is found by counting ``second`` items up to each row (a bucketed
running count) and joining to the ``second`` items numbered per key, so no
key is handled by one task and no pair list is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.ordering import bucketed_running_sums
from sparkyard.sources.tables import read_table

# The broadcast rule of the shape stream: (rule id, first shape, second shape).
DEFAULT_RULES = [(1, "rectangle", "triangle")]
SEQ_BUCKET = 65536


def items_of_rules(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Each item with every rule that names its shape. Adaptive execution
    broadcasts the rules if they are measured as small, and else splits a
    dominant shape."""
    rule_shapes = rules.select(*rules.columns, F.explode(F.array_distinct(F.array("first", "second"))).alias("shape"))
    return items.join(rule_shapes, "shape")


def pairs_of(tagged: DataFrame, key: str = "color", order: str = "seq") -> DataFrame:
    """The pairs among items that :func:`items_of_rules` has tagged."""
    counted = bucketed_running_sums(
        tagged, [F.col(order)], F.floor(F.col(order) / SEQ_BUCKET),
        {"seconds_upto": F.when(F.col("shape") == F.col("second"), 1).otherwise(0)},
        [key, "rule_id"])
    firsts = counted.filter(F.col("shape") == F.col("first")).select(
        key, "rule_id", F.col(order).alias("first_seq"), (F.col("seconds_upto") + 1).alias("k"))
    seconds = counted.filter(F.col("shape") == F.col("second")).select(
        F.col(key).alias("_key"), F.col("rule_id").alias("_rule"), F.col(order).alias("second_seq"),
        F.col("seconds_upto").alias("_k"))
    cond = (firsts[key].eqNullSafe(seconds["_key"]) & (firsts["rule_id"] == seconds["_rule"])
            & (firsts["k"] == seconds["_k"]))
    return firsts.join(seconds, cond).select(key, F.col("rule_id").cast("int"), "first_seq", "second_seq")


def match_pair_rules_of(items: DataFrame, rules: DataFrame, key: str = "color", order: str = "seq") -> DataFrame:
    return pairs_of(items_of_rules(items, rules), key, order)


def match_pair_rules(spark: SparkSession, data_dir: str, rules=None) -> DataFrame:
    rules_df = spark.createDataFrame(list(rules or DEFAULT_RULES), "rule_id int, first string, second string")
    items = read_table(spark, data_dir, "shape_stream").select("seq", "shape", "color")
    return match_pair_rules_of(items, rules_df)
