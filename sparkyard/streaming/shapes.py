"""Pair rules over an item stream, with rules that arrive while the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.plans import shapes as batch
from sparkyard.session import shared_dir
from sparkyard.sources.tables import read_table_stream
from sparkyard.streaming.folds import OrderedJob, Tables

RULE = "seq bigint, rule_id int, first string, second string"
PENDING = "shape string, seq bigint, color string, rule_id int, first string, second string"


def match_items(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
    """Pair released items with those that wait for a partner. A rule holds for
    the items after it."""
    rules = tables["rules"].unionByName(ready.filter("rule_id is not null").select("seq", "rule_id", "first", "second"))
    items = ready.filter("rule_id is null").select("seq", "shape", "color")
    tagged = batch.items_of_rules(items, rules.withColumnRenamed("seq", "since")).filter("seq > since").drop("since")
    tagged = tables["pending"].unionByName(tagged)
    pairs = batch.pairs_of(tagged)
    done = pairs.select("rule_id", F.col("first_seq").alias("seq"))
    waiting = tagged.filter(F.col("shape") == F.col("first")).join(done, ["rule_id", "seq"], "left_anti")
    return pairs, {"rules": rules, "pending": waiting.select(*tagged.columns)}


PAIRS = OrderedJob(position="seq", delay=0, step=match_items, carried={"rules": RULE, "pending": PENDING},
                   source="if(rule_id is null, 'items', null)")


def match_pair_rules_stream(spark: SparkSession, data_dir: str, base: str | None = None, files_per_batch: int | None = None,
                            rule_dir: str | None = None) -> DataFrame:
    """Pair items by the rules of the Parquet files in ``rule_dir`` (``seq``: the
    place in the item order from which a rule holds, ``rule_id``, ``first``,
    ``second``). Without it, the rules of the batch job hold from the start."""
    if rule_dir is None:
        rule_dir = shared_dir(spark, "pair_rules")
        spark.createDataFrame([(-1, *rule) for rule in batch.DEFAULT_RULES], RULE).write.parquet(rule_dir)
    items = read_table_stream(spark, data_dir, "shape_stream", files_per_batch).select("seq", "shape", "color")
    stream = items.unionByName(spark.readStream.schema(RULE).parquet(rule_dir), allowMissingColumns=True)
    return PAIRS.run(stream, base or shared_dir(spark, "match_pair_rules"))
