"""Running Structured Streaming jobs over bounded inputs, and their sinks.

* :func:`run_available_now` runs a query until its sources are drained
  (``Trigger.AvailableNow``) with a checkpoint, so a rerun resumes from the
  saved source offsets and state.
* :func:`versioned_writer` / :func:`read_latest` give update-mode queries an
  idempotent upsert sink: each micro-batch's changed rows are written under
  their batch id (a retried batch overwrites its own folder), and the
  current table is the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def run_available_now(df: DataFrame, checkpoint: str, sink_dir: str | None = None, mode: str = "append",
                      foreach_batch=None, query_name: str | None = None,
                      state_partitions: int | None = None) -> None:
    """Run ``df`` until its sources are drained.

    Stateful operators keep the partition count of the query's first run
    (it is stored in the checkpoint). That count is ``state_partitions``, by
    default the session's default parallelism (the cluster's task slots),
    rather than a fixed shuffle setting: every state partition costs a store
    load and commit per micro-batch, whatever its size. The session setting
    is restored once the query has started with its own copy.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_dir)
    spark = df.sparkSession
    parts = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        q = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def versioned_writer(sink_dir: str):
    """foreachBatch function writing each batch under ``batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")
    return write


def read_latest(spark: SparkSession, sink_dir: str, keys: list[str], schema: StructType) -> DataFrame:
    """Current table of a versioned sink: the newest row of each key. A sink
    that no batch has reached is empty; one that can't be read is an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(sink_dir)
    cols = [c for c in df.columns if c != "batch"]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("batch"))
    return df.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*").select(*cols)
