"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from sparkyard.session import shared_dir

SLICE_BYTES = 2_000_000
BATCH_BYTES = 4_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The folders that the running operator has made for tables on its way.
PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back, which
    cuts its lineage and survives lost executors. Meanwhile, rows go to Python in
    small batches: each is held by the JVM and by Python, for every running task."""
    path = shared_dir(spark, purpose)
    if (passing := PASSING.get()) is not None:
        passing.append(path)
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def stores_result_only(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``operator`` returns, and then remove the tables that it has
    stored on its way, which together can be larger than its input."""

    @wraps(operator)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        passing: list[str] = []
        outer = PASSING.set(passing)
        try:
            result = operator(spark, *args, **kwargs)
            PASSING.reset(outer)
            return stored(spark, result, operator.__name__)
        finally:
            if PASSING.get() is passing:
                PASSING.reset(outer)
            for made in passing:
                path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return run


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of
    ``column`` (one row at least), which bounds a task's working memory."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
            if size and size + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)
