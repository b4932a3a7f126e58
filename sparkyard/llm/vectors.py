"""Vector tables in blocks: the form in which search operators meet them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sparkyard.session import ship_package

QUERY_BLOCK = 2048
INDEX_BLOCK = 8192
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(table: DataFrame, key: str, vector: str, zero: bool = True) -> DataFrame:
    """Rows (vec_id, vec, size) whose vector is there and has only finite
    components; without ``zero``, also some component that isn't 0."""
    x = F.col(vector)
    whole = x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    if not zero:
        whole &= F.exists(x, lambda v: v != 0)
    return table.filter(whole & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("vec_id"), x.cast("array<double>").alias("vec"), F.size(x).alias("size"))


def blocks(rows: DataFrame, block_rows: int, build: Callable[[np.ndarray, np.ndarray], dict]) -> DataFrame:
    """Deal rows to blocks of about ``block_rows`` and ``build`` each block's
    (ids, matrix) into named arrays. Returns ``size`` and the arrays' bytes."""
    count = max(1, -(-rows.count() // block_rows))
    probe = build(np.arange(2), np.eye(2, 4))

    def run(batches):
        for batch in batches:
            for size, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                flat = members.values
                ids = flat.field("vec_id").to_numpy(zero_copy_only=False)
                matrix = flat.field("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), size)
                order = np.argsort(ids, kind="stable")
                made = build(ids[order], matrix[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size]), *(pa.array([np.ascontiguousarray(made[k]).tobytes()], pa.binary()) for k in probe)],
                    names=["size", *probe])

    ship_package(rows.sparkSession)
    return (rows.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block"))
            .agg(F.collect_list(F.struct("vec_id", "vec")).alias("members")).select(F.col("size").cast("bigint"), "members")
            .mapInArrow(run, "size bigint, " + ", ".join(f"{k} binary" for k in probe))
            .repartition(count))


def query_block(ids: np.ndarray, matrix: np.ndarray) -> dict:
    return {"query_ids": ids, "queries": matrix}


def searched(index: DataFrame, queries: DataFrame, search: Callable[[dict], tuple]) -> DataFrame:
    """Run ``search`` on every block of the index with every block of the
    stated queries. It gives the numbers of the queries, ids and scores found."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = {n: batch.column(n)[i] for n in batch.schema.names}
                block = {n: v.as_py() if n == "size" else np.frombuffer(v.as_buffer(), np.uint8) for n, v in block.items()}
                query, ids, scores = search(block)
                query_ids = block["query_ids"].view(np.int64)[query]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(ids), pa.array(scores, pa.float64())],
                                                 names=["query_id", "vec_id", "score"])

    other = queries.withColumnRenamed("size", "query_size")
    same = (F.col("size") <= F.col("query_size")) & (F.col("size") >= F.col("query_size"))
    return index.crossJoin(other).filter(same).drop("query_size").mapInArrow(run, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what the blocks have found, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
