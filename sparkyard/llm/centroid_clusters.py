"""Exact k-means on whole numbers with zone maps.

Vectors are put in the order of a Hilbert curve and cut into blocks, so that a
block holds neighbours. Each block keeps the box that its vectors span. Before
vectors are compared, the box tells which centroids can be nearest to any of
them; the others are never looked at."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkyard.llm.common import stored
from sparkyard.session import ship_package

SCALE = 1024
# Squared distances of vectors with up to 64 such components fit a long.
LARGEST = 1 << 27
BLOCK_ROWS = 512
CURVE_BITS = 2
BLOCK = "ids array<bigint>, vectors binary, low binary, high binary"
RESULT = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where grid cells (rows of ``bits``-bit coordinates) lie on the Hilbert
    curve, as rows of bytes that sort like the curve. John Skilling's method:
    undo the turns of the curve from the coarsest bit down, then the Gray code,
    and interleave the bits."""
    x = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = np.uint32((1 << bit) - 1)
        for row in x:
            inverted = (row >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (x[0] ^ row) & lower).astype(np.uint32)
            x[0] ^= np.where(inverted, lower, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= turned
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return np.packbits(planes.reshape(-1, x.shape[1]), axis=0).T


def whole_vectors(table: DataFrame, key: str, vector: str, dimensions: int) -> DataFrame:
    """Rows (vec_id, v) of vectors that are whole, with components as floor(1024 * x)."""
    x = F.col(vector)
    whole = (F.size(x) == dimensions) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return table.filter(x.isNotNull() & whole).select(F.col(key).cast("bigint").alias("vec_id"), scaled.alias("v"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def vector_blocks(rows: DataFrame, dimensions: int, block_rows: int) -> DataFrame:
    """Blocks of neighbours. The curve runs over a grid around the mean of each
    component, the most spread components first, as they decide the order."""
    spread = rows.select(
        F.array(*[F.avg(F.col("v")[i]) for i in range(dimensions)]).alias("mean"),
        F.array(*[F.coalesce(F.stddev_pop(F.col("v")[i]), F.lit(0.0)) for i in range(dimensions)]).alias("width")).first()
    mean, width = (np.array(x, float) for x in spread)
    leading, cells = np.argsort(-width, kind="stable"), 1 << CURVE_BITS

    def place(batches):
        for batch in batches:
            vectors = matrix(batch.column(1), dimensions)
            if np.abs(vectors).max(initial=0) >= LARGEST:
                raise ValueError(f"components must be below {LARGEST // SCALE}: squared distances would not fit a long")
            steps = (vectors - mean) / np.maximum(width, 1) * (cells / 4) + cells / 2
            keys = hilbert_keys(np.clip(steps, 0, cells - 1).astype(np.uint32)[:, leading], CURVE_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k.tobytes() for k in keys], pa.binary()), batch.column(0),
                 pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary())], names=["place", "vec_id", "v"])

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                vectors = np.frombuffer(b"".join(part.column(1).to_pylist()), "<i4").reshape(-1, dimensions)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (vectors, vectors.min(axis=0), vectors.max(axis=0)))],
                    names=["ids", "vectors", "low", "high"])

    placed = rows.mapInArrow(place, "place binary, vec_id bigint, v binary")
    # The id splits places that many equal vectors share.
    return (placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
            .select("vec_id", "v").mapInArrow(cut, BLOCK))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some vector of a box. One drops out
    if everywhere in the box it is further away than the centroid nearest to the
    middle. The difference of two squared distances is linear, so its least
    value lies in a corner."""
    middle = (low + high) // 2
    best = centroids[np.argmin(((centroids - middle) ** 2).sum(axis=1))]
    slope = 2 * (best - centroids)
    least = (centroids ** 2 - best ** 2).sum(axis=1) + np.where(slope > 0, slope * low, slope * high).sum(axis=1)
    return np.flatnonzero(least <= 0)


def assigned(low: np.ndarray, high: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and squared distance."""
    near = candidates(low, high, centroids)
    distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids[near]], axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(vectors)), best]


def read_blocks(batches, dimensions: int):
    for batch in batches:
        for ids, *parts in zip(*batch.columns):
            vectors, low, high = (np.frombuffer(p.as_buffer(), "<i4").astype(np.int64) for p in parts)
            yield ids.values, low, high, vectors.reshape(-1, dimensions)


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid the sum of its vectors, their number and their summed distance.
    Every task adds up its own blocks, so what comes back depends on the number
    of centroids alone."""
    k, dimensions = centroids.shape

    def run(batches):
        sums = np.zeros((k, dimensions + 2), np.int64)
        for _, low, high, vectors in read_blocks(batches, dimensions):
            cluster, distance = assigned(low, high, vectors, centroids)
            for c in np.unique(cluster):
                mine = cluster == c
                sums[c] += [*vectors[mine].sum(axis=0), mine.sum(), distance[mine].sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    totals = blocks.mapInArrow(run, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros(k * (dimensions + 2), np.int64)
    for place, total in totals:
        sums[place] = total
    return sums.reshape(k, -1)


def clusters(spark: SparkSession, table: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 8,
             rounds: int = 10, dimensions: int = 64, seed: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cluster all vectors that have ``dimensions`` components, none null or not
    finite; others are left out. Components count as floor(1024 * x). The
    centroids start as the ``k`` vectors with the smallest sha256 of ``seed:key``
    (fewer, if there are fewer vectors). In each round every vector goes to its
    nearest centroid, ties to the smaller number, and every centroid that has
    vectors moves to the floor of their mean. Returns per vector its cluster,
    the squared distance, that distance summed over the cluster and over all,
    and the sha256 of the centroid. Repeated rows count each; a null key stays
    null. Components from 131072 on are an error, as distances would overflow."""
    ship_package(spark)
    rows = whole_vectors(table, key, vector, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.v for r in first], np.int64)
    blocks = stored(spark, vector_blocks(rows, dimensions, block_rows), "vector_blocks")
    for _ in range(rounds):
        sums = cluster_sums(blocks, centroids)
        members = sums[:, dimensions, None]
        centroids = np.where(members > 0, sums[:, :dimensions] // np.maximum(members, 1), centroids)
    inertia = cluster_sums(blocks, centroids)[:, -1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def run(batches):
        for ids, low, high, vectors in read_blocks(batches, dimensions):
            cluster, distance = assigned(low, high, vectors, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                 pa.array(np.full(len(ids), inertia.sum())), pa.array(digests[cluster].tolist(), pa.string())],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(run, RESULT)
