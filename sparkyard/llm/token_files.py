"""Token-id output in bit planes.

Ids are cut into blocks of a fixed size. A block is transposed, so that bit 0
of all its ids lies together, then bit 1, and so on, and each plane is
compressed with zstandard: high planes are nearly constant and shrink to
little. Every block is one row of a Parquet table in the shared store, which
Spark commits as a whole, with an index of the planes and of the documents in
the block. Shards follow each other in ascending key order."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkyard.llm.common import slices
from sparkyard.llm.word_tokens import ID, word_tokens
from sparkyard.session import ship_package

BLOCK_IDS = 1 << 18
BLOCKS = ("shard int, block int, n_ids int, plane_ends array<int>, planes binary, "
          "keys array<bigint>, rows array<bigint>, row_starts array<bigint>, parts array<int>, lengths array<int>")
SEGMENTS = "shard int, row bigint, key bigint, row_start bigint, part int, ids binary"


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed bit planes of a block, and the offset at which each ends."""
    import zstandard

    press = zstandard.ZstdCompressor(level=3)
    width = int(ids.max(initial=0)).bit_length()
    planes = [press.compress(np.packbits((ids >> b).astype(np.uint8) & 1).tobytes()) for b in range(width)]
    return np.cumsum([len(p) for p in planes], dtype=int).tolist(), b"".join(planes)


def from_planes(n_ids: int, ends: list[int], planes: bytes) -> np.ndarray:
    import zstandard

    press = zstandard.ZstdDecompressor()
    ids, start = np.zeros(n_ids, ID), 0
    for b, end in enumerate(ends):
        bits = np.unpackbits(np.frombuffer(press.decompress(planes[start:end]), np.uint8), count=n_ids)
        ids |= bits.astype(ID) << ID.type(b)
        start = end
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text and write its ids, followed by ``end_id``, in
    ascending ``key`` order. A null text is empty; rows that share a key are
    all written, and null keys come first."""
    ship_package(docs.sparkSession)
    end = np.array([end_id], ID).tobytes()

    def encode(batches):
        shard, block, row, row_start = TaskContext.get().partitionId(), 0, 0, 0
        waiting, held = [], 0  # (key, row, start of the row, part, ids)

        def cut(size):
            nonlocal waiting, held, block
            taken, rest, room = [], [], 4 * size
            for k, r, s, part, ids in waiting:
                if room:
                    taken.append((k, r, s, part, ids[:room]))
                if len(ids) > room:
                    rest.append((k, r, s, part + bool(room), ids[room:]))
                room -= min(room, len(ids))
            waiting, held, block = rest, held - size, block + 1
            keys, rows, starts, parts, data = zip(*taken, strict=True)
            ends, planes = to_planes(np.frombuffer(b"".join(data), ID))
            return shard, block - 1, size, ends, planes, keys, rows, starts, parts, [len(d) // 4 for d in data]

        def rows_of(blocks):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*blocks, strict=True), schema.types, strict=True)], schema=schema)

        lists = pa.list_(pa.int64()), pa.list_(pa.int32())
        schema = pa.schema(list(zip(
            ["shard", "block", "n_ids", "plane_ends", "planes", "keys", "rows", "row_starts", "parts", "lengths"],
            [pa.int32(), pa.int32(), pa.int32(), lists[1], pa.binary(), lists[0], lists[0], lists[0], lists[1], lists[1]],
            strict=True)))
        encoder = word_tokens(tokenizer)
        for batch in slices(batches, "text"):
            for k, ids in zip(batch.column("key").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                waiting.append((k, row, row_start, 0, ids + end))
                row, row_start, held = row + 1, row_start + len(ids) // 4 + 1, held + len(ids) // 4 + 1
            while held >= block_ids:
                yield rows_of([cut(block_ids)])
        if held:
            yield rows_of([cut(held)])

    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
         .repartitionByRange("key").sortWithinPartitions("key")
         .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored ids: one row for each part of a document that lies in one
    block, with the ids as little-endian unsigned 32-bit integers."""

    def decode(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids, end = from_planes(b["n_ids"], b["plane_ends"], b["planes"]).tobytes(), 0
                data = [ids[4 * (end := end + n) - 4 * n:4 * end] for n in b["lengths"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["shard"]] * len(data), pa.int32()), pa.array(b["rows"], pa.int64()),
                     pa.array(b["keys"], pa.int64()), pa.array(b["row_starts"], pa.int64()),
                     pa.array(b["parts"], pa.int32()), pa.array(data, pa.binary())],
                    names=["shard", "row", "key", "row_start", "part", "ids"])

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(decode, SEGMENTS)


def joined_crc32(parts: list[tuple[int, int]]) -> int:
    """The crc32 of a byte string from (length, crc32) of its parts in order.
    Zero bytes carry the first part's state over the length of the next."""
    total = 0
    for i, (n, crc) in enumerate(parts):
        total = crc if i == 0 else crc ^ zlib.crc32(bytes(n), total) ^ zlib.crc32(bytes(n))
    return total


def token_digests(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document, from its stored blocks: the ids before it (``start``), its
    ids (``n_tokens``) and their crc32."""

    @F.pandas_udf("bigint")
    def crc_of(parts: pd.Series) -> pd.Series:
        return parts.map(lambda ps: joined_crc32([(p["bytes"], p["crc"]) for p in ps]))

    sizes = spark.read.schema(BLOCKS).parquet(path).groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per shard, so a single task can add them up.
    bases = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    docs = (read_segments(spark, path)
            .select("shard", "row", "key", "row_start",
                    F.struct("part", F.length("ids").alias("bytes"), F.crc32("ids").alias("crc")).alias("piece"))
            .groupBy("shard", "row").agg(
                F.first("key").alias("key"), F.first("row_start").alias("row_start"),
                F.array_sort(F.collect_list("piece")).alias("pieces")))
    return docs.join(bases, "shard").select(
        F.col("key").alias(key), (F.col("base") + F.col("row_start")).alias("start"),
        (F.aggregate(F.transform("pieces", lambda p: p["bytes"].cast("bigint")),
                     F.lit(0).cast("bigint"), lambda n, b: n + b) / 4).cast("bigint").alias("n_tokens"),
        crc_of("pieces").alias("ids_crc32"))
