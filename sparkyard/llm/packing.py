"""Packing documents into training sequences of several lengths.

Every piece of a document is routed to the smallest context tier that holds
it. Each tier fills windows of its own length, longest tier first; what a long
window has left is filled from the shorter tiers, with whole pieces where they
fit and with a cut piece at the end. So all windows are full but for the last
ones of a task, which meet in a second step. Windows are then dealt to step
groups of equal token counts with a like mix of lengths."""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkyard.llm.common import slices, stored
from sparkyard.llm.word_tokens import word_tokens
from sparkyard.session import ship_package

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 32 * 2048
BUFFER_TOKENS = 2_000_000
TASKS_PER_GROUP = 64
PLACED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, `offset` bigint, window int, step_group bigint")
FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group"]


class Packer:
    """Fills windows from pieces (doc_id, start, doc_tokens, ids)."""

    def __init__(self, first_id: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = sorted(tiers, reverse=True), step_tokens
        self.pieces: list[tuple] = []
        self.held = 0
        self.next_sequence = self.next_step = first_id

    def add(self, doc_id, start: int, doc_tokens: int, ids: bytes) -> None:
        """Take a piece; what is longer than the longest window is cut there."""
        size = 4 * self.tiers[0]
        for i in range(0, len(ids), size):
            self.pieces.append((doc_id, start + i // 4, doc_tokens, ids[i:i + size]))
        self.held += len(ids) // 4

    def pack(self, last: bool = False) -> list[tuple]:
        """Rows of all windows that can be filled; the rest waits. With
        ``last``, it goes to one window that is not full."""
        # The order number keeps pieces of equal length apart.
        pool = sorted((len(p[3]) // 4, i, p) for i, p in enumerate(self.pieces))
        count, held, windows = len(pool), self.held, []

        def take(at: int, room: int) -> tuple:
            nonlocal count
            size, _, (doc, start, total, ids) = pool.pop(at)
            if size > room:
                count += 1
                insort(pool, (size - room, count, (doc, start + room, total, ids[4 * room:])))
                ids = ids[:4 * room]
            return doc, start, total, ids

        for i, tier in enumerate(self.tiers):
            below = self.tiers[i + 1] if i + 1 < len(self.tiers) else 0
            # Shorter tiers also feed this one once it is the shortest that can still be filled.
            while held >= tier and pool and (pool[-1][0] > below or last):
                room, window = tier, []
                while room:
                    fits = bisect_right(pool, (room, float("inf"))) - 1
                    window.append(take(max(fits, 0), room))
                    room -= len(window[-1][3]) // 4
                held -= tier
                windows.append((tier, window))
        if last and pool:
            windows.append((self.tiers[0], [p for _, _, p in pool]))
            pool, held = [], 0
        self.pieces, self.held = [p for _, _, p in pool], held
        return self._rows(windows)

    def _rows(self, windows: list[tuple]) -> list[tuple]:
        groups = max(1, -(-sum(t for t, _ in windows) // self.step_tokens))
        loads = [(0, g) for g in range(groups)]
        rows = []
        for tier, window in windows:  # longest first, each to the group with the fewest tokens
            load, group = heapq.heappop(loads)
            heapq.heappush(loads, (load + tier, group))
            offset = 0
            for doc, start, total, ids in window:
                rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_sequence, offset,
                             tier, self.next_step + group))
                offset += len(ids) // 4
            self.next_sequence += 1
        self.next_step += groups if windows else 0
        return rows


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts in the document, where
    it lies in its sequence, the window that the sequence fills and its step
    group. Each id, with ``end_id`` after each document, lies in exactly one
    piece. A null text is empty; rows that share a doc_id are packed apart."""
    ship_package(spark)
    end = end_id.to_bytes(4, "little")
    names = [*FIELDS, "task", "ids"]
    ints = {"window": pa.int32(), "task": pa.int32(), "ids": pa.binary()}
    schema = pa.schema([(n, ints.get(n, pa.int64())) for n in names])

    def table(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def pack(batches):
        task = TaskContext.get().partitionId()
        packer = Packer(task << 32, tiers, step_tokens)
        encoder = word_tokens(tokenizer)
        for batch in slices(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                encoder.encode(batch.column("text").to_pylist()), strict=True):
                packer.add(doc, 0, len(ids) // 4 + 1, ids + end)
            if packer.held >= BUFFER_TOKENS and (rows := packer.pack()):
                yield table([(*r, task, None) for r in rows])
        rows = packer.pack()  # fewer ids than the shortest window are left
        rest = packer.pieces
        rows = [(*r, task, None) for r in rows]
        rows += [(d, s, len(i) // 4, None, n, None, None, None, None, task, i) for d, s, n, i in rest]
        if rows:
            yield table(rows)

    def pack_rest(key, rest: pd.DataFrame) -> pd.DataFrame:
        # Sequence numbers above those of all tasks.
        packer = Packer((1 << 62) + (int(key[0]) << 32), tiers, step_tokens)
        for r in rest.sort_values(["task", "doc_id", "start"]).itertuples():
            packer.add(None if pd.isna(r.doc_id) else int(r.doc_id), r.start, r.doc_tokens, r.ids)
        return pd.DataFrame(packer.pack(last=True), columns=FIELDS)

    first = stored(spark, docs.select(F.col("doc_id").cast("bigint"), "text")
                   .mapInArrow(pack, f"{PLACED}, task int, ids binary"), "packing")
    rest = (first.filter("ids is not null")
            .groupBy(F.floor(F.col("task") / TASKS_PER_GROUP).alias("tasks")).applyInPandas(pack_rest, PLACED))
    return first.filter("ids is null").select(*FIELDS).unionByName(rest)
