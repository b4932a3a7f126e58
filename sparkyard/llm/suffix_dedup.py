"""Removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it also starts anywhere else. Every
window of that length is represented by its anchor, the k-gram in it with the
smallest hash, so equal windows have equal anchors at equal places. Neighbouring
windows with one anchor form a region. Regions whose anchor occurs once can't
hold a repeated window and are left out; equal regions are merged.

The windows of the other regions are refined step by step, as suffixes are when
transforms are merged: those that agree so far stay together, and each step
compares more of their bytes. First the windows of a region are taken in stretches
of some length. All windows of a stretch share their middle bytes, the core. If a
core is found in one region only, its windows are not repeated. If the stretch as
a whole is found in two, all of them are. Only where regions agree in part are
single windows compared. Each step groups by hashes and combines partly before
the shuffle, so a phrase of very many regions needs no task of its own."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkyard.llm.common import slices, stored, stores_result_only
from sparkyard.llm.near_dup import BASE, UNBASE, U, mixed, powers
from sparkyard.session import ship_package

KGRAM = 32
STRETCH = 24
VALUES = mixed(np.arange(1, 257, dtype=U) * BASE)
REGIONS = "anchors array<bigint>, regions array<bigint>, starts array<int>, stops array<int>, anchored array<int>"


def sums_of(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, U), np.cumsum(VALUES[data] * powers(BASE, len(data)), dtype=U)])


def hashes_of(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end] from prefix sums."""
    return mixed((sums[ends] - sums[starts]) * powers(UNBASE, len(sums))[starts] + (ends - starts).astype(U))


def least_before(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima in blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(U).max, U)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    right = np.minimum.accumulate(table, axis=1).ravel()
    left = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(left[:n], right[width - 1:width - 1 + n])


def regions_of(texts: list[bytes], length: int) -> list[tuple]:
    """For each text (anchors, hashes, first windows, last windows, place of the
    anchor after the first window's start) of its regions."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = (np.zeros(0, np.int64),) * 5
    if len(data) < length:
        return [none] * len(texts)
    sums, at = sums_of(data), np.arange(len(data) - KGRAM + 1)
    grams = hashes_of(sums, at, at + KGRAM)
    place = U((1 << 28) - 1)
    anchor = (least_before((grams & ~place) | at.astype(U), length - KGRAM + 1) & place).astype(int)
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)
    within = text[:len(anchor)] == text[length - 1:]
    change = np.flatnonzero(np.diff(np.where(within, anchor, -1), prepend=-2))
    first, last = change, np.append(change[1:], len(anchor)) - 1
    first, last = first[within[first]], last[within[first]]
    hashes = hashes_of(sums, first, last + length)
    cut = np.searchsorted(text[first], np.arange(len(texts) + 1))
    base = (ends - lengths)[text[first]]
    columns = grams[anchor[first]].view(np.int64), hashes.view(np.int64), first - base, last - base, anchor[first] - first
    return [tuple(c[a:b] for c in columns) if b > a else none for a, b in zip(cut, cut[1:])]


def joined_bytes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix sums of pieces laid end to end, and each one's start and size."""
    sizes = np.array([len(p) for p in pieces])
    return sums_of(np.frombuffer(b"".join(pieces), np.uint8)), np.cumsum(sizes) - sizes, sizes


def stretches_of(anchored: np.ndarray, pieces: list[bytes], length: int, step: int) -> tuple[np.ndarray, ...]:
    """The stretches of some regions: (number of the region, stretch, core, whole).
    Stretches are counted in windows back from the anchor, so they meet across
    regions. ``whole`` is 0 where the region ends inside the stretch."""
    sums, starts, sizes = joined_bytes(pieces)
    low = np.maximum(anchored - (sizes - length), 0) // step
    count = anchored // step - low + 1
    region = np.repeat(np.arange(len(pieces)), count)
    stretch = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[region]
    last = anchored[region] - stretch * step  # the last window, from the region's start
    first = last - step + 1
    core = hashes_of(sums, starts[region] + last, starts[region] + first + length)
    full = (first >= 0) & (last + length <= sizes[region])
    whole = np.zeros(len(region), U)
    at = starts[region[full]]
    whole[full] = hashes_of(sums, at + first[full], at + last[full] + length)
    return region, stretch, core.view(np.int64), whole.view(np.int64)


def windows_of(anchored: np.ndarray, stretch: np.ndarray, pieces: list[bytes], length: int, step: int) -> tuple[np.ndarray, ...]:
    """The windows of one stretch per region: (number of the region, window, hash)."""
    sums, starts, sizes = joined_bytes(pieces)
    last = anchored - stretch * step
    first, last = np.maximum(last - step + 1, 0), np.minimum(last, sizes - length)
    count = last - first + 1
    region = np.repeat(np.arange(len(pieces)), count)
    window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[region]
    at = starts[region] + window
    return region, window, hashes_of(sums, at, at + length).view(np.int64)


@stores_result_only
def repeated_spans(spark: SparkSession, docs: DataFrame, length: int, step: int) -> DataFrame:
    """(text_key, spans): the removed spans (start, stop) of every different text."""
    def find(batches):
        for batch in slices(batches):
            found = regions_of([(t or "").encode() for t in batch.column("text").to_pylist()], length)
            columns = [pa.array([f[i] for f in found], pa.list_(pa.int64() if i < 2 else pa.int32())) for i in range(5)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns],
                                             names=["doc_id", "text_key", "n_bytes", "anchors", "regions", "starts", "stops", "anchored"])

    def cut_out(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                text = text.encode()
                rows += [(p["region"], p["anchored"], text[p["start"]:p["stop"] + length]) for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int32(), pa.binary()], strict=True)],
                names=["region", "anchored", "bytes"])

    def numbers(batch, name):
        return batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)

    def stretches(batches):
        for batch in slices(batches, "bytes"):
            region, *found = stretches_of(numbers(batch, "anchored"), batch.column("bytes").to_pylist(), length, step)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers(batch, "region")[region], *found)],
                                             names=["region", "stretch", "core", "whole"])

    def windows(batches):
        for batch in slices(batches, "bytes"):
            region, *found = windows_of(numbers(batch, "anchored"), numbers(batch, "stretch"), batch.column("bytes").to_pylist(), length, step)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers(batch, "region")[region], *found)],
                                             names=["region", "window", "hash"])

    ship_package(spark)
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"),
                        F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"), "text")
    found = stored(spark, keyed.mapInArrow(find, f"doc_id bigint, text_key binary, n_bytes int, {REGIONS}"), "repeats")
    texts = found.groupBy("text_key").agg(F.min("n_bytes").alias("n_bytes"), F.count("*").alias("copies"))
    copied = texts.filter((F.col("copies") > 1) & (F.col("n_bytes") >= length)).select(
        "text_key", F.lit(0).alias("start"), F.col("n_bytes").alias("stop"))

    places = found.select("doc_id", "text_key", F.explode(F.arrays_zip("anchors", "regions", "starts", "stops", "anchored")).alias("p")).select(
        "doc_id", "text_key", F.col("p.anchors").alias("anchor"), F.col("p.regions").alias("region"),
        F.col("p.starts").alias("start"), F.col("p.stops").alias("stop"), F.col("p.anchored").alias("anchored"))
    # Only anchors with two places can hold a repeated window; copies of a text are one place.
    spot = F.xxhash64("text_key", "start")
    met = places.groupBy("anchor").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).filter("low <> high").select("anchor")
    places = stored(spark, places.join(met, "anchor", "left_semi"), "repeats")
    # Where a region is found first and last tells whether it has two places.
    place = F.struct("text_key", "start", "doc_id", "stop", "anchored")
    regions = places.groupBy("anchor", "region").agg(F.min(place).alias("one"), F.max(place).alias("two")).select(
        "anchor", "region", "one", ((F.col("one.text_key") != F.col("two.text_key")) | (F.col("one.start") != F.col("two.start"))).alias("twice"))
    shared = regions.groupBy("anchor").agg(F.min("region").alias("low"), F.max("region").alias("high"))
    regions = stored(spark, regions.join(shared, "anchor").select("anchor", "region", "one", "twice", (F.col("low") != F.col("high")).alias("met")), "repeats")

    wanted = regions.filter("met").groupBy(F.col("one.doc_id").alias("_doc"), F.col("one.text_key").alias("_key")).agg(
        F.collect_list(F.struct("region", F.col("one.anchored").alias("anchored"), F.col("one.start").alias("start"),
                                F.col("one.stop").alias("stop"))).alias("places"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    pieces = stored(spark, keyed.select("doc_id", "text_key", "text").join(wanted, same)
                    .select("text", "places").mapInArrow(cut_out, "region bigint, anchored int, bytes binary"), "repeats")

    # Stretches that are the same as a whole are one from here on.
    found = stored(spark, pieces.mapInArrow(stretches, "region bigint, stretch bigint, core bigint, whole bigint"), "repeats")
    alone = F.when(F.col("whole") == 0, F.col("region"))
    groups = stored(spark, found.groupBy("core", "stretch", "whole", alone.alias("alone")).agg(
        F.min("region").alias("region"), F.max("region").alias("other")), "repeats")
    cores = groups.groupBy("core", "stretch").agg(
        F.min("region").alias("low"), F.max("region").alias("high")).filter("low <> high").select("core", "stretch")
    copies = groups.filter("region <> other").select("whole", "stretch")
    inside = found.filter("whole <> 0").join(copies, ["whole", "stretch"]).select("region", "stretch")
    open_ends = groups.join(cores, ["core", "stretch"]).select("region", "stretch").join(pieces, "region")
    single = stored(spark, open_ends.select("region", "stretch", "anchored", "bytes").mapInArrow(
        windows, "region bigint, window bigint, hash bigint"), "repeats")
    often = single.groupBy("hash").agg(F.min("region").alias("low"), F.max("region").alias("high")).filter("low <> high").select("hash")
    last = F.col("anchored") - F.col("stretch") * step
    runs = inside.join(pieces.select("region", "anchored"), "region").select(
        "region", (last - step + 1).cast("int").alias("first"), last.cast("int").alias("last"))
    runs = runs.union(single.join(often, "hash").select("region", F.col("window").cast("int"), F.col("window").cast("int")))
    partly = runs.groupBy("region").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("one.stop") - F.col("one.start")).alias("last")))
    known = stored(spark, regions.join(partly, "region", "left")
                   .select("anchor", "region", F.when(F.col("twice"), whole).otherwise(F.col("runs")).alias("runs"))
                   .filter("runs is not null"), "repeats")
    spans = (places.select("text_key", "anchor", "region", "start").join(known, ["anchor", "region"])
             .select("text_key", "start", F.explode("runs").alias("run"))
             .select("text_key", (F.col("start") + F.col("run.first")).alias("start"),
                     (F.col("start") + F.col("run.last") + length).alias("stop")))
    return spans.union(copied).groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = 200, step: int = STRETCH) -> DataFrame:
    """The documents with ``kept`` (the bytes left of ``text``), ``n_bytes``,
    ``n_removed`` and ``n_spans``. Every byte in a string of ``length`` bytes
    that also starts anywhere else goes, judged on the input as it stands.
    ``step`` windows, at most ``length`` - 31, are compared at once where they can
    be; it doesn't change the result. A null text is empty, rows without ``doc_id`` count like others."""
    names = docs.columns

    def cut(batches):
        for batch in batches:
            kept, removed, count = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                text, parts, at, n = (text or "").encode(), [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > at or not n:
                        parts.append(text[at:span["start"]])
                        n += 1
                    at = max(at, span["stop"])
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(len(text) - len(kept[-1]))
                count.append(n)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(count, pa.int64())], names=[*names, "kept", "n_removed", "n_spans"])

    keyed = docs.withColumn("_text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    spans = repeated_spans(spark, docs, length, step).select(F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"))
    joined = keyed.join(spans, "_text_key", "left").select(*names, "_spans")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(cut, f"{types}, kept binary, n_removed bigint, n_spans bigint").withColumn(
        "n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint"))
