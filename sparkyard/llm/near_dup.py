"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of MinHash
bands are computed for each set, and every pair of a band from the first with
a band from the second forms a table key. So ``bands`` squared tables need
only ``2 * bands * rows`` MinHash values. Documents that share a key are
candidates; each link is confirmed on the full sets.

Copies share one node. The nodes of a key have a drawn centre, and each node is
compared with one of its centres. After a few such draws, links are sought
between all nodes that share a key and still lie in different components. A
large group of near copies is thus joined with a few comparisons a member, and
no link is left out that would join two components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkyard.llm.common import slices, stored, stores_result_only
from sparkyard.session import ship_package

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
UNBASE = U(pow(int(BASE), -1, 1 << 64))
ROUND_BYTES = 1_000_000
BLOCK_NODES = 128
DRAWS = 3


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixer with one result for each value."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


# A value for each byte: A-Z count as a-z.
LOWER = np.arange(256)
LOWER[65:91] += 32
BYTE_VALUES = mixed((LOWER + 1).astype(U) * BASE)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def powers(of: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, of, U)
    out[:1] = 1
    return np.cumprod(out, dtype=U)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its shingles of
    ``words`` words. A shorter text is one shingle; one without words has none."""
    data = [(t or "").encode() for t in texts]
    lengths = np.array([len(d) + 1 for d in data])
    data = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    blank = SPACE[data]
    edge = np.diff(blank.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    ends = ends[len(ends) - len(starts):]
    # The hash of a word is a difference of prefix sums, moved back to position 0.
    sums = np.concatenate([np.zeros(1, U), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=U)])
    hashes = mixed((sums[ends] - sums[starts]) * powers(UNBASE, len(data))[starts])
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])).tolist()
    grown = hashes * BASE
    for i, factor in enumerate(mixed(np.arange(1, words, dtype=U)) | U(1), 1):
        grown[:-i] += hashes[i:] * factor
    grown = mixed(grown)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            out.append(np.unique(grown[a:b - words + 1]))
        else:
            whole = np.full(int(b > a), b - a, U)
            for h in hashes[a:b]:
                whole = mixed((whole + h) * BASE)
            out.append(whole)
    return out


def node_of(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    import xxhash

    return xxhash.xxh3_128_digest(shingles.tobytes())


def with_sets(docs: DataFrame, words: int, schema: str, row) -> DataFrame:
    """``row(shingles)`` beside the key of each document."""

    def run(batches):
        types = [pa.int64(), pa.binary(), *row.types]
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in slices(batches, limit=ROUND_BYTES):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            columns = [batch.column("doc_id"), [node_of(s) for s in sets], *row(sets)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


class Signatures:
    """The two collections of bands of each set, and 32 bits of each MinHash value."""

    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows

    def __call__(self, sets):
        lengths = np.array([len(s) for s in sets])
        full = np.flatnonzero(lengths)
        out = np.zeros((len(sets), 2 * self.bands), U)
        sketch = np.zeros((len(sets), 2 * self.bands * self.rows), np.uint32)
        if len(full):
            hashes = np.concatenate([sets[i] for i in full])
            starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
            factors = mixed(np.arange(1, 2 * self.bands * self.rows + 1, dtype=U)) | U(1)
            for i, factor in enumerate(factors):
                least = np.minimum.reduceat(hashes * factor, starts)
                out[full, i // self.rows] = mixed(out[full, i // self.rows] * BASE + least)
                sketch[full, i] = mixed(least + U(i)) >> U(32)
        out = out.view(np.int64)
        pick = lambda part: [v if n else [] for v, n in zip(part.tolist(), lengths)]
        return lengths, pick(out[:, :self.bands]), pick(out[:, self.bands:]), pick(sketch.view(np.int32))


class Sets:
    types = [pa.binary()]

    def __call__(self, sets):
        return [[s.tobytes() for s in sets]]


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap by ``percent`` of their union."""

    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(a.as_buffer(), U), np.frombuffer(b.as_buffer(), U)
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a binary, b binary")


def forest(alike: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """From a matrix of links, those that suffice to join each component, and
    the component of each node."""
    links, component, new = [], np.arange(len(alike)), np.arange(len(alike))
    while len(new):  # search from each node that no link has reached
        root, near, new = new[0], new[:1], new[1:]
        while len(near) and len(new):
            reached = alike[near][:, new]
            hit = reached.any(0)
            links += zip(near[reached[:, hit].argmax(0)].tolist(), new[hit].tolist(), strict=True)
            component[new[hit]] = root
            near, new = new[hit], new[~hit]
    return links, component


def linked_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the many nodes that share a band, in blocks: members are
    (band, block, node). A row holds two blocks and all their comparisons. A
    block met with itself gives the links that join its nodes, not all pairs;
    two blocks give one link for each two of their components that are linked."""
    blocks = members.join(sets, "node").groupBy("band", "block").agg(
        F.collect_list(F.struct("node", "shingles")).alias("nodes"))
    both = blocks.alias("p").join(blocks.alias("q"), F.expr("p.band = q.band AND p.block <= q.block"))

    def check(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one, two = ({n["node"]: n["shingles"] for n in batch.column(c)[i].as_py()} for c in (0, 1))
                nodes = one | two
                names, lengths = list(nodes), np.array([len(s) // 8 for s in nodes.values()])
                shingles = np.frombuffer(b"".join(nodes.values()), U)
                order = np.argsort(shingles, kind="stable")
                column = np.cumsum(np.r_[0, shingles[order][1:] != shingles[order][:-1]])
                row = np.repeat(np.arange(len(names)), lengths)[order]
                shared = np.zeros((len(names), len(names)), np.float32)
                for a in range(0, column[-1] + 1, 4096):
                    part = slice(*np.searchsorted(column, [a, a + 4096]))
                    held = np.zeros((len(names), 4096), np.float32)
                    held[row[part], column[part] - a] = 1
                    shared += held @ held.T
                alike = 100 * shared >= percent * (lengths[:, None] + lengths - shared)
                if len(nodes) == len(one):
                    links, _ = forest(alike)
                else:
                    second = np.arange(len(names)) >= len(one)
                    _, component = forest(alike & (second[:, None] == second))
                    x, y = np.nonzero(alike & (~second[:, None] & second))
                    _, first = np.unique(component[x] * len(names) + component[y], return_index=True)
                    links = list(zip(x[first].tolist(), y[first].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array([names[x[k]] for x in links], pa.binary()) for k in (0, 1)], names=["a", "b"])

    return both.select(F.col("p.nodes").alias("one"), F.col("q.nodes").alias("two")).mapInArrow(check, "a binary, b binary")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named by its
    least node. Each step gives every node its least neighbour's name and
    contracts the links, until none joins two names."""
    links = links.select("a", "b")
    names = None
    while True:
        both = links.union(links.select("b", "a"))
        least = stored(spark, both.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("node"), F.least("a", "b").alias("least")), "components")
        if names is None:
            names = least.withColumnRenamed("least", "component")
        else:
            names = stored(spark, names.join(least.select(F.col("node").alias("component"), "least"), "component", "left")
                           .select("node", F.coalesce("least", "component").alias("component")), "components")
        links = stored(spark, links
                       .join(least.select(F.col("node").alias("a"), F.col("least").alias("x")), "a")
                       .join(least.select(F.col("node").alias("b"), F.col("least").alias("y")), "b")
                       .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "components")
        if links.isEmpty():
            return names


@stores_result_only
def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80,
                    bands: int = 10, rows: int = 3) -> DataFrame:
    """Per document: its number of shingles, the smallest doc_id that it can be
    reached from over links (its own, if it has none), and whether it is the
    one that stays. Null or blank texts are linked with nothing. Rows that
    repeat a doc_id are judged each by its own text."""
    signed = stored(spark, with_sets(
        docs, words, "doc_id bigint, node binary, n_shingles bigint, one array<bigint>, two array<bigint>, sketch array<int>",
        Signatures(bands, rows)), "near_dup")
    nodes = stored(spark, signed.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("one").alias("one"),
        F.first("two").alias("two"), F.first("sketch").alias("sketch")), "near_dup")
    # Few bands are shared, and only pairs of shared ones can make a shared key.
    # The value of a band tells its place.
    single = nodes.select("node", F.posexplode(F.concat("one", "two")).alias("at", "band"))
    common = single.groupBy("band").count().filter("count > 1").select("band")
    side = lambda where: F.collect_list(F.when(where, F.col("band")))
    keys = stored(spark, single.join(common, "band").groupBy("node")
                  .agg(side(F.col("at") < bands).alias("one"), side(F.col("at") >= bands).alias("two"))
                  .select("node", F.explode(F.flatten(F.transform("one", lambda x: F.transform(
                      "two", lambda y: F.xxhash64(x, y))))).alias("key")), "near_dup")
    shared = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("other")).filter("centre <> other")
    tables = stored(spark, keys.join(shared.select("key", "centre"), "key"), "near_dup")

    wanted = nodes.select("node", "doc_id").join(tables.select("node").distinct(), "node", "left_semi")
    sets = stored(spark, with_sets(
        docs.join(wanted.select("doc_id"), "doc_id", "left_semi"), words,
        "doc_id bigint, node binary, shingles binary", Sets()).drop("doc_id"), "near_dup")
    sets = sets.dropDuplicates(["node"])

    def pairs(a, b):
        return lambda df: df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a <> b").distinct()

    def named():
        """The tables in which several components meet."""
        rows = tables.select("key", "node").join(names, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        apart = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.min(F.struct(F.xxhash64(F.lit(draw), "node").alias("drawn"), "node", "component")).alias("centre"))
        return rows.join(apart.filter("low <> high").drop("low", "high"), "key")

    links = tables.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    names = tables.select("node", F.col("node").alias("component")).limit(0)
    for draw in range(DRAWS):
        drawn = named().filter("component <> centre.component").groupBy("node").agg(F.min("centre").alias("centre"))
        links = links.union(stored(spark, confirmed(drawn.transform(pairs("node", "centre.node")), sets, percent), "near_dup"))
        names = components(spark, links)
    # So many equal MinHash values has a pair at the limit, less four deviations.
    share, values = percent / 100, 2 * bands * rows
    alike = int(share * values - 4 * (share * (1 - share) * values) ** 0.5)
    apart = named().select("node", "component").distinct().join(nodes.drop("doc_id"), "node")
    bands_of = apart.select("*", F.posexplode("one").alias("at", "band"))
    crowded = bands_of.groupBy("band").count().filter(F.col("count") > BLOCK_NODES)
    members = stored(spark, bands_of.select("node", "band").join(crowded, "band").select(
        "node", "band", F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / BLOCK_NODES)).alias("block")), "near_dup")
    links = links.union(stored(spark, linked_blocks(members, sets, percent), "near_dup"))
    # Pairs that met in a crowded band are done.
    bands_of = bands_of.join(members.groupBy("node").agg(F.collect_set("band").alias("met")), "node", "left").withColumn(
        "met", F.coalesce("met", F.array().cast("array<bigint>")))
    bands_of = bands_of.filter("NOT array_contains(met, band)")
    across = bands_of.alias("p").join(bands_of.alias("q"), F.expr(f"""
        p.band = q.band AND p.component < q.component AND NOT arrays_overlap(p.met, q.met)
        AND 100 * least(p.n, q.n) >= {percent} * greatest(p.n, q.n)
        AND NOT arrays_overlap(slice(p.one, 1, p.at), slice(q.one, 1, p.at))
        AND arrays_overlap(p.two, q.two)
        AND size(array_intersect(p.sketch, q.sketch)) >= {alike}""")).select(
        F.col("p.node").alias("x"), F.col("q.node").alias("y")).transform(pairs("x", "y"))
    links = links.union(stored(spark, confirmed(across, sets, percent), "near_dup"))
    names = components(spark, links)

    labelled = signed.select("doc_id", "n_shingles", "node").join(names, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(least, "component", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
