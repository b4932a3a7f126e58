"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree hashes all vectors of an index block to long strings of bits, each
the side of a random plane, and keeps them sorted. A query descends in each
tree to the vectors that share its longest prefix, which lie side by side. All
trees then ascend together, one bit at a time, until enough candidates share a
prefix with it in some tree. Candidates are scored on the original vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from sparkyard.llm.vectors import INDEX_BLOCK, QUERY_BLOCK, blocks, query_block, ranked, searched, usable

TREES = 32
BITS = 32
SEED = 7


def hash_strings(matrix: np.ndarray, trees: int) -> np.ndarray:
    """For each tree the bit strings of all rows, as integers."""
    planes = np.random.default_rng(SEED).normal(size=(trees, matrix.shape[1], BITS))
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    return np.stack([(matrix @ p > 0) @ weights for p in planes])


def build_forest(ids: np.ndarray, matrix: np.ndarray, trees: int = TREES) -> dict:
    strings = hash_strings(matrix, trees)
    order = np.argsort(strings, axis=1, kind="stable")
    return {"ids": ids, "vectors": matrix, "order": order.astype(np.int32), "strings": np.take_along_axis(strings, order, 1)}


def search_forest(block: dict, k: int, share: float, least: int, trees: int = TREES):
    size = block["size"]
    ids, query_ids = block["ids"].view(np.int64), block["query_ids"].view(np.int64)
    vectors, queries = (block[n].view(float).reshape(-1, size) for n in ("vectors", "queries"))
    order = block["order"].view(np.int32).reshape(trees, -1)
    strings = block["strings"].view(np.int64).reshape(trees, -1)
    wanted = min(len(ids), max(least, int(share * len(ids))))
    hashed = hash_strings(queries, trees)

    # The range of each tree that shares a prefix, at the first level at which
    # all trees together hold enough.
    low, high = np.zeros((2, trees, len(queries)), int)
    waiting = np.arange(len(queries))
    for up in range(BITS + 1):
        prefix = hashed[:, waiting] >> up
        a = np.stack([np.searchsorted(s, p << up) for s, p in zip(strings, prefix, strict=True)])
        b = np.stack([np.searchsorted(s, (p + 1) << up) for s, p in zip(strings, prefix, strict=True)])
        low[:, waiting], high[:, waiting] = a, b
        # Vectors met in several trees count once, as if trees were independent.
        distinct = len(ids) * (1 - np.prod(1 - (b - a) / len(ids), axis=0))
        waiting = waiting[distinct < wanted]
        if not len(waiting):
            break
    out = []
    for i in range(len(queries)):
        near = np.zeros(len(ids), bool)
        for t in range(trees):
            near[order[t, low[t, i]:high[t, i]]] = True
        near &= ids != query_ids[i]
        near = np.flatnonzero(near)
        scores = (vectors[near] * queries[i]).sum(1)
        top = np.lexsort((ids[near], -scores))[:k]
        out.append((np.full(len(top), i), ids[near[top]], scores[top]))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            share: float = 0.55, least: int = 2000) -> DataFrame:
    """Each query's ``k`` nearest found by inner product over all rows of
    ``table`` but its own, as (query_id, rank, vec_id, score). The trees ascend
    until about ``share`` of a block's vectors, and ``least`` of them, are
    candidates: vectors with little structure need a large share, clustered
    ones a small one. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part."""
    return ranked(searched(blocks(usable(table, key, vector, zero=False), INDEX_BLOCK, build_forest),
                           blocks(usable(queries, key, vector, zero=False), QUERY_BLOCK, query_block),
                           lambda block: search_forest(block, k, share, least)), k)
