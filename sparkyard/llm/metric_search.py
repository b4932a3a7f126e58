"""Exact top-k search by inner product with M-trees.

An added coordinate gives all vectors of a tree the same length, which makes
the largest inner product the smallest Euclidean distance. Each index block is
a tree: leaf pages of nearby vectors have a centre, a covering radius and the
distance to their parent's centre. A query visits pages from the nearest bound
on and stops where no page can hold a better vector. The triangle inequality
rules out most far pages from the parent distance alone, before the distance
to their own centre is computed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from sparkyard.llm.vectors import INDEX_BLOCK, QUERY_BLOCK, blocks, query_block, ranked, searched, usable

PAGE = 128
PAGES_PER_PARENT = 8
# Rounding must not rule out a page.
SLACK = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def gathered(points: np.ndarray, members: np.ndarray, size: int) -> list[np.ndarray]:
    """Members near to each other in groups of at most ``size``."""
    seeds = members[::size]
    nearest = distances(points[members], points[seeds]).argmin(1)
    groups = [members[nearest == i] for i in range(len(seeds))]
    return [g[i:i + size] for g in groups for i in range(0, len(g), size)]


def build_tree(ids: np.ndarray, matrix: np.ndarray) -> dict:
    """Bulk-load a tree; its pages lie one after another in the vectors."""
    squares = (matrix * matrix).sum(1)
    longest = squares.max(initial=0)
    points = np.column_stack([matrix, np.sqrt(np.maximum(longest - squares, 0))])
    order, ends, centres, radii, parents, parent_of, to_parent = [], [], [], [], [], [], []
    for group in gathered(points, np.arange(len(ids)), PAGE * PAGES_PER_PARENT):
        parent = points[group].mean(0)
        for page in gathered(points, group, PAGE):
            centre = points[page].mean(0)
            order.append(page)
            ends.append(len(page))
            centres.append(centre)
            radii.append(np.sqrt(((points[page] - centre) ** 2).sum(1).max()))
            parent_of.append(len(parents))
            to_parent.append(np.sqrt(((centre - parent) ** 2).sum()))
        parents.append(parent)
    order = np.concatenate(order)
    return {"ids": ids[order], "vectors": matrix[order], "ends": np.cumsum(ends), "centres": np.array(centres),
            "radii": np.array(radii), "parents": np.array(parents), "parent_of": np.array(parent_of),
            "to_parent": np.array(to_parent), "longest": np.array([longest])}


def search_tree(block: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-first search for all queries of a block. In each step every query
    visits its next page, so that one product serves a page's visitors."""
    size = block["size"]
    real = lambda name, width=None: block[name].view(float).reshape(-1, width) if width else block[name].view(float)
    ids, ends, query_ids = (block[n].view(np.int64) for n in ("ids", "ends", "query_ids"))
    vectors, queries = real("vectors", size), real("queries", size)
    centres, parents, radii, longest = real("centres", size + 1), real("parents", size + 1), real("radii"), real("longest")[0]
    starts = np.concatenate([[0], ends[:-1]])
    lifted = np.column_stack([queries, np.zeros(len(queries))])
    base = (queries * queries).sum(1) + longest

    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(page, visitors):
        scores = queries[visitors] @ vectors[starts[page]:ends[page]].T
        own = ids[starts[page]:ends[page]]
        scores[query_ids[visitors][:, None] == own] = -np.inf
        better = (scores >= best[visitors, -1:]).any(1)
        visitors, scores = visitors[better], scores[better]
        if len(visitors):
            scores = np.hstack([best[visitors], scores])
            names = np.hstack([found[visitors], np.broadcast_to(own, (len(visitors), len(own)))])
            top = np.lexsort((names, -scores))[:, :k]
            best[visitors] = np.take_along_axis(scores, top, 1)
            found[visitors] = np.take_along_axis(names, top, 1)

    def reach():
        """How far away a vector may be that still counts."""
        return np.sqrt(np.maximum(base - 2 * np.where(np.isfinite(best[:, -1]), best[:, -1], -np.inf), 0)) * (1 + SLACK) + SLACK

    above = distances(lifted, parents)[:, block["parent_of"].view(np.int64)]
    bounds = np.abs(above - real("to_parent")) - radii  # without a distance to the pages' centres
    first = bounds.argmin(1)
    for page in np.unique(first):
        visit(page, np.flatnonzero(first == page))
    bounds[np.arange(len(queries)), first] = np.inf
    for page in range(len(ends)):
        open_to = np.flatnonzero(bounds[:, page] <= reach())
        if len(open_to):
            bounds[open_to, page] = np.maximum(
                bounds[open_to, page], distances(lifted[open_to], centres[page:page + 1])[:, 0] - radii[page])
    order = np.argsort(bounds, axis=1)
    for step in range(len(ends)):
        page_of = order[:, step]
        bound = bounds[np.arange(len(queries)), page_of]
        going = np.flatnonzero(np.isfinite(bound) & (bound <= reach()))
        if not len(going):
            break
        for page in np.unique(page_of[going]):
            visit(page, going[page_of[going] == page])
    query, place = np.nonzero(np.isfinite(best))
    return query, found[query, place], best[query, place]


def exact_top_k(table: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                steps: int | None = 64) -> DataFrame:
    """Each query's ``k`` largest inner products over all rows of ``table`` but
    its own, ties to the smaller id, as (query_id, rank, vec_id, score).

    ``steps`` turns components x into the integers floor(steps * x) first, and
    scores are then exact up to 2 ** 53; None leaves vectors as they are.
    Vectors that are null, empty or hold a null or non-finite component take
    no part; vectors only meet others of the same length."""

    def whole(df):
        rows = usable(df, key, vector)
        return rows if steps is None else rows.withColumn("vec", F.transform("vec", lambda x: F.floor(steps * x).cast("double")))

    return ranked(searched(blocks(whole(table), INDEX_BLOCK, build_tree), blocks(whole(queries), QUERY_BLOCK, query_block),
                           lambda block: search_tree(block, k)), k)
