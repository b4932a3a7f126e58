"""Sparse linear algebra on coordinate tables.

A matrix is ``(i, j, v)`` and a vector ``(j, v)``; absent entries are zero.
Products are a join on the shared index followed by a grouped sum, which
Spark runs as a shuffle join (or a broadcast join when adaptive execution
measures one side as small) with map-side partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.session import checkpoint_root


def matvec(m: DataFrame, v: DataFrame) -> DataFrame:
    """``y_i = Σ_j m_ij·v_j`` over the ``j`` present in both; one row per
    ``i`` with at least one term."""
    mv = m.select("i", "j", F.col("v").alias("m_v")).join(v.select("j", F.col("v").alias("v_v")), "j")
    return mv.groupBy("i").agg(F.sum(F.col("m_v") * F.col("v_v")).alias("y"))


def matvec_zero_fill(m: DataFrame, v: DataFrame) -> DataFrame:
    """``y_i = Σ_j m_ij·v_j`` where a missing vector entry counts as 0, so
    every ``i`` of ``m`` gets a row."""
    mv = m.select("i", "j", F.col("v").alias("m_v")).join(
        v.select("j", F.col("v").alias("v_v")), "j", "left")
    return mv.groupBy("i").agg(F.sum(F.col("m_v") * F.coalesce(F.col("v_v"), F.lit(0))).alias("y"))


def matmul(m: DataFrame, n: DataFrame) -> DataFrame:
    """Sparse product ``p_ik = Σ_j m_ij·n_jk``: one row per ``(i, k)`` with a
    contributing ``j``. Independent of input order and partitioning."""
    left = m.select("i", "j", F.col("v").alias("a"))
    right = n.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").alias("b"))
    return left.join(right, "j").groupBy("i", "k").agg(F.sum(F.col("a") * F.col("b")).alias("v"))


def _vecmat(vec: DataFrame, m: DataFrame) -> DataFrame:
    """Row vector times matrix: ``(node, y) · (i, j, v)`` → ``(node, y)``
    with a row for each column ``j`` that receives a term."""
    return (m.join(vec.select(F.col("node").alias("i"), "y"), "i")
            .groupBy("j").agg(F.sum(F.col("v") * F.col("y")).alias("y"))
            .withColumnRenamed("j", "node"))


def _product_work(m: DataFrame) -> int:
    """Number of partial products of ``m·m``: Σ_j indeg(j)·outdeg(j)."""
    indeg = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("a"))
    outdeg = m.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("b"))
    return indeg.join(outdeg, "k").agg(F.sum(F.col("a") * F.col("b"))).first()[0] or 0


def stationary_distribution(spark: SparkSession, edges: DataFrame, nodes: DataFrame,
                            damping: float = 0.85, rel_tol: float = 1e-8,
                            squaring_budget: int = 50_000_000, products_per_job: int = 10) -> DataFrame:
    """Damped stationary distribution of a weighted directed graph.

    ``edges`` is ``(i, j, w)`` with positive weights, ``nodes`` is ``(node)``.
    Solves ``r = (1-d)/N + d·(Σ_i r_i·w_ij/out_i + Σ_{out_i=0} r_i/N)`` with
    ``Σ r = 1``.

    The dangling mass and the teleport term both add a uniform vector, so
    ``r`` is proportional to ``y = Σ_{k<K} L^k u`` with ``u = 1/N`` and
    ``L_ij = d·w_ij/out_i``; ``r = y / Σ y``. The tail after ``K`` terms is at
    most ``d^K/(1-d)`` in L1 while every ``y_j ≥ 1/N``, which fixes ``K`` (a
    power of two) for a relative error of ``rel_tol`` without collecting any
    per-step value.

    With ``K = 2^s`` the sum factors as ``Π_{t<s} (I + L^{2^t}) u``, so the
    job needs ``s`` vector products and the squarings ``L^2, L^4, …``
    (sparse products: a join on the inner index and a grouped sum). A
    squaring runs only while its partial-product count (at most ``N³``,
    otherwise measured first) is within ``squaring_budget``; beyond it the remaining factors apply the
    largest power by repeated vector products, which is exact too. Every
    power and every intermediate vector is a reliable checkpoint, so each
    step's plan starts from stored data.
    """
    checkpoint_root(spark)
    out_w = edges.groupBy("i").agg(F.sum("w").alias("out"))
    trans = (edges.join(out_w, "i")
             .select("i", "j", (F.lit(damping) * F.col("w") / F.col("out")).alias("v"))).checkpoint(eager=True)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("share"))
    # 2·N·d^K/(1-d) ≤ rel_tol bounds the relative error of every share.
    terms = max(1, math.ceil(math.log(rel_tol * (1 - damping) / (2 * n)) / math.log(damping)))
    factors = max(1, math.ceil(math.log2(terms)))
    powers = [trans]
    # A product of two N×N matrices has at most N³ partial products; only
    # when that bound exceeds the budget is the actual count measured.
    small = n ** 3 <= squaring_budget
    while len(powers) < factors and (small or _product_work(powers[-1]) <= squaring_budget):
        powers.append(matmul(powers[-1], powers[-1]).withColumnRenamed("k", "j").checkpoint(eager=True))
    y = nodes.select("node", F.lit(1.0 / n).alias("y"))
    for t in range(factors):
        if t < len(powers):
            m, reps = powers[t], 1
        else:
            m, reps = powers[-1], 2 ** (t - len(powers) + 1)
        w = y
        for rep in range(1, reps + 1):
            w = _vecmat(w, m)
            if rep % products_per_job == 0 and rep < reps:
                w = w.checkpoint(eager=True)
        y = (y.join(w.withColumnRenamed("y", "w"), "node", "left")
             .select("node", (F.col("y") + F.coalesce(F.col("w"), F.lit(0.0))).alias("y"))).checkpoint(eager=True)
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("share"))
