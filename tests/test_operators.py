"""Generic operators on small made-up rows (nulls, ties, repeated rows and a
hot key), each compared with a brute-force answer computed in Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sparkyard.operators import linalg, ordering, relational
from sparkyard.sources.rides import earliest_per_key
from sparkyard.sources.tables import project_once


def _rows(seed: int = 7, n: int = 400):
    """(key, t, v): key 'hot' takes about a third of the rows, some keys are
    null, times repeat, values may be null."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        out.append((i, key, rnd.randint(0, 50), rnd.choice([None, *range(-5, 20)])))
    return out


SCHEMA = "id long, key string, t int, v int"


def test_bucketed_row_number_equals_a_full_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.pos for r in ordering.bucketed_row_number(
        df, [F.col("t"), F.col("id")], F.floor(F.col("t") / 7), "pos", ["key"]).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        want.update({r[0]: k + 1 for k, r in enumerate(ordered)})
    assert got == want


def test_bucketed_running_sums_inclusive_and_exclusive(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("t"), F.col("id")]
    inc = {r.id: r.s for r in ordering.bucketed_running_sums(
        df, order, F.floor(F.col("t") / 5), {"s": F.coalesce("v", F.lit(0))}, ["key"]).collect()}
    exc = {r.id: r.s for r in ordering.bucketed_running_sums(
        df, order, F.floor(F.col("t") / 5), {"s": F.coalesce("v", F.lit(0))}, ["key"], inclusive=False).collect()}
    for key in {r[1] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            assert exc[r[0]] == total
            total += r[3] or 0
            assert inc[r[0]] == total


def test_bucketed_running_max_skips_nulls(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.m for r in ordering.bucketed_running_max(
        df, [F.col("t"), F.col("id")], F.floor(F.col("t") / 9), F.col("v"), "m", ["key"]).collect()}
    for key in {r[1] for r in rows}:
        best = None
        for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
            assert got[r[0]] == best


def test_prior_max_is_strictly_before(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, SCHEMA).filter("v IS NOT NULL")
    got = {r.id: r.prior_max for r in ordering.prior_max(df, "t", "v", 8).collect()}
    kept = [r for r in rows if r[3] is not None]
    for r in kept:
        earlier = [x[3] for x in kept if x[2] < r[2]]
        assert got[r[0]] == (max(earlier) if earlier else None)


def test_top_k_ranks_the_first_rows(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.id, r.rank) for r in ordering.top_k(df, [F.desc("t"), F.asc("id")], 10).orderBy("rank").collect()]
    want = [(r[0], k + 1) for k, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0]))[:10])]
    assert got == want


def test_earliest_per_key_prefers_complete_copies_on_ties(spark):
    # Made-up repeated deliveries: same arrival, one copy lost a value.
    rows = [(1, 10, None, "x"), (1, 10, 5.0, "x"), (1, 12, 1.0, "y"),
            (2, 7, 3.0, None), (2, 7, 3.0, "z"), (3, 1, None, None)]
    df = spark.createDataFrame(rows, "k long, ingest_time int, a double, b string")
    got = sorted(tuple(r) for r in earliest_per_key(df, ["k"]).collect())
    assert got == [(1, 10, 5.0, "x"), (2, 7, 3.0, "z"), (3, 1, None, None)]


def test_project_once_equals_select(spark):
    df = spark.createDataFrame([("a,b,,c",), ("",), (None,)], "line string")
    once = project_once(df, F.split("line", ",", -1).alias("f"), F.length("line").alias("n"))
    assert once.collect() == df.select(F.split("line", ",", -1).alias("f"), F.length("line").alias("n")).collect()


def test_set_operations_on_bags_with_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "n int, s string")
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "w")], "n int, s string")

    def bag(df):
        return sorted(tuple(r) for r in df.collect())

    assert bag(relational.union_all(a, b)) == sorted(bag(a) + bag(b))
    assert bag(relational.union_distinct(a, b)) == [(1, "x"), (2, None), (3, "z"), (4, "w")]
    assert bag(relational.intersect_rows(a, b)) == [(1, "x"), (2, None)]
    assert bag(relational.except_rows(a, b)) == [(3, "z")]
    assert bag(relational.distinct_rows(a)) == [(1, "x"), (2, None), (3, "z")]
    assert bag(relational.subtract_keep_duplicates(a, b)) == [(3, "z")]
    assert bag(relational.drop_incomplete(a)) == [(1, "x"), (1, "x"), (3, "z")]


def test_natural_join_is_many_to_many(spark):
    r = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "a int, b int")
    s = spark.createDataFrame([(10, "p"), (10, "q"), (30, "r")], "b int, c string")
    got = sorted(tuple(x) for x in relational.natural_join(r, s).select("a", "b", "c").collect())
    assert got == [(1, 10, "p"), (1, 10, "q"), (2, 10, "p"), (2, 10, "q")]


def test_sparse_products_match_dense(spark):
    rnd = np.random.default_rng(1)
    m = rnd.integers(0, 3, size=(6, 5)).astype(float)
    n = rnd.integers(0, 3, size=(5, 4)).astype(float)
    v = rnd.integers(-2, 3, size=5).astype(float)

    def coo(a):
        return [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]

    md = spark.createDataFrame(coo(m), "i long, j long, v double")
    nd = spark.createDataFrame(coo(n), "i long, j long, v double")
    vd = spark.createDataFrame([(int(j), float(v[j])) for j in range(5) if v[j] != 0], "j long, v double")
    prod = np.zeros((6, 4))
    for r in linalg.matmul(md, nd).collect():
        prod[r.i, r.k] = r.v
    assert np.allclose(prod, m @ n)
    y = np.zeros(6)
    for r in linalg.matvec_zero_fill(md, vd).collect():
        y[r.i] = r.y
    assert np.allclose(y, m @ v)



def test_flat_map_rows_yields_any_number_of_rows(spark):
    import pandas as pd

    from sparkyard.operators.aggregates import flat_map_rows

    def words(pdf):
        rows = [(d, w) for d, t in zip(pdf["doc"], pdf["text"]) if t is not None for w in t.split(" ") if w]
        return pd.DataFrame(rows, columns=["doc", "word"])

    docs = [(1, "a b  a"), (2, ""), (3, None), (4, "c")]
    df = spark.createDataFrame(docs, "doc long, text string").repartition(3)
    got = sorted(tuple(r) for r in flat_map_rows(df, words, "doc long, word string").collect())
    assert got == [(1, "a"), (1, "a"), (1, "b"), (4, "c")]


def _haversine(lat1, lon1, lat2, lon2):
    import math

    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def test_farthest_pair_quadtree_and_shortcut_match_brute_force(spark):
    from sparkyard.operators.spatial import farthest_pair

    rnd = random.Random(4)
    # Made-up points: several ids share a location, one id appears twice.
    pts = [(i, f"p{i}", round(37.2 + rnd.random() * 0.6, 6), round(-122.5 + rnd.random() * 0.6, 6)) for i in range(1, 181)]
    pts += [(500, "dup", pts[3][2], pts[3][3]), (501, "dup2", pts[3][2], pts[3][3]), (7, "p7", pts[7][2], pts[7][3])]
    df = spark.createDataFrame(pts, "id int, name string, lat double, lon double")
    best = None
    for a in pts:
        for b in pts:
            if a[0] < b[0]:
                cand = (-_haversine(a[2], a[3], b[2], b[3]), a[0], b[0])
                best = cand if best is None or cand < best else best
    for budget in (40, 10**9):
        r = farthest_pair(spark, df, pair_budget=budget).collect()[0]
        assert (r.id_a, r.id_b) == (best[1], best[2])
        assert abs(r.km + best[0]) < 0.5


def test_sessions_run_across_minutes_and_keep_ties_together(spark):
    """Made-up events: gaps of exactly the limit, repeated times, a long run."""
    from datetime import datetime, timedelta, timezone

    from sparkyard.plans.cars import driving_sessions_of

    seconds = {"a": [0, 0, 15, 30, 45, 60, 75, 91, 91, 200], "b": [59, 60, 76], "c": [5]}
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    events = spark.createDataFrame(
        [(car, start + timedelta(seconds=s), 10.0, 1.0) for car, times in seconds.items() for s in times],
        "car_id string, ts timestamp, speed double, throttle double")
    got = {(r.car_id, r.a, r.b, r.events) for r in driving_sessions_of(events).selectExpr(
        "car_id", f"unix_seconds(session_start) - {int(start.timestamp())} a",
        f"unix_seconds(session_end) - {int(start.timestamp())} b", "events").collect()}
    assert got == {("a", 0, 75, 7), ("a", 91, 91, 2), ("a", 200, 200, 1), ("b", 59, 60, 2), ("b", 76, 76, 1), ("c", 5, 5, 1)}


def test_combiner_merges_a_key_that_every_task_holds(spark):
    import pandas as pd
    from sparkyard.operators.aggregates import aggregate_with_combiner

    def folded(**sums):
        return lambda pdf: pdf.groupby("k", dropna=False).agg(**sums).reset_index()

    rows = spark.range(0, 5000, 1, 40).selectExpr("if(id % 3 = 0, null, if(id % 3 = 1, 'hot', string(id))) k", "id v")
    got = aggregate_with_combiner(
        rows, ["k"], folded(n=("v", "count"), total=("v", "sum")), folded(n=("n", "sum"), total=("total", "sum")),
        lambda pdf: pd.DataFrame({"k": pdf["k"], "n": pdf["n"], "mean": pdf["total"] / pdf["n"]}),
        "k string, n bigint, total bigint", "k string, n bigint, mean double")
    found = {r.k: (r.n, r.mean) for r in got.collect()}
    values = {}
    for i in range(5000):
        values.setdefault([None, "hot", str(i)][i % 3], []).append(i)
    assert found == {k: (len(v), sum(v) / len(v)) for k, v in values.items()}
