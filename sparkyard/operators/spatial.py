"""Exact farthest pair of points without an all-pairs join.

Points are folded by exact location (keeping the two smallest distinct ids
per location, which is all a pair needs), mapped to unit vectors, and binned
in a quadtree over their latitude/longitude box. Level by level, pairs of
cells whose 3-D bounding boxes cannot be farther apart than the best pair of
real points seen so far are discarded. Only per-cell summaries (at most four
per surviving cell) reach the driver. When the surviving cell pairs hold few
enough point pairs, those candidates alone are joined and measured exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.session import checkpoint_root

from sparkyard.functions.geo import haversine_km


def _unit(lat: str, lon: str):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def fold_locations(points: DataFrame) -> DataFrame:
    """One row per exact (lat, lon): the smallest (id, name) and the smallest
    (id, name) with another id, plus the unit vector."""
    first = points.groupBy("lat", "lon").agg(F.min(F.struct("id", "name")).alias("p1"))
    second = (points.join(first, ["lat", "lon"])
              .filter(F.col("id") != F.col("p1.id"))
              .groupBy("lat", "lon").agg(F.min(F.struct("id", "name")).alias("p2")))
    x, y, z = _unit("lat", "lon")
    return (first.join(second, ["lat", "lon"], "left")
            .select("lat", "lon", "p1", "p2", x.alias("x"), y.alias("y"), z.alias("z")))


def _chord(a, b) -> float:
    return math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)


def _box_max(a, b) -> float:
    s = 0.0
    for k in range(3):
        d = max(abs(a["hi"][k] - b["lo"][k]), abs(b["hi"][k] - a["lo"][k]))
        s += d * d
    return math.sqrt(s)


def _valid_pair(a, b) -> bool:
    return a["id1"] != b["id1"] or a["has2"] or b["has2"]


def farthest_pair(spark: SparkSession, points: DataFrame, pair_budget: int = 2_000_000,
                  max_depth: int = 10, max_cell_pairs: int = 200_000) -> DataFrame:
    """The pair ``id_a < id_b`` of points ``(id, name, lat, lon)`` with the
    largest haversine distance; ties to the smallest (id_a, id_b), then names.
    Rows with equal ids never pair. Fewer than two ids gives no row."""
    checkpoint_root(spark)
    locs = fold_locations(points.select("id", "name", "lat", "lon")).checkpoint(eager=True)
    box = locs.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), F.count(F.lit(1))).first()
    if box is None or box[4] == 0:
        return _empty(spark)
    lat0, lat1, lon0, lon1 = box[0], box[1], box[2], box[3]
    span_lat = max(lat1 - lat0, 1e-12)
    span_lon = max(lon1 - lon0, 1e-12)

    def cells_at(depth: int):
        g = 1 << depth
        cx = F.least(F.floor((F.col("lon") - lon0) / span_lon * g), F.lit(g - 1)).cast("int")
        cy = F.least(F.floor((F.col("lat") - lat0) / span_lat * g), F.lit(g - 1)).cast("int")
        return cx, cy

    pairs = {((0, 0), (0, 0))}
    best_lb = -1.0
    depth = 0
    # When all location pairs already fit the budget, the root cell pair is
    # the candidate set and no level needs summarising.
    n_locs = box[4]
    while n_locs * (n_locs - 1) // 2 > pair_budget:
        depth += 1
        cx, cy = cells_at(depth)
        px, py = cells_at(depth - 1)
        parents = sorted({c for p in pairs for c in p})
        parent_df = spark.createDataFrame(parents, "px int, py int")
        tagged = (locs.withColumn("px", px).withColumn("py", py)
                  .join(F.broadcast(parent_df), ["px", "py"], "left_semi")
                  .withColumn("cx", cx).withColumn("cy", cy))
        stats_rows = tagged.groupBy("cx", "cy").agg(
            F.count(F.lit(1)).alias("n"),
            F.min("x"), F.min("y"), F.min("z"), F.max("x"), F.max("y"), F.max("z"),
            F.min_by(F.struct("x", "y", "z", F.col("p1.id").alias("id1"),
                              F.col("p2").isNotNull().alias("has2")), F.col("p1.id")).alias("rep"),
        ).collect()
        stats = {}
        for r in stats_rows:
            stats[(r["cx"], r["cy"])] = {
                "n": r["n"], "lo": (r[3], r[4], r[5]), "hi": (r[6], r[7], r[8]),
                "rep": (r["rep"]["x"], r["rep"]["y"], r["rep"]["z"]),
                "id1": r["rep"]["id1"], "has2": r["rep"]["has2"]}

        def children(c):
            return [k for k in ((2 * c[0] + i, 2 * c[1] + j) for i in (0, 1) for j in (0, 1)) if k in stats]

        candidates = set()
        for a, b in pairs:
            for ca in children(a):
                for cb in children(b):
                    if a == b and cb < ca:
                        continue
                    candidates.add((ca, cb))
        for ca, cb in candidates:
            sa, sb = stats[ca], stats[cb]
            if (ca != cb or sa["n"] > 1) and _valid_pair(sa, sb):
                best_lb = max(best_lb, _chord(sa["rep"], sb["rep"]))
        slack = 1e-9
        pairs = {(ca, cb) for ca, cb in candidates
                 if _box_max(stats[ca], stats[cb]) >= best_lb - slack and
                 (ca != cb or stats[ca]["n"] > 1)}
        work = sum(stats[a]["n"] * stats[b]["n"] if a != b else stats[a]["n"] * (stats[a]["n"] - 1) // 2
                   for a, b in pairs)
        if work <= pair_budget or depth >= max_depth or len(pairs) > max_cell_pairs or not pairs:
            break

    if not pairs:
        return _single_location(spark, locs)
    pair_df = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b in pairs],
                                    "ax int, ay int, bx int, by int")
    cx, cy = cells_at(depth)
    cells = locs.withColumn("cx", cx).withColumn("cy", cy)
    left = cells.select(*[F.col(c).alias("a_" + c) for c in cells.columns])
    right = cells.select(*[F.col(c).alias("b_" + c) for c in cells.columns])
    cand = (left.join(F.broadcast(pair_df), (F.col("a_cx") == F.col("ax")) & (F.col("a_cy") == F.col("ay")))
            .join(right, (F.col("b_cx") == F.col("bx")) & (F.col("b_cy") == F.col("by")))
            .filter((F.col("a_cx") != F.col("b_cx")) | (F.col("a_cy") != F.col("b_cy"))
                    | (F.struct("a_lat", "a_lon") < F.struct("b_lat", "b_lon"))))
    result = _best_of(cand)
    # At most one row: taken once and returned as a local row, so callers
    # do not run the candidate join again.
    best = result.collect()
    if best:
        return spark.createDataFrame(best, result.schema)
    return _single_location(spark, locs)


def _combo(p, q):
    both = p.isNotNull() & q.isNotNull() & (p["id"] != q["id"])
    lo_first = p["id"] < q["id"]
    return F.when(both, F.when(lo_first, F.struct(p["id"].alias("id_a"), p["name"].alias("name_a"),
                                                  q["id"].alias("id_b"), q["name"].alias("name_b")))
                  .otherwise(F.struct(q["id"].alias("id_a"), q["name"].alias("name_a"),
                                      p["id"].alias("id_b"), p["name"].alias("name_b"))))


def _best_of(cand: DataFrame) -> DataFrame:
    combos = F.array(_combo(F.col("a_p1"), F.col("b_p1")), _combo(F.col("a_p1"), F.col("b_p2")),
                     _combo(F.col("a_p2"), F.col("b_p1")),
                     _combo(F.col("a_p2"), F.col("b_p2")))
    best = F.array_min(F.filter(combos, lambda c: c.isNotNull()))
    scored = cand.select(best.alias("c"),
                         haversine_km("a_lat", "a_lon", "b_lat", "b_lon").alias("km")).filter("c is not null")
    return (scored.orderBy(F.desc("km"), "c.id_a", "c.id_b", "c.name_a", "c.name_b").limit(1)
            .select("c.id_a", "c.name_a", "c.id_b", "c.name_b", "km"))


def _single_location(spark: SparkSession, locs: DataFrame) -> DataFrame:
    """All points share one location: the two smallest ids at distance 0."""
    return (locs.filter(F.col("p2").isNotNull())
            .select(F.col("p1.id").alias("id_a"), F.col("p1.name").alias("name_a"),
                    F.col("p2.id").alias("id_b"), F.col("p2.name").alias("name_b"),
                    F.lit(0.0).alias("km"))
            .orderBy("id_a", "id_b").limit(1))


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id_a int, name_a string, id_b int, name_b string, km double")
