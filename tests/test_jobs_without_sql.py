"""Jobs whose result SQL cannot state simply, checked against brute force,
an exact round trip, or the exact figure they approximate."""

from __future__ import annotations

import datetime as dt
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_spark
from sparkyard.functions import geo
from sparkyard.operators import linalg, ordering
from sparkyard.plans import bikeshare, taxi
from sparkyard.plans.taxi_sql import RIDE_CTES, ALL_IN_BOX, Q, gx, gy
from sparkyard.sources import rides as src
from sparkyard.sources import rides as rides_source


# ---------------------------------------------------------------- stationary distribution

def dense_stationary(edges: list[tuple], nodes: list, damping: float = 0.85) -> dict:
    idx = {s: k for k, s in enumerate(nodes)}
    n = len(nodes)
    flow = np.zeros((n, n))
    for a, b, w in edges:
        flow[idx[a], idx[b]] += w
    out = flow.sum(1)
    p = np.where(out[:, None] > 0, flow / np.maximum(out, 1e-300)[:, None], 1.0 / n)
    g = damping * p + (1 - damping) / n
    vals, vecs = np.linalg.eig(g.T)
    r = np.real(vecs[:, np.argmin(abs(vals - 1))])
    r = r / r.sum()
    return {s: r[idx[s]] for s in nodes}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_station_stationary_distribution_matches_dense_solve(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = {r.station_id: r.share for r in bikeshare.station_stationary_distribution(spark, d).collect()}
    trips = bikeshare._trips(spark, d).select("start_station_id", "end_station_id").collect()
    nodes = sorted({t.start_station_id for t in trips} | {t.end_station_id for t in trips})
    want = dense_stationary([(t.start_station_id, t.end_station_id, 1.0) for t in trips], nodes)
    assert set(got) == set(nodes)
    assert max(abs(got[s] - want[s]) / want[s] for s in nodes) < 1e-6


@pytest.mark.parametrize("budget", [10**9, 12, 0])
def test_stationary_distribution_with_dangling_nodes(spark, budget):
    """A made-up graph with a node without out-edges, a node without any
    edge, a self loop and uneven weights; a budget of 0 forbids every
    squaring, 12 allows the first only, so all three paths are exercised."""
    edges = [(1, 2, 3.0), (2, 3, 1.0), (2, 1, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 4, 1.0)]
    nodes = [1, 2, 3, 4, 5]
    e = spark.createDataFrame(edges, "i long, j long, w double")
    v = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r.node: r.share for r in linalg.stationary_distribution(spark, e, v, squaring_budget=budget).collect()}
    want = dense_stationary(edges, nodes)
    assert max(abs(got[s] - want[s]) / want[s] for s in nodes) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-12


# ---------------------------------------------------------------- ride messages

def test_ride_messages_parse_back_to_the_rows(spark, odd_dir):
    """Law of the encoder: parsing each payload gives the row back, nulls
    as 0 (repeats kept)."""
    rides = spark.read.parquet(os.path.join(odd_dir, "taxi_rides.parquet"))
    encoded = taxi.encode_ride_messages(spark, odd_dir)
    assert encoded.count() == rides.count()
    parsed = src.parse_ride_lines(encoded).select(*src.RIDE_COLUMNS)
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(t))
            for c, t in [("start_lon", "double"), ("start_lat", "double"), ("end_lon", "double"),
                         ("end_lat", "double"), ("passenger_cnt", "smallint")]}
    expected = rides.select(*[zero.get(c, F.col(c)).alias(c) for c in src.RIDE_COLUMNS])
    assert parsed.exceptAll(expected).count() == 0
    assert expected.exceptAll(parsed).count() == 0


# ---------------------------------------------------------------- route cells

def _crossed_cells(x0: int, y0: int, x1: int, y1: int) -> set[tuple[int, int]]:
    """Cells whose open interior the segment between the two cell centres
    meets, column by column in exact arithmetic."""
    if (x0, y0) == (x1, y1):
        return {(x0, y0)}
    half = Fraction(1, 2)
    px, py, dx, dy = x0 + half, y0 + half, Fraction(x1 - x0), Fraction(y1 - y0)
    out = set()
    for i in range(min(x0, x1), max(x0, x1) + 1):
        if dx == 0:
            lo, hi = Fraction(0), Fraction(1)
        else:
            ta, tb = (i - px) / dx, (i + 1 - px) / dx
            lo, hi = max(min(ta, tb), Fraction(0)), min(max(ta, tb), Fraction(1))
            if lo >= hi:
                continue
        if dy == 0:
            out.add((i, y0))
            continue
        ya, yb = sorted((py + lo * dy, py + hi * dy))
        j = int(ya // 1) - 1
        while j < yb:
            if j + 1 > ya:
                out.add((i, j))
            j += 1
    return out


def test_ride_route_cells_match_exact_geometry(spark, tiny_dir):
    con = duck(tiny_dir)
    ends = con.execute(Q(RIDE_CTES) + f"""
        SELECT ride_id, {gx('start_lon')}, {gy('start_lat')}, {gx('end_lon')}, {gy('end_lat')}
        FROM ends WHERE {ALL_IN_BOX}""").fetchall()
    want = {(rid, x + 250 * y) for rid, *c in ends for x, y in _crossed_cells(*map(int, c))}
    got = rows_of_spark(taxi.ride_route_cells(spark, tiny_dir))
    assert len(got) == len(set(got))
    assert set(got) == want


def test_route_cells_of_made_up_segments():
    assert _crossed_cells(3, 3, 3, 3) == {(3, 3)}
    assert _crossed_cells(0, 0, 2, 0) == {(0, 0), (1, 0), (2, 0)}
    # A diagonal passes cell corners exactly; corner-only cells are excluded.
    assert _crossed_cells(0, 0, 2, 2) == {(0, 0), (1, 1), (2, 2)}
    assert _crossed_cells(0, 0, 1, 2) == {(0, 0), (0, 1), (1, 1), (1, 2)}


def test_route_cells_are_computed_row_by_row_in_generated_code(spark, tiny_dir):
    """Made-up segments, each against exact geometry; higher-order functions
    over arrays of cells would be interpreted."""
    segments = [(0, 3, 3, 3, 3), (1, 0, 0, 2, 2), (2, 5, 9, 5, 2), (3, 249, 0, 0, 399), (4, 7, 1, 2, 30), (5, 4, 8, 90, 8)]
    rows = spark.createDataFrame(segments, "id int, a int, b int, c int, d int")
    got = [tuple(r) for r in geo.with_route_cells(rows, *map(F.col, "abcd")).select("id", "x", "y").collect()]
    assert sorted(got) == sorted((i, *cell) for i, *ends in segments for cell in _crossed_cells(*ends))
    assert "lambda" not in taxi.ride_route_cells(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()


# ---------------------------------------------------------------- approximate distinct

@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_active_taxis_within_five_percent(spark, folder, request):
    d = request.getfixturevalue(folder)
    exact = dict(duck(d).execute("""
        SELECT time_bucket(INTERVAL 1 HOUR, CASE WHEN is_start THEN start_time ELSE end_time END) AS w,
               count(DISTINCT taxi_id) FROM taxi_rides
        WHERE CASE WHEN is_start THEN start_time ELSE end_time END IS NOT NULL GROUP BY w""").fetchall())
    exact = {w.replace(tzinfo=None): n for w, n in exact.items()}
    got = {r.window_start: r.taxis for r in taxi.active_taxis_per_hour_approx(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


# ---------------------------------------------------------------- join state, hex cells, inferred CSV


def test_numbers_read_back_from_their_text(spark):
    numbers = [1.2345678901234567e-4, -3e-9, 1.5, 0.0, 12345678.9, -1e22, 1.7976931348623157e308, 5e-324, None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "i int, x double")
    texts = [r[0] for r in rows.orderBy("i").select(rides_source.plain_number(rows.x)).collect()]
    assert [None if t is None else float(t) for t in texts] == numbers
    assert not any("e" in t.lower() for t in texts if t)


def test_a_damaged_sink_is_an_error(spark, tmp_path):
    from sparkyard.streaming.runner import read_latest

    schema = spark.range(1).schema
    assert read_latest(spark, str(tmp_path / "none"), ["id"], schema).count() == 0
    (tmp_path / "batch=0").mkdir()
    (tmp_path / "batch=0" / "part-0.parquet").write_text("damaged on purpose for the test")
    with pytest.raises(Exception):
        read_latest(spark, str(tmp_path), ["id"], schema).count()


@pytest.mark.parametrize("parse", [rides_source.parse_ride_lines, rides_source.parse_fare_lines])
def test_a_malformed_line_stops_a_mere_count(spark, parse):
    lines = spark.createDataFrame([("1,broken",)], "text string")  # made up
    with pytest.raises(Exception, match="malformed"):
        parse(lines, "text").count()


def test_hex_cells_one_per_station_and_shared_by_equal_positions(spark, odd_dir):
    cells = bikeshare.assign_hex_cells(spark, odd_dir).collect()
    assert len({r.station_id for r in cells}) == len(cells)
    by_pos: dict = {}
    for r in cells:
        if r.lat is not None and r.lon is not None:
            by_pos.setdefault((r.lat, r.lon), set()).add(r.cell)
    assert all(len(c) == 1 for c in by_pos.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_lines_do_not_change_inferred_types(spark, tiny_dir, folder):
    types = dict(bikeshare.trip_csv_inferred(spark, os.path.join(os.path.dirname(tiny_dir), folder)).dtypes)
    assert types["start_date"] == types["end_date"] == "timestamp"
    assert types["duration"] == types["bike_id"] == "int"


def test_trip_csv_inferred_reads_every_data_line(spark, tiny_dir):
    df = bikeshare.trip_csv_inferred(spark, tiny_dir)
    types = dict(df.dtypes)
    assert types["start_date"] == "timestamp" and types["duration"] == "int"
    lines = spark.read.parquet(os.path.join(tiny_dir, "trip_csv.parquet"))
    headers = lines.filter(F.col("line").startswith("id,duration,")).count()
    assert df.count() == lines.filter(F.length(F.trim("line")) > 0).count() - headers


@pytest.mark.parametrize("parser,line", [
    ("parse_ride_lines", "7,START,2024-03-04 00:05:44"),
    ("parse_ride_lines", "7,BEGIN,2024-03-04 00:05:44,1970-01-01 00:00:00,1,2,3,4,1,5,6"),
    ("parse_fare_lines", "7,5,6,2024-03-04 00:05:44,CRD,1.5"),
])
def test_malformed_messages_stop_the_job_naming_the_line(spark, parser, line):
    # Made-up malformed message lines.
    col = "payload" if parser == "parse_ride_lines" else "line"
    df = spark.createDataFrame([(line,)], f"{col} string")
    with pytest.raises(Exception, match="malformed .* line: " + line[:10]):
        getattr(src, parser)(df).collect()


# ---------------------------------------------------------------- second outputs

def test_station_report_writes_means_and_first_trips_as_text(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/trip_csv.parquet")
    ranked = bikeshare.station_duration_job(lines, f"{tmp_path}/means", f"{tmp_path}/first")
    ranks = [int(r.value.split(",")[0]) for r in spark.read.text(f"{tmp_path}/means").collect()]
    assert sorted(ranks) == list(range(1, ranked.count() + 1)) and ranks
    assert spark.read.text(f"{tmp_path}/first").count() == len(ranks)


def test_late_rides_go_to_a_side_output(spark, odd_dir, tmp_path):
    rides = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet")
    routed = taxi.split_late_rides(rides, f"{tmp_path}/out")
    late = spark.read.parquet(f"{tmp_path}/out/status=late")
    assert routed.count() == rides.count()
    assert 0 < late.count() == routed.filter("status = 'late'").count()


def test_ranked_rows_splits_a_value_that_all_rows_share(spark):
    rows = spark.range(1000).select(F.lit(7).alias("fare"), (F.lit(1000) - F.col("id")).alias("ride"))
    got = ordering.ranked_rows(rows.repartition(5), [F.desc("fare"), F.asc("ride")]).collect()
    assert sorted((r.pos, r.ride) for r in got) == [(i, i) for i in range(1, 1001)]
    assert ordering.ranked_rows(rows.limit(0), [F.asc("ride")]).count() == 0


def test_bike_share_job_writes_the_busiest_bikes_path(spark, odd_dir, tmp_path):
    report = bikeshare.run_bike_share_job(
        spark, f"{odd_dir}/trip_csv.parquet", f"{odd_dir}/station_csv.parquet", str(tmp_path)).first()
    path = spark.read.parquet(f"{tmp_path}/bike_path")
    assert {r.bike_id for r in path.select("bike_id").distinct().collect()} == {report.busiest_bike_id}


def test_trips_from_a_bikes_cells(spark, tiny_dir):
    """Against a loop over all trips, for the busiest bike and the whole year."""
    low, high = dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)
    got = [tuple(r) for r in bikeshare.bike_cell_contacts(spark, tiny_dir, 8888, low, high).orderBy("pos").collect()]
    trips = bikeshare.ingest_trips(spark, tiny_dir).orderBy("start_date", "trip_id").collect()
    cells = {r.station_id: r.cell for r in bikeshare.assign_hex_cells(spark, tiny_dir).collect()}
    near = {cells[t.start_station_id] for t in trips if t.bike_id == 8888 and t.start_station_id in cells}
    want = [(t.trip_id, t.start_date, t.bike_id, t.start_station_id, cells[t.start_station_id])
            for t in trips if cells.get(t.start_station_id) in near]
    assert want and got == [(i + 1, *w) for i, w in enumerate(want)]


def test_dropped_control_lines_are_counted(spark, tmp_path):
    lines = ["-73.9, 40.7", " -73.9 ,40.7 ", "-73.9;40.7", "", "a, 1", "1, 2, 3", None, "+.5,1."]
    rows = spark.createDataFrame([(i, None, t) for i, t in enumerate(lines)], "query_id bigint, query_time timestamp, line string")
    got = src.write_point_queries(rows, str(tmp_path / "points"))
    assert sorted(r.query_id for r in got.collect()) == [0, 1, 7]
    assert tuple(spark.read.parquet(str(tmp_path / "points/counts")).first()) == (8, 5)
