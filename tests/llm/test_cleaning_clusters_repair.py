"""Line cleaning, clustering and conversation repair against brute force on
small rows made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from sparkyard.llm import centroid_clusters, line_cleaning, turn_repair

CLEAN = "\n".join(" ".join(f"{a}{b}{i}" for a in "klmn" for b in "aeo") + " ends here." for i in "bcdfg")


def whole_text_counts(text: str) -> tuple:
    """The counts by plain loops over words and lines."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_line_cleaning_counts_and_verdicts(spark):
    menu = "Home | News | Sport | Weather | Contact | Help"
    rows = {
        "clean": (CLEAN, True), "with menu": (f"{menu}\n{CLEAN}\nAll rights reserved.", True),
        "mostly menu": ("\n".join(" | ".join(f"page{i}{j}" for j in range(7)) for i in range(20)) + "\n" + CLEAN, False),
        "decorated": (CLEAN.replace(" ", "*** "), False), "repetitive": ("spam ham eggs " * 40, False), "short": ("Too short.", False),
        "null": (None, False), "empty": ("", False), "blank": (" \n\t \v", False), "one window": ("a b c", False), "runs": ("a a a a b", False),
        "accents": ("é 日本語   🎉\x1cx\n" * 3, False), "one very long line": (" ".join(map(str, range(70_000))) + ".", True),
    }
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _) in rows.items()], "doc_id string, text string, kept string")
    got = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert {k: r.kept for k, r in got.items()} == {k: kept for k, (_, kept) in rows.items()}
    for k, (text, _) in rows.items():
        if k != "one very long line":
            assert tuple(got[k][1:6]) == whole_text_counts(text or ""), k
    assert got["one very long line"].n_words == 70_000
    assert got["with menu"].clean_text == CLEAN and got["mostly menu"].base_failed is False


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (4, 2), (5, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = [k.tobytes() for k in centroid_clusters.hilbert_keys(cells, bits)]
    order = sorted(range(len(cells)), key=keys.__getitem__)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_clusters_equal_a_scan_of_all_centroids(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 4)) * 4
    vectors = [(middles[i % 6] + rng.normal(size=4) * 0.2).tolist() for i in range(900)]
    vectors[100:200] = [vectors[0]] * 100
    odd = [None, [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, place string")
    got = sorted(centroid_clusters.clusters(spark, table, dimensions=4, rounds=4, block_rows=32).collect())
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    at = whole[sorted(range(900), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for last in [False] * 4 + [True]:
        distances = ((whole[:, None] - at) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if not last:
            at = np.array([whole[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else at[j] for j in range(8)])
    least = distances.min(axis=1)
    assert [tuple(r) for r in got] == [
        (i, c, d, least[nearest == c].sum(), least.sum(), hashlib.sha256(",".join(map(str, at[c].tolist())).encode()).hexdigest())
        for i, (c, d) in enumerate(zip(nearest.tolist(), least.tolist()))]


def test_boxes_rule_out_far_centroids():
    rng = np.random.default_rng(6)
    for _ in range(50):
        vectors = rng.integers(-50, 50, (20, 4)) + rng.integers(-900, 900, 4)
        centroids = rng.integers(-1000, 1000, (8, 4))
        near = centroid_clusters.candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        assert set(((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(near) and len(near) < 6


def test_clusters_of_few_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroid_clusters.clusters(spark, none).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.5] * 64)], none.schema)
    rows = centroid_clusters.clusters(spark, few).collect()
    assert sorted(str(r.vec_id) for r in rows) == ["1", "1", "None"] and {(r.cluster, r.distance) for r in rows} == {(0, 0)}
    with pytest.raises(Exception, match="would not fit a long"):
        centroid_clusters.clusters(spark, spark.createDataFrame([(1, [1e9] * 64)], none.schema)).count()


def cheapest_of_all(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits by trying all, cheapest and ASCII-least first."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if (at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        steps = [(5, "I", 0, x) for x in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((2, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                steps += [(c + 5 * (fault == "truncated"), x, 1, r) for c, x, r in ((0, "K", initial or "?"), (1, "R", "u"), (1, "R", "a"))]
        for c, x, used, r in steps:
            heapq.heappush(heap, (cost + c, audit + x, at + used, roles + r))


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(1)
    for _ in range(600):
        turns = [(rng.choice("suauax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 7))]
        assert turn_repair.cheapest_edits(turns) == cheapest_of_all(turns)


def test_repaired_conversations(spark):
    # Made-up chats with faults of every kind.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, 0, "system", "Be kind."), (2, 2, "user", "Why?"), (2, 3, "user", "Because."), (2, None, None, None),
            (3, 0, "user", "cut off"), (None, 1, "user", "Yes."), (None, 1, "user", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table, expected).collect()}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", ["user", "assistant"], ["Hi.", "Hello!"])
    assert tuple(got[2])[1:] == (1, 1, 0, 0, 2, 3, "DKKR", ["system", "user", "assistant"], ["Be kind.", "Why?", "Because."])
    assert tuple(got[3])[1:] == (0, 0, 0, 1, 0, 2, "D", [], [])
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", [], [])
    assert (got[None].duplicate, got[None].audit) == (1, "DD")
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.repair_digests(turn_repair.repair_conversations(table)).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest() and digests[3] == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair_conversations(table.limit(0)).count() == 0
