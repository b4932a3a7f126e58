"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted or inserted,
each at a price. A depth-first branch-and-bound search finds the cheapest edits,
and among equally cheap ones those whose letters come first in ASCII order."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkyard.session import ship_package

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# What may follow: nothing yet, after the system turn, after a pair, after a user turn.
NEXT = ({"s": 1, "u": 3}, {"u": 3}, {"u": 3}, {"a": 2})
WHOLE = (0, 2)
SPACES = " \t\n\v\f\r"
BATCH = 256
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text), or an empty string."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def edits_of(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (letter, cost, state after it)."""
    options = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault == "truncated" else 0
        if initial in NEXT[state]:
            options.append(("K", extra, NEXT[state][initial]))
        options.extend(("R", REROLE + extra, after) for role, after in NEXT[state].items() if role in ROLES)
    return options


def inserts_of(state: int) -> list[tuple[str, int, int]]:
    return [("I", INSERT, after) for role, after in NEXT[state].items() if role in ROLES]


def suffix_bounds(turns: list[tuple[str, str]]) -> tuple[int, list[int]]:
    """The least cost of the whole conversation, and for each turn the least that
    it and the turns after it cost, whatever comes before them."""
    def with_inserts(costs):
        for _ in range(2):
            costs = [min(costs[s], *(c + costs[t] for _, c, t in inserts_of(s))) for s in range(len(NEXT))]
        return costs

    costs = with_inserts([0 if s in WHOLE else 1 << 60 for s in range(len(NEXT))])
    bounds = [min(costs)]
    for initial, fault in reversed(turns):
        costs = with_inserts([min(c + costs[t] for _, c, t in edits_of(initial, fault, s)) for s in range(len(NEXT))])
        bounds.append(min(costs))
    return costs[0], bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of repairing turns (initial of the role, fault), and the
    letters of the edits. Branches are taken in ASCII order, so of two equally
    cheap ways to the same node the first one wins, and each node only needs the
    least cost at which it was met."""
    limit, bounds = suffix_bounds(turns)
    best: tuple[int, str] | None = None
    met: dict[tuple[int, int], int] = {}
    path = bytearray()
    stack = [(0, "", 0, 0, 0)]
    while stack:
        depth, letter, at, state, cost = stack.pop()
        if cost + bounds[at] > limit or best and cost + bounds[at] >= best[0] or met.get((at, state), cost + 1) <= cost:
            continue
        met[at, state] = cost
        path[max(depth - 1, 0):] = letter.encode()
        if at == len(turns) and state in WHOLE:
            best = cost, path.decode()
            continue
        steps = [(x, c, s, at) for x, c, s in inserts_of(state)]
        if at < len(turns):
            steps += [(x, c, s, at + 1) for x, c, s in edits_of(*turns[at], state)]
        for x, c, s, after in sorted(steps, reverse=True):
            stack.append((depth + 1, x, after, s, cost + c))
    return best


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits."""
    rest, out, state = iter(turns), [], 0
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if state == 3 else "u"]
        out.append((role, text))
        state = NEXT[state][role[:1]]
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """What is wrong with a conversation, and its cheapest repair."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(list(zip(initials, found, strict=True)))
    known = {n for n in numbers if n is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": repaired(turns, audit)}


def repair_conversations(rows: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Repair all conversations of rows (conv_id, turn, role, text), in the order
    of turn (nulls first), then role and text. Nulls in role and text count as
    empty; rows without conv_id are one conversation. Returns per conversation the
    missing turn numbers (``gaps``), turns that are blank, repeat an earlier one or
    stop without an end mark, neighbours whose roles can't follow each other
    (``illegal``), the cost and letters of the edits (Delete, Insert, Keep,
    Rerole), and the repaired ``roles`` and ``texts``. Conversations of ``expected``
    without rows are empty ones. A conversation is read whole by one task, as its
    repair depends on all its turns; conversations are spread over tasks."""
    ship_package(rows.sparkSession)
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    given = rows.select(F.col("conv_id").cast("bigint"), row.alias("row"))
    if expected is not None:
        ids = expected.select(F.col("conv_id").cast("bigint")).distinct()
        given = given.unionByName(ids, allowMissingColumns=True)
    # Aggregation skips the null rows of the expected conversations.
    whole = given.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def one(conversation):
        rows = conversation["rows"]
        done = repair([r["turn"] for r in rows], [(r["role"], r["text"]) for r in rows])
        turns = done.pop("turns")
        return done | {"conv_id": conversation["conv_id"], "roles": [r for r, _ in turns], "texts": [t for _, t in turns]}

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                yield pa.RecordBatch.from_pylist(list(map(one, batch.slice(start, BATCH).to_pylist())), schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
                        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return whole.mapInArrow(run, f"conv_id bigint, {counts}, audit string, roles array<string>, texts array<string>")


def repair_digests(done: DataFrame) -> DataFrame:
    """Repaired conversations with the sha256 of their ``role:text`` lines in
    place of the turns."""
    lines = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit(":"), t)), "\n")
    return done.select("conv_id", *COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
