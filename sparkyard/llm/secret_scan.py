"""Secrets in texts, found with column expressions alone.

Three plain forms are always reported: values assigned to a name such as
``password``, cloud access keys, and long hexadecimal runs. Besides, every long
run of encoding characters that holds letters and digits goes through three
tests. The null hypothesis of each is an ordinary, structured string (a word, a
path, a date), so a small p-value speaks for a random one:

* chi-squared uniformity over the alphabet of the inferred encoding,
* the number of runs of lower-case letters, capitals and digits,
* the correlation of each character with the next.

Long strings give stronger evidence than short ones, so the false-discovery
limit is set for each class of lengths over all strings of the corpus."""

from __future__ import annotations

from math import log, sqrt

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
          r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
LONG = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
# (encoding, the strings that it can write, size of its alphabet, how often two
# characters of an ordinary string of that kind are equal)
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", 16, 0.12),
    ("base32", "^[A-Z2-7]+=*$", 32, 0.08),
    ("alphanumeric", "^[A-Za-z0-9]+$", 62, 0.068),
    ("base64", "", 64, 0.068),
)
ORDINARY_CHANGES = 0.1
ORDINARY_CORRELATION = 0.5
LENGTH_CLASSES = (32, 64)
FALSE_DISCOVERIES = 0.001
SPAN = "struct<start:int,rank:int,end:int,evidence:double>"


def spans_of(text: Column, pattern: str, kind: str, least: int = 0) -> Column:
    """Leftmost non-overlapping matches; ``least`` is the least length of group 1."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), value.alias("value"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        (evidence(x["hit"]) if kind == "random" else F.lit(0.0)).alias("evidence")).cast(SPAN)
        kept = x["hit"].isNotNull() & (F.length(x["value"]) >= least)
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    all_spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), all_spans).otherwise(none)


def evidence(s: Column) -> Column:
    """-log10 of a bound of the joint p-value of the three tests."""
    n = F.length(s).cast("double")
    by_encoding = lambda pick: F.coalesce(*[F.when(s.rlike(e[1]), pick(e)) for e in ENCODINGS])
    size, equal = by_encoding(lambda e: F.lit(float(e[2]))), by_encoding(lambda e: F.lit(e[3]))
    letters = F.split(s, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda t, c: t + F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0)))
    chi = size / n * squares - n
    usual = size / n * (n + n * (n - 1) * equal) - n
    uniform = (usual - chi) / (size / n * 2 * F.sqrt(n * (n - 1) / 2 * equal))

    plain = F.regexp_replace(s, "[^A-Za-z0-9]", "")
    runs = F.length(F.regexp_replace(plain, "[a-z]+|[A-Z]+|[0-9]+", "x")) - 1
    steps = F.greatest(F.length(plain) - 1, F.lit(1))
    changes = (runs - steps * ORDINARY_CHANGES) / F.sqrt(steps * ORDINARY_CHANGES * (1 - ORDINARY_CHANGES))

    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda t, x: t + x)
    mean = total(codes) / n
    spread = total(F.transform(codes, lambda x: x * x)) - n * mean * mean
    pairs = total(F.zip_with(F.slice(codes, 1, F.length(s) - 1), F.slice(codes, 2, F.length(s) - 1), lambda x, y: x * y))
    ends = F.element_at(codes, 1) + F.element_at(codes, -1)
    together = pairs - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
    serial = (ORDINARY_CORRELATION - F.abs(F.when(spread > 0, together / spread).otherwise(1.0))) * F.sqrt(n)

    z = F.greatest((uniform + changes + serial) / sqrt(3), F.lit(0.0))
    return (z * z / 2 + log(2)) / log(10) * (z > 0).cast("int")


def length_class(span: Column) -> Column:
    return sum(((span["end"] - span["start"]) >= n).cast("int") for n in LENGTH_CLASSES)


def long_strings(text: Column) -> Column:
    return F.when(text.rlike(LONG), spans_of(text, LONG, "random")).otherwise(F.array().cast(f"array<{SPAN}>"))


def discovery_limits(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """For each class of lengths the least evidence at which, by the
    Benjamini-Hochberg rule over all long strings of ``docs``, at most ``rate``
    of the reported strings are ordinary. Only counts in steps of a tenth reach
    the caller."""
    found = docs.select(F.explode(long_strings(F.col("text"))).alias("s"))
    counts = found.groupBy(length_class(F.col("s")).alias("class"), F.floor(F.least(F.col("s.evidence"), F.lit(300.0)) * 10).alias("step")).count()
    limits, seen, totals = {}, {}, {}
    rows = sorted(counts.collect(), key=lambda r: -r["step"])
    for r in rows:
        totals[r["class"]] = totals.get(r["class"], 0) + r["count"]
    for r in rows:
        c = r["class"]
        seen[c] = seen.get(c, 0) + r["count"]
        if totals[c] * 10 ** (-r["step"] / 10) <= rate * seen[c]:
            limits[c] = r["step"] / 10
    return limits


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """All secrets of a text, by start and kind, as structs (start, rank of the
    kind, end, evidence) in code points, end exclusive. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(spans_of(text, ASSIGN, "assign", 6), spans_of(text, ACCESS, "access"), spans_of(text, HEX, "hex"))
    if not limits:
        return F.array_sort(base)

    def discovered(s: Column) -> Column:
        return F.coalesce(*[F.when(length_class(s) == c, s["evidence"] >= v) for c, v in limits.items()], F.lit(False))

    more = F.filter(long_strings(text), discovered)
    return F.array_sort(F.concat(base, F.filter(more, lambda s: ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))))


def named(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, limits: dict[int, float]) -> DataFrame:
    """Per document the number of secrets of each plain form, a digest of
    these, and all spans."""
    rows = docs.select("doc_id", secret_spans(F.col("text"), limits).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda s: s["rank"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc_id", *map(number, KINDS[:3]),
                       F.sha2(named(F.filter("found", lambda s: s["rank"] < 3)).cast("binary"), 256).alias("base_sha256"),
                       named(F.col("found")).alias("spans"), number("random"))


def redacted(docs: DataFrame, limits: dict[int, float], mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``.
    Overlapping secrets give one mask; a null text stays null."""
    def step(done: Column, s: Column) -> Column:
        shown = F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.when(s["start"] >= done["at"], shown).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    parts = F.aggregate("__found", start, step)
    rows = docs.withColumn("__found", secret_spans(F.col("text"), limits)).withColumn(
        "__parts", F.when(F.size("__found") > 0, parts))
    rest = F.substring(F.col("text"), F.col("__parts.at") + 1, F.length("text"))
    return rows.withColumn("text", F.when(F.col("__parts").isNull(), F.col("text")).otherwise(
        F.concat("__parts.out", rest))).drop("__found", "__parts")
