"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the letters of its words. Its n-grams lie in one
sorted array of hashes for each order, beside their discounted probabilities
and the weight that they leave to the lower order. A text's language is the one
whose model needs the fewest bits a letter. A text is rejected if even that
takes far more bits than texts of the language do; how far is calibrated, by
length, on texts that the models have not seen."""

from __future__ import annotations

import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkyard.llm.common import slices
from sparkyard.session import ship_package

ORDER = 5
MAX_WORDS = 400_000
FEW_TEXTS = 20
UNKNOWN = "und"
OTHER = re.compile(r"[\W\d_]+")
U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The words' letters, each word between marks 1 and 2: the place of each
    letter in its word, the number of its word, and for each order the hash of
    the n-gram that ends there (0 if the word has begun too late for it)."""
    codes = np.frombuffer("".join(f"\x01{w}\x02" for w in words).encode("utf-32-le"), np.uint32).astype(U)
    lengths = np.array([len(w) + 2 for w in words])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = [mixed(codes + U(1 << 32))]
    for n in range(1, order):
        longer = np.zeros(len(codes), U)
        longer[n:] = mixed(hashes[-1][n:] * U(0x9E3779B97F4A7C15) + codes[:-n])
        hashes.append(np.where(place >= n, longer, U(0)))
    return place, np.repeat(np.arange(len(words)), lengths), hashes


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language."""

    def __init__(self, words: list[str], counts: np.ndarray, order: int = ORDER, discount: float = 0.75):
        place, word, hashes = grams(words, order)
        self.tables = []
        for n in range(order):
            here = np.flatnonzero(place >= n)
            keys, first, inverse = np.unique(hashes[n][here], return_index=True, return_inverse=True)
            seen = np.bincount(inverse, counts[word[here]])
            if n + 1 < order:
                # A lower order counts in how many different contexts a gram
                # occurs; one at the start of a word has no wider context.
                longer = np.flatnonzero(place > n)
                _, once = np.unique(hashes[n + 1][longer], return_index=True)
                at = np.searchsorted(keys, hashes[n][longer[once]])
                wider = np.bincount(at, minlength=len(keys))
                seen = np.where(place[here[first]] == n, seen, wider)
            ends = here[first]
            seen[place[ends] == 0] = 0  # the opening mark is given, not predicted
            told = np.flatnonzero(seen)
            if n:
                lower = self.tables[-1]
                context = np.searchsorted(lower[0], hashes[n - 1][ends - 1])
            else:
                lower, context = (None, None, np.ones(1)), np.zeros(len(keys), int)
            totals = np.bincount(context[told], seen[told], len(lower[2]))
            kinds = np.bincount(context[told], minlength=len(lower[2]))
            np.copyto(lower[2], discount * kinds / np.maximum(totals, 1), where=totals > 0)
            if not n:
                self.free = float(lower[2][0])
            parts = np.where(seen > 0, (seen - discount) / np.maximum(totals[context], 1), 0)
            self.tables.append((keys, parts, np.ones(len(keys))))

    def bits(self, hashes: list[np.ndarray], alphabet: int) -> np.ndarray:
        """Bits that the model needs for each letter."""
        p, left = np.full(len(hashes[0]), 1 / alphabet), np.full(len(hashes[0]), self.free)
        for (keys, parts, leaves), h in zip(self.tables, hashes, strict=True):
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            found = keys[at] == h
            p = np.where(h > 0, np.where(found, parts[at], 0) + left * p, p)
            left = np.ones(len(h))
            left[1:] = np.where(found, leaves[at], 1)[:-1]
        return -np.log2(p)


class Identifier:
    """Models of several languages with their calibration."""

    def __init__(self, models: dict[str, CharacterModel], alphabet: int):
        self.languages, self.models, self.alphabet = list(models), list(models.values()), alphabet
        self.name = uuid.uuid4().hex  # tells Python workers whether they know it already
        self.usual, self.spread, self.sharpness = np.zeros(len(models)), np.full(len(models), np.inf), 1.0

    def word_bits(self, words: list[str]) -> np.ndarray:
        """For each word the bits by language, then its number of letters."""
        place, word, hashes = grams(words, ORDER)
        out = np.zeros((len(words), len(self.models) + 1), np.float32)
        for i, model in enumerate(self.models):
            out[:, i] = np.bincount(word, np.where(place > 0, model.bits(hashes, self.alphabet), 0), len(words))
        out[:, -1] = [len(w) for w in words]
        out[out[:, -1] == 0] = 0
        return out

    def decide(self, bits: np.ndarray, letters: np.ndarray):
        """Language, score and acceptance from bits a letter."""
        best = bits.argmin(axis=1)
        weight = np.sqrt(np.clip(letters, 1, 1000))
        apart = (bits - bits.min(axis=1, keepdims=True)) * weight[:, None] * self.sharpness
        score = 1 / np.exp(-np.minimum(apart, 700)).sum(axis=1)
        return best, score, bits.min(axis=1) <= self.usual[best] + self.spread[best] / weight

    def calibrate(self, bits: np.ndarray, letters: np.ndarray, truth: np.ndarray, slack: float) -> None:
        """Set the limits of rejection at ``slack`` times the largest excess
        seen, and the sharpness at which the scores are likeliest."""
        weight = np.sqrt(np.clip(letters, 1, 1000))
        for i in range(len(self.models)):
            own = truth == i
            if own.any():
                self.usual[i] = np.median(bits[own, i])
                self.spread[i] = slack * max(1.0, ((bits[own, i] - self.usual[i]) * weight[own]).max())

        def loss(sharpness):
            z = -(bits - bits.min(axis=1, keepdims=True)) * weight[:, None] * sharpness
            return (np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), truth]).mean()

        if len(truth):
            self.sharpness = min((0.1, 0.2, 0.5, 1.0, 2.0, 5.0), key=loss)


class WordCache:
    """Bits of the words met by this Python worker."""

    def __init__(self, identifier: Identifier):
        self.identifier, self.at = identifier, {}
        self.bits = np.zeros((0, len(identifier.models) + 1), np.float32)

    def text_bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a letter by language, and the number of letters, of each text."""
        split = [(t or "").lower().split() for t in texts]
        new = list({w for words in split for w in words if w not in self.at})
        if len(self.at) + len(new) > MAX_WORDS:
            self.at, self.bits, new = {}, self.bits[:0], list({w for words in split for w in words})
        if new:
            plain = [OTHER.sub("", w) for w in new]
            plain = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in plain]
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new)), strict=True))
            self.bits = np.concatenate([self.bits, self.identifier.word_bits(plain)])
        sums = np.array([self.bits[[self.at[w] for w in words]].sum(axis=0, dtype=float) if words
                         else np.zeros(self.bits.shape[1]) for words in split])
        letters = sums[:, -1]
        return sums[:, :-1] / np.maximum(letters, 1)[:, None], letters


@lru_cache(maxsize=1)
def _cache(name: str) -> list:
    return []


def cached(identifier: Identifier) -> WordCache:
    held = _cache(identifier.name)
    if not held:
        held.append(WordCache(identifier))
    return held[0]


def train(labelled: DataFrame, docs_per_language: int = 500, slack: float = 2.0) -> Identifier:
    """Fit models on ``text`` and ``lang`` of labelled rows. At most about
    ``docs_per_language`` texts of each language are read for the models, and
    half as many others for the calibration; ``doc_id`` only draws them. The
    models of a language with fewer than ``FEW_TEXTS`` learn from all of its
    texts. Without labelled letters, nothing is learned and every text is ``und``."""
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Identifier({}, 2)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 1.5 * docs_per_language / n))])
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("draw")), F.lit(1_000_000)) / 1e6 / share[F.col("lang")]
    drawn = labelled.select("lang", "text", draw.alias("draw")).filter("draw < 1")
    few = [k for k, n in sizes.items() if n < FEW_TEXTS]
    words = (drawn.filter((F.col("draw") < 0.6667) | F.col("lang").isin(few))
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word <> ''")
             .groupBy("lang", "word").count().toPandas())
    models = {k: CharacterModel(g["word"].tolist(), g["count"].to_numpy(float)) for k, g in words.groupby("lang")}
    identifier = Identifier(models, alphabet=len({c for w in words["word"] for c in w}) + 2)
    if not models:
        return identifier
    number = {k: i for i, k in enumerate(identifier.languages)}
    rest = [r for r in measured(drawn.filter("draw >= 0.6667"), identifier, "lang").collect() if r["letters"] and r["lang"] in number]
    if rest:
        identifier.calibrate(np.array([r["bits"] for r in rest]), np.array([r["letters"] for r in rest]),
                             np.array([number[r["lang"]] for r in rest]), slack)
        identifier.name = uuid.uuid4().hex
    return identifier


def measured(docs: DataFrame, identifier: Identifier, *keep: str) -> DataFrame:
    """Bits a letter by language beside the columns to keep."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(identifier)

    def run(batches):
        cache = cached(model.value)
        for batch in slices(batches):
            bits, letters = cache.text_bits(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(bits.tolist(), pa.list_(pa.float64())), pa.array(letters)],
                names=[*keep, "bits", "letters"])

    columns = docs.select(*keep, "text")
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in columns.schema[:-1])
    return columns.mapInArrow(run, f"{types}bits array<double>, letters double")


def identify(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """The input with ``lang_pred``, ``score`` (0 to 1) and ``accepted`` in
    place of columns of these names. A null text or one without a letter is
    ``und``, scores 0 and isn't accepted."""
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "accepted")
    if not identifier.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    model = docs.sparkSession.sparkContext.broadcast(identifier)
    names = docs.columns

    def run(batches):
        cache = cached(model.value)
        for batch in slices(batches):
            best, score, accepted = cache.identifier.decide(*(found := cache.text_bits(batch.column("text").to_pylist())))
            known = found[1] > 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([cache.identifier.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(accepted & known)],
                names=[*names, "lang_pred", "score", "accepted"])

    from pyspark.sql import types as T

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return docs.mapInArrow(run, schema)
