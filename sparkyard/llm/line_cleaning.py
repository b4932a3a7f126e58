"""Line-first cleaning of texts.

Each line is judged on its own: by its punctuation, as navigation, and as
boilerplate. Lines that fail are removed, and a text that loses too much of
itself that way is rejected. Counts over the whole text (length, symbols,
repeated lines and phrases) reject texts that no line gives away."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkyard.llm.common import slices
from sparkyard.session import ship_package

SYMBOLS = b"#*$%&|<>"
# What a finished line ends in.
ENDINGS = tuple(c.encode() for c in ".!?:;…)]\"'”’»。！？")
# Words that carry two or more marks in a row, such as "now!!" or "word***".
MARKED = re.compile(rb"[#*$%&!?|<>~=^]{2}[^\x20\x09-\x0D]*")
# Signs that stand alone between the entries of a menu or a path of pages.
SEPARATORS = tuple(c.encode() for c in "|/<>»·•›")
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|released under|privacy policy|cookie policy|uses cookies|accept cookies"
    rb"|terms of (?:use|service)|enable javascript|click here|sign in|log in|subscribe to|newsletter|share this|lorem ipsum")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REASONS = ["punctuation", "navigation", "boilerplate"]


@dataclass(frozen=True)
class LineRules:
    """``short_line``: words up to which a line without an ending counts as a
    fragment. ``marked_share`` and ``separator_share``: the part of a line's
    words that makes it decoration or navigation. ``boilerplate_words``: the
    longest line that one stock phrase condemns. A text is rejected that loses
    over ``lost_share`` of its characters, has fewer than ``least_words`` words,
    or has more than ``repeat_percent`` of them in repeated phrases."""

    short_line: int = 10
    marked_share: float = 0.3
    separator_share: float = 0.2
    boilerplate_words: int = 30
    lost_share: float = 0.3
    least_words: int = 50
    repeat_percent: int = 50


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return len(text) if text.isascii() else int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def some_words(text: bytes, limit: int = 1 << 16) -> Iterator[list[bytes]]:
    """The words of a text, at most ``limit`` at a time."""
    while text:
        words = text.split(None, limit)
        text = words.pop() if len(words) > limit else b""
        yield words


def repeated_words(words: np.ndarray, distinct: int) -> int:
    """How many words lie in a window of three that occurs more than once."""
    if len(words) < 4:
        return 0
    _, pairs = np.unique(words[:-1] * distinct + words[1:], return_inverse=True)
    _, windows, found = np.unique(pairs[:-1] * distinct + words[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(found[windows] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def fault(line: bytes, words: np.ndarray, rules: LineRules) -> int | None:
    """The number of the first rule in ``REASONS`` that a line fails. The
    smallest word numbers are those of the separators."""
    ended = line.rstrip().endswith(ENDINGS)
    if not ended and len(words) <= rules.short_line:
        return 0
    if sum(1 for _ in MARKED.finditer(line)) > rules.marked_share * len(words):
        return 0
    if np.count_nonzero(words < len(SEPARATORS)) > rules.separator_share * len(words):
        return 1
    if len(words) <= rules.boilerplate_words and BOILERPLATE.search(line.lower()):
        return 2
    return None


def cleaned(text: bytes, rules: LineRules) -> tuple:
    """The counts of a text, whether they or its lost lines reject it, the
    characters lost by reason, and the text that is left."""
    numbers = defaultdict(count(len(SEPARATORS)).__next__, {s: i for i, s in enumerate(SEPARATORS)})
    parts, seen, repeats, left, lost = [], set(), 0, [], [0] * len(REASONS)
    for line in text.split(b"\n"):
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(some_words(line))), np.int64)
        reason = None
        if len(words):
            parts.append(words)
            repeats += line in seen
            seen.add(line)
            reason = fault(line, words, rules)
        if reason is None:
            left.append(line)
        else:
            lost[reason] += characters(line)
    n_words, size = sum(map(len, parts)), characters(text)
    spaces = sum(text.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    repeated = repeated_words(np.concatenate(parts), len(numbers)) if parts else 0
    failed = n_words < rules.least_words or 100 * repeated > rules.repeat_percent * n_words
    return (n_words, size - spaces, sum(text.count(c) for c in SYMBOLS), repeats, repeated, failed,
            not failed and sum(lost) <= rules.lost_share * size, *lost, b"\n".join(left))


def clean_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Judge and clean every text. Returns one row per row of ``docs``: the key,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in phrases of three that
    occur more than once), ``base_failed`` (too short or too repetitive),
    ``kept``, the characters lost to each kind of rule, and ``clean_text``. A null
    text counts as empty, and an empty one is rejected. Rows that repeat are
    judged each for itself, null keys stay, other columns are left out."""
    ship_package(docs.sparkSession)
    names = [*COUNTS, "base_failed", "kept", *(f"lost_{r}" for r in REASONS), "clean_text"]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()] * 3 + [pa.binary()]

    def run(batches):
        for batch in slices(batches):
            rows = [cleaned(t or b"", rules) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    counted = ", ".join(f"{n} {'boolean' if t == pa.bool_() else 'string' if t == pa.binary() else 'bigint'}"
                        for n, t in zip(names, types))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {counted}").withColumnRenamed("key", key)
