"""SentencePiece encoding and decoding in batches.

Distinct words of equal length advance together, one character at a time. The
hashes of all substrings that end there probe the sorted keys of the pieces.
For a merge-trained model a piece may follow another only if merging would
never have joined characters across their border; exactly one chain of such
pieces reaches each character, so the best piece that may stand there is kept
as its backpointer, and the result is that of the model's own merges. Words are
first cut where no piece holds both neighbours, so that "end." and "end," share
the work on "end"."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkyard.llm.common import slices
from sparkyard.llm.near_dup import BASE, UNBASE, U, mixed, powers
from sparkyard.llm.word_tokens import SplitTexts
from sparkyard.session import ship_package

SPACE = "▁"
MAX_WORDS = 400_000
GROUP_CHARS = 100_000
SEEN_BITS = U(20)
NEVER = np.int64(1) << 40
RUN = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceModel:
    """The pieces of a merge-trained model file with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = len(model)
        names = [model.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        self.surfaces = [b""] * self.size
        for i in plain:
            self.surfaces[i] = names[i].replace(SPACE, " ").encode()
        for b, i in self.byte_ids.items():
            self.surfaces[i] = bytes([b])

        ids = {names[i]: i for i in plain}
        self.longest = max(map(len, ids))
        hashes = np.array([self.hash_of(names[i]) for i in plain], U)
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array(plain)[order]
        # The first bits of all keys rule out most substrings without a search.
        self.seen = np.zeros(1 << int(SEEN_BITS), bool)
        self.seen[self.keys >> (U(64) - SEEN_BITS)] = True

        # When merging makes a piece: characters are there from the start.
        # One number past the pieces stands for a character without a piece.
        self.rank = np.full(self.size + 1, -1, np.int64)
        for i in plain:
            if len(names[i]) > 1:
                self.rank[i] = round(-model.get_score(i))
        joins = {(ids[n[:c]], ids[n[c:]]): i for n, i in ids.items() for c in range(1, len(n)) if n[:c] in ids and n[c:] in ids}
        pairs = np.array([a << 20 | b for a, b in joins], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_rank = pairs[order], self.rank[np.array(list(joins.values()))[order]]
        self.left, self.right = np.arange(self.size + 1), np.arange(self.size + 1)
        for i in sorted(plain, key=lambda i: (self.rank[i], len(names[i]))):  # parts come before what they make
            if len(names[i]) > 1:
                splits = [(ids[names[i][:c]], ids[names[i][c:]]) for c in range(1, len(names[i]))
                          if names[i][:c] in ids and names[i][c:] in ids]
                splits = [s for s in splits if max(self.rank[list(s)]) <= self.rank[i]]
                if len(splits) > 1:
                    a, b = np.array(splits).T
                    fits = np.flatnonzero(self.may_follow(a, b, np.full(len(a), self.rank[i])))
                    splits = [splits[k] for k in fits] or splits
                if splits:
                    self.left[i], self.right[i] = splits[0]
                else:  # merging never makes it
                    self.rank[i] = -1
                    self.keys, self.key_ids = self.keys[self.key_ids != i], self.key_ids[self.key_ids != i]
        inner = {ord(a) << 32 | ord(b) for n in ids for a, b in zip(n, n[1:])}
        self.inner = np.sort(np.array(list(inner), np.int64))
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.asked, self.answers = np.full(1 << 22, -1), np.zeros(1 << 22, bool)

    @staticmethod
    def hash_of(piece: str) -> int:
        codes = np.array(list(map(ord, piece)), U)
        return int((mixed(codes + U(1)) * powers(BASE, len(codes))).sum(dtype=U))

    def may_follow(self, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves piece ``b`` beside ``a``. The pieces at the
        border are taken apart, latest merge first; at no time may an earlier
        merge across the border have been open. Merges from ``most`` on don't count."""
        fine = np.ones(len(a), bool)
        until = np.full(len(a), NEVER) if most is None else most.astype(np.int64)
        live = np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        while len(live):
            key = a << 20 | b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crossed = (self.pairs[at] == key) & (self.pair_rank[at] < until)
            fine[live[crossed]] = False
            made_a, made_b = (np.where(self.left[x] == x, -1, self.rank[x]) for x in (a, b))
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            live, a, b, made_a, made_b = live[go], a[go], b[go], made_a[go], made_b[go]
            first = made_a > made_b
            # Of equal merges the left one comes first.
            until = np.where(first, made_a, made_b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fine

    def known_to_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``may_follow`` with a memory of one pair for each slot."""
        pair = a << 20 | b
        slot = (pair * -0x61C8864680B583EB >> 40) & (len(self.asked) - 1)
        new = np.flatnonzero(self.asked[slot] != pair)
        fine = self.answers[slot]
        if len(new):
            fine[new] = self.may_follow(a[new], b[new])
            self.asked[slot[new]], self.answers[slot[new]] = pair[new], fine[new]
        return fine

    def best_pieces(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length."""
        n, m = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, m).T
        sums = np.zeros((m + 1, n), U)
        np.cumsum(mixed(codes + U(1)) * powers(BASE, m)[:, None], axis=0, dtype=U, out=sums[1:])
        back = powers(UNBASE, m + 1)
        last, length = np.full((m + 1, n), -1), np.zeros((m + 1, n), int)
        for end in range(1, m + 1):
            for size in range(1, min(end, self.longest) + 1):
                start = end - size
                key = (sums[end] - sums[start]) * back[start]
                rows = np.arange(n) if size == 1 else np.flatnonzero(self.seen[key >> (U(64) - SEEN_BITS)])
                if not len(rows):
                    continue
                key = key[rows]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                piece = np.where(found, self.key_ids[at], self.size)
                fits = found if size > 1 else np.ones(n, bool)
                if start:
                    before = last[start, rows]
                    fits = np.flatnonzero(fits & (before >= 0))
                    fits = fits[self.known_to_follow(before[fits], piece[fits])]
                last[end, rows[fits]], length[end, rows[fits]] = piece[fits], size
        # Walk all words back from their ends.
        used, at = np.zeros((m + 1, n), bool), np.full(n, m)
        for end in range(m, 0, -1):
            used[end] = at == end
            at -= np.where(used[end], length[end], 0)
        ids = last.T[used.T]
        data, ends = ids.astype("<i4").tobytes(), [0, *(4 * np.cumsum(used.sum(0))).tolist()]
        out = [data[a:b] for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero((used & (last == self.size)).any(0)).tolist():  # characters without a piece
            out[i] = np.array([x for end in np.flatnonzero(used[:, i]).tolist() for x in (
                [last[end, i]] if last[end, i] < self.size else [self.byte_ids[b] for b in words[i][end - 1].encode()])], "<i4").tobytes()
        return out

    def learn(self, words: list[str]) -> None:
        """Cut words where no piece holds both neighbours, and encode new parts."""
        if len(self.words) + len(words) > MAX_WORDS:
            self.words.clear()
            self.parts.clear()
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        pair = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.inner, pair), len(self.inner) - 1)
        ends = np.cumsum([len(w) for w in words])
        cut = np.r_[self.inner[at] != pair, True]
        cut[ends - 1] = True
        cuts = [0, *(np.flatnonzero(cut) + 1).tolist()]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        by_length: dict[int, list[str]] = {}
        for part in set(parts):
            if part not in self.parts:
                by_length.setdefault(len(part), []).append(part)
        for size, group in by_length.items():
            step = max(1, GROUP_CHARS // size)
            for i in range(0, len(group), step):
                self.parts.update(zip(group[i:i + step], self.best_pieces(group[i:i + step]), strict=True))
        found, start = [self.parts[p] for p in parts], 0
        for word, end in zip(words, np.cumsum(cut)[ends - 1].tolist(), strict=True):
            self.words[word] = found[start] if end - start == 1 else b"".join(found[start:end])
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null is empty."""
        texts = [t or "" for t in texts]
        # Runs of spaces belong to the word that follows.
        odd = {i: RUN.findall(SPACE + t.replace(" ", SPACE)) for i, t in enumerate(texts) if "  " in t or t[:1] == " " or SPACE in t}
        split = SplitTexts(["" if i in odd else t for i, t in enumerate(texts)])
        words = [SPACE + w for w in split.words]
        every = {*words, *(w for ws in odd.values() for w in ws)}
        if new := [w for w in every if w not in self.words]:
            self.learn(new if len(self.words) + len(new) <= MAX_WORDS else list(every))
        out = split.joined([self.words[w] for w in words])
        for i, text in enumerate(texts):
            if i in odd:
                out[i] = b"".join([self.words[w] for w in odd[i]])
            elif not text:
                out[i] = b""
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.surfaces[i] for i in ids])[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The documents with the piece ids of their whole texts instead of the
    texts. A null or empty text has no ids."""
    ship_package(docs.sparkSession)
    rest = docs.drop(ids, text)
    names = rest.columns

    def run(batches):
        for batch in slices(batches, text):
            found = piece_model(model).encode(batch.column(text).to_pylist())
            ends = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.ListArray.from_arrays(ends, values)], names=[*names, ids])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.schema)
    return docs.select(*names, text).mapInArrow(run, f"{types}{ids} array<int>")


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with ``text`` read back from their ids; null ids give null."""
    ship_package(encoded.sparkSession)
    names = encoded.drop(text).columns

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [None if x is None else piece_model(model).decode(x) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*names, text])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.drop(text).schema)
    return encoded.drop(text).mapInArrow(run, f"{types}{text} string")
