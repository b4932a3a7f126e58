"""Fast exact encoding with a word-splitting tokenizer file.

Tokenizers that split text into words before merging give a word the same ids
wherever it stands. Texts are therefore cut where no token can continue, and a
text's ids are its pieces' ids in order. Cutting and joining is done for all
texts at once, each distinct piece is encoded once, and a Python worker
remembers the pieces it has met lately. Pieces of letters alone go straight to
the file's merge model, as normalising and splitting them again takes longer
than merging."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PIECES = 400_000
ID = np.dtype("<u4")
# Python counts these as white space, tokenizer patterns do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Latin, Greek and Cyrillic letters stand for themselves: none joins its neighbour.
LETTERS = [c for c in map(chr, [*range(0x300), *range(0x370, 0x530)]) if c.isalpha()]
BLANK, WORD, SIGN, MARK, WIDE_BLANK = range(5)


def kind_of(c: str) -> int:
    """Combining marks are among MARK, as they may join the letter before, and so
    is a dotted capital I: it turns into a letter and such a mark in lower case."""
    if c.isspace():
        return BLANK if c.isascii() else WIDE_BLANK
    return WORD if c.isalnum() and c != "\u0130" else SIGN if c.isascii() else MARK


# By code point; those past the end count as the last.
KINDS = np.array([*(kind_of(chr(i)) for i in range(0x10000)), MARK], np.uint8)


def cut_words(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The pieces of some words, the number of the first piece of each word (and
    of all pieces), and which words end in white space. Every piece ends where no
    token can continue: before white space, or after a letter or digit that
    another sign follows, unless a mark stands nearby."""
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int32, len(words) + 1)
    data = np.frombuffer(data or b"", np.uint8, starts[-1])
    kinds = KINDS[np.minimum(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), len(KINDS) - 1)]
    place = np.flatnonzero((data & 0xC0) != 0x80)  # of each character
    first = np.zeros(len(data) + 1, bool)
    first[starts[:-1]] = True
    before = np.r_[np.uint8(BLANK), kinds[:-1]][:len(kinds)]
    cut = first[place] | (kinds == BLANK) & (before != BLANK) & (before != WIDE_BLANK)
    inner = (kinds == SIGN) & (before == WORD)
    marks = np.flatnonzero(kinds >= MARK)
    if len(marks):
        part = np.cumsum(cut)
        marked = np.zeros(len(kinds) + 1, bool)
        marked[part[marks]] = True
        inner &= ~marked[part]
    ends = np.r_[place[cut | inner], len(data)].astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))
    last = np.zeros(len(data) + 1, bool)
    last[np.r_[place[1:], len(data)][:len(kinds)]] = (kinds == BLANK) | (kinds == WIDE_BLANK)
    return pieces, np.searchsorted(ends[:-1], starts), last[starts[1:]] & (starts[1:] > starts[:-1])


class SplitTexts:
    """Texts split at every space, with each distinct word named once."""

    def __init__(self, texts: list[str]):
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = words.values.dictionary_encode()
        self.starts, self.places, self.distinct = words.offsets.to_numpy(), coded.indices, coded.dictionary

    @property
    def words(self) -> list[str]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def joined(self, ids: pa.Array | list[bytes], skip: int = 0) -> list[bytes | None]:
        """The ids of each text from those of the distinct words, without its
        first ``skip`` words; None if one of the others has none."""
        found = pa.array(ids, pa.large_binary()).take(self.places)
        ends = np.frombuffer(found.buffers()[1], np.int64)
        data = memoryview(found.buffers()[2] or b"")
        first, last = self.starts[:-1] + skip, self.starts[1:]
        out = [bytes(data[a:b]) for a, b in zip(ends[first].tolist(), ends[last].tolist(), strict=True)]
        if found.null_count:
            missing = np.cumsum(np.r_[0, found.is_null().to_numpy(zero_copy_only=False)])
            for i in np.flatnonzero(missing[last] > missing[first]).tolist():
                out[i] = None
        return out


class WordTokens:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.keeps_space = self._whole(" a") != self._whole("a")
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.symbols = {ord(c): s for c in LETTERS if (s := self._symbols(c))}
        letters = "".join(map(chr, self.symbols))
        if self._symbols(letters) != letters.translate(self.symbols):  # runs of letters are split
            letters = ""
        space = self._symbols(" " + letters) or ""
        if letters and space.endswith(letters.translate(self.symbols)):
            self.symbols[ord(" ")] = space[:-len(letters.translate(self.symbols))]
        self.plain = re.compile(f" ?[{letters}]+" if letters else r"(?!)")

    def _symbols(self, text: str) -> str | None:
        """What the merge model gets for a text; None if that is several words."""
        rules = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = rules[0].normalize_str(text) if rules[0] else text
        words = rules[1].pre_tokenize_str(text) if rules[1] else [(text, None)]
        return words[0][0] if len(words) == 1 else None

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _learn_pieces(self, pieces: list[str]) -> None:
        plain, others = [], []
        for piece in pieces:
            (plain if self.plain.fullmatch(piece) else others).append(piece)
        ids, ends, merge = [], [0], self.model.tokenize
        for symbols in "\n".join(plain).translate(self.symbols).split("\n") if plain else ():
            ids += [t.id for t in merge(symbols)]
            ends.append(4 * len(ids))
        data = np.array(ids, ID).tobytes()
        self.pieces.update(zip(plain, [data[a:b] for a, b in zip(ends, ends[1:])], strict=True))
        self._learn_others(others)

    def _learn_others(self, pieces: list[str]) -> None:
        """Encode pieces together, kept apart by a special token."""
        if not self.special:
            self.pieces.update((p, self._whole(p)) for p in pieces)
            return
        mark, mark_id = next(iter(self.special.items()))
        for i in range(0, len(pieces), 2000):
            part = pieces[i:i + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [mark.join(part)], add_special_tokens=False)[0].ids, ID)
            ends = np.append(np.flatnonzero(ids == mark_id), len(ids)).tolist()
            data, start = ids.tobytes(), 0
            for piece, end in zip(part, ends, strict=True):
                self.pieces[piece] = data[4 * start:4 * end]
                start = end + 1

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces. When many are known, those that have not
        come up since the last such moment are forgotten."""
        if len(self.pieces) + len(pieces) > MAX_PIECES:
            self.older, self.pieces = self.pieces, {}
        new = [p for p in pieces if p not in self.pieces]
        self.pieces.update((p, self.older[p]) for p in new if p in self.older)
        self._learn_pieces([p for p in new if p not in self.older])
        return [self.pieces[p] for p in pieces]

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each word; null where white space at its end may join with
        what follows."""
        pieces, first, open_end = cut_words(words)
        if not self.keeps_space:
            pieces = pc.ascii_ltrim_whitespace(pieces)
        coded = pieces.dictionary_encode()
        ids = pa.array(self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)[first]
        known = pa.py_buffer(np.packbits(~open_end, bitorder="little")) if self.keeps_space else None
        return pa.Array.from_buffers(pa.large_binary(), len(words), [known, pa.py_buffer(ends), data or pa.py_buffer(b"")])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The tokenizer's own ids of each text, without added special tokens.
        A null text is empty."""
        texts = [t or "" for t in texts]
        whole = {i for i, t in enumerate(texts) if any(c in t for c in SEPARATORS) or any(s in t for s in self.special)}
        rest = ["" if i in whole else t for i, t in enumerate(texts)]
        split = SplitTexts(rest)
        # A text's first word has no space before it.
        heads = [t.partition(" ")[0] if self.keeps_space else "" for t in rest]
        ids = self._words(pa.concat_arrays([pc.binary_join_element_wise("", split.distinct, " "), pa.array(heads, pa.string())]))
        out = split.joined(ids[:len(split.distinct)], int(self.keeps_space))
        # A text, or one of its words, may have to be encoded as it stands.
        return [self._whole(text) if i in whole or head is None or tail is None else head + tail
                for i, (text, head, tail) in enumerate(zip(texts, ids[len(split.distinct):].to_pylist(), out, strict=True))]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One encoder per file and Python worker."""
    return WordTokens(path)
