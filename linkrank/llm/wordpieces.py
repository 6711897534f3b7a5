"""Byte-level BPE token ids of whole text columns, encoding each distinct word once per task.

A byte-level BPE tokenizer first cuts a text into short matches (a word with the space before
it, digits, punctuation, white space) and encodes each of them alone. The cut is made here for
all rows of a slice at once. Equal matches share one 64-bit hash, so an encoder only sees
matches that the worker hasn't met.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from linkrank.llm.spans import HashIndex, SpanHasher, ranges

SPACE, LETTER, NUMBER, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_classes: list[np.ndarray] = []


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    if not _classes:
        every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
        table = np.full(0x110000, OTHER, np.uint8)
        for kind, pattern in ((SPACE, r"[\p{White_Space}]+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for m in regex.finditer(pattern, every):
                table[m.start():m.end()] = kind
        _classes.append(table)
    return _classes[0]


def cut(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where a match starts, in order, for rows of code points that lie end to end.

    The matches are those of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = character_classes()[points]
    fresh = np.ones(n, bool)
    np.not_equal(kind[1:], kind[:-1], out=fresh[1:])
    row_start = np.zeros(n + 1, bool)
    row_start[bounds] = True
    fresh |= row_start[:n]
    run = np.flatnonzero(fresh)
    end = np.append(run[1:], n)
    space = kind[run] == SPACE
    # White space before a word: its last character stands apart, and joins the word if it is a blank.
    before_word = space & ~row_start[end]
    starts = fresh
    last = end[before_word] - 1
    starts[last] = True
    starts[last[points[last] == 0x20] + 1] = False
    # A lone apostrophe at the start of a match takes a following contraction with it.
    quote = run[(points[run] == 0x27) & (end - run == 1) & ~row_start[end]]
    quote = quote[starts[quote] & (kind[np.minimum(quote + 1, n - 1)] == LETTER)]
    for letters in CONTRACTIONS if len(quote) else ():
        here = quote[quote + len(letters) < n]
        for k, c in enumerate(letters, 1):
            here = here[(points[here + k] == ord(c)) & ~row_start[here + k]]
        starts[here + 1] = False
        after = here + len(letters) + 1
        after = after[after < n]
        starts[after] |= kind[after] == LETTER
    return np.flatnonzero(starts)


class WordCoder:
    """Token ids of text columns by an encoder of single matches; keeps up to ``room`` encoded matches."""

    def __init__(self, encode: Encoder, room: int = 1 << 21):
        self.encode, self.room = encode, room
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex()
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        ids, length = self.encode(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.start = np.concatenate([self.start, self.used + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.used += len(ids)
        self.index.add(hashes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows end to end, and the n + 1 row boundaries. Null texts are empty."""
        texts = pc.fill_null(texts, "")
        joined = "".join(texts.to_pylist())
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
        start = cut(points, bounds)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        end = np.append(start[1:], len(points))
        values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        values ^= values >> np.uint64(29)
        hashes = SpanHasher(values)(start, end)
        if len(self.index.keys) > self.room:
            self._forget()
        word = self.index.find(hashes)
        new = np.flatnonzero(word < 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            at = new[at]
            self._learn([joined[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], distinct)
            word[new] = self.index.find(hashes[new])
        length = self.length[word]
        total = np.concatenate([[0], np.cumsum(length)])
        return self.ids[ranges(self.start[word], length)], total[np.searchsorted(start, bounds)]


def library_encoder(path: str) -> Encoder:
    """Encode matches with the ``tokenizers`` library and the byte-level BPE model of a JSON file.

    Strings of special tokens are ordinary text.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_file(path).model
    to_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # ASCII without controls maps to itself but for the blank, which the model writes as U+0120.
        plain = (w.replace(" ", "Ġ") if w.isascii() and w.isprintable() else to_symbols(w)[0][0] for w in words)
        ids = [[t.id for t in model.tokenize(w)] for w in plain]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(length.sum())), length

    return encode


_coders: dict[str, WordCoder] = {}


def library_coder(path: str) -> WordCoder:
    """The coder of a tokenizer file; a Python worker keeps it for its next tasks."""
    if path not in _coders:
        _coders[path] = WordCoder(library_encoder(path))
    return _coders[path]
