"""Vectorised work on Arrow text columns inside Spark tasks: slices, spans and span hashes.

A column's texts lie end to end in one array (of bytes or code points). A span is a pair of
positions in it. Any span's 64-bit hash costs two lookups in a prefix sum, so words, shingles
and windows of all rows of a slice are hashed at once, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# A random value for each byte; a fixed seed keeps hashes equal on all executors.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """Hashes of any spans of one array of non-zero 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, nulls as empty, and the n + 1 row boundaries."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


# The bytes that separate words: space, and tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


# A to Z as lower-case letters, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def word_spans(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the n + 1 boundaries of the rows in the list of words."""
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, bounds)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start[i] .. start[i] + length[i] - 1 of all i, end to end."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are data[bounds[i]:bounds[i + 1]]; bounds count items of ``data``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def span_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """A string column of the given spans of UTF-8 bytes."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[ranges(start, end - start)]))


class HashIndex:
    """Numbers distinct 64-bit hashes 0, 1, 2, ... in an open-addressed table."""

    def __init__(self, bits: int = 16):
        self.keys = np.zeros(0, np.uint64)
        self._resize(bits)

    def _resize(self, bits: int) -> None:
        self.bits = bits
        self.slots = np.full(1 << bits, -1, np.int32)
        self._place(self.keys, np.arange(len(self.keys), dtype=np.int32))

    def _slot(self, h: np.ndarray) -> np.ndarray:
        return (h >> np.uint64(64 - self.bits)).astype(np.int64)

    def _place(self, h: np.ndarray, number: np.ndarray) -> None:
        slot, mask = self._slot(h), (1 << self.bits) - 1
        while len(number):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = number[free]
            left = self.slots[slot] != number  # taken before, or by another of these
            number, slot = number[left], (slot[left] + 1) & mask

    def add(self, h: np.ndarray) -> None:
        """Number new, distinct hashes in order."""
        first = len(self.keys)
        self.keys = np.concatenate([self.keys, h])
        bits = self.bits
        while len(self.keys) * 2 > 1 << bits:
            bits += 1
        if bits > self.bits:
            self._resize(bits)
        else:
            self._place(h, np.arange(first, len(self.keys), dtype=np.int32))

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 where it has none."""
        slot, mask = self._slot(h), (1 << self.bits) - 1
        found = self.slots[slot]
        if not len(self.keys):
            return found
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != h))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & mask
            found[wrong] = self.slots[slot[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.keys[found[wrong]] != h[wrong])]
        return found


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``keys`` so that no group of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= column[1:] != column[:-1]
            change[0] |= bool(held) and held[-1].column(key)[-1].as_py() != column[0]
        starts = np.flatnonzero(change)
        if len(starts):
            held.append(batch.slice(0, int(starts[-1])))
            yield pa.concat_batches(held)
            held = [batch.slice(int(starts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def single_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``key`` into one batch for each of its values."""
    for batch in whole_groups(batches, [key]):
        column = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), len(column)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
