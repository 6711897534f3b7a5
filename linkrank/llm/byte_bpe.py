"""Byte-level BPE encoding and decoding by a file of ranked byte strings."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.spans import HashIndex, binary_column, mixed, ranges, text_slices
from linkrank.llm.wordpieces import WordCoder, tokenizer_file

NONE = np.iinfo(np.int32).max
WIDTHS = (2, 3, 4, 5, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)


class RankedMerges:
    """Encodes many words at once in padded matrices, one bucket of word lengths at a time.

    In each round, every row of a matrix merges its leftmost pair of minimum rank. Rows without
    a known pair leave the matrix. A longer word than the widest matrix is merged alone, all
    places of its minimum pair in one round.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[t[:k]], self.ranks[t[k:]], r) for t, r in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        left, right, rank = np.array(pairs, np.int64).T
        self.index = HashIndex()
        self.index.add(self._key(left, right))
        self.rank = np.append(rank, NONE).astype(np.int32)  # the last is for pairs that aren't known
        by_rank = sorted(self.ranks, key=self.ranks.get)
        length = np.array([len(t) for t in by_rank], np.int64)
        self.bytes, self.length, self.start = np.frombuffer(b"".join(by_rank), np.uint8), length, np.cumsum(length) - length

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mixed((left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) + np.uint64(1)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; padding is -1 and has none."""
        rank = np.full(left.shape, NONE, np.int32)
        real = (left >= 0) & (right >= 0)
        rank[real] = self.rank[self.index.find(self._key(left[real], right[real]))]
        return rank

    def _merge_rows(self, ids: np.ndarray) -> None:
        """Merge all rows of a padded matrix in place."""
        row, work = np.arange(len(ids)), ids.copy()
        rank = self._rank(work[:, :-1], work[:, 1:])
        while len(row):
            at = rank.argmin(1)
            best = rank[np.arange(len(row)), at]
            if (done := best == NONE).any():
                ids[row[done]] = -1
                ids[row[done], :work.shape[1]] = work[done]
                row, work, rank, at, best = row[~done], work[~done], rank[~done], at[~done], best[~done]
                if not len(row):
                    break
            line, width = np.arange(len(row)), work.shape[1]
            shift = np.arange(width - 1) > at[:, None]
            merged = np.where(shift, work[:, 1:], work[:, :-1])
            merged[line, at] = best  # a token's id is its rank
            ranks = np.where(shift[:, :-1], rank[:, 1:], rank[:, :-1])
            work = np.concatenate([merged, np.full((len(row), 1), -1, np.int32)], 1)
            rank = np.concatenate([ranks, np.full((len(row), 1), NONE, np.int32)], 1)
            rank[line, np.minimum(at, width - 2)] = self._rank(work[line, at], work[line, np.minimum(at + 1, width - 1)])
            inner = at > 0
            rank[line[inner], at[inner] - 1] = self._rank(work[line[inner], at[inner] - 1], work[line[inner], at[inner]])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        while len(ids) > 1:
            rank = self._rank(ids[:-1], ids[1:])
            if (best := rank.min()) == NONE:
                break
            at = np.flatnonzero(rank == best)
            first = np.concatenate([[True], np.diff(at) > 1])  # of overlapping places, take every other one
            at = at[(at - at[first][np.cumsum(first) - 1]) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and each word's number of ids."""
        raw = [w.encode() for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data, begin = self.single[np.frombuffer(b"".join(raw), np.uint8)], np.cumsum(size) - size
        whole = np.fromiter((self.ranks.get(w, -1) for w in raw), np.int64, len(raw))
        out = data.copy()  # each word's ids, at its bytes' place
        length = np.where(whole >= 0, 1, size)
        out[begin[whole >= 0]] = whole[whole >= 0]
        narrow = 0
        for width in WIDTHS:
            at = np.flatnonzero((size > narrow) & (size <= width) & (whole < 0))
            narrow = width
            if not len(at):
                continue
            ids = np.full((len(at), width), -1, np.int32)
            places = ranges(np.zeros(len(at), np.int64), size[at])
            line = np.repeat(np.arange(len(at)), size[at])
            ids[line, places] = data[ranges(begin[at], size[at])]
            self._merge_rows(ids)
            length[at] = (ids >= 0).sum(1)
            out[ranges(begin[at], length[at])] = ids[ids >= 0]
        for k in np.flatnonzero((size > narrow) & (whole < 0)):
            ids = self._merge_long(data[begin[k]:begin[k] + size[k]].copy())
            length[k] = len(ids)
            out[begin[k]:begin[k] + len(ids)] = ids
        return out[ranges(begin, length)].astype(np.uint32), length

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of rows of ids that lie end to end, and the rows' boundaries in them."""
        length = self.length[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        return self.bytes[ranges(self.start[ids], length)], total[bounds]


_kept: dict[str, tuple[RankedMerges, WordCoder]] = {}


def encode_texts(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the bytes that they decode to.

    Returns one row per row of ``docs``: the id column (as long), ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded``, both binary. A null or empty text has no ids. Repeated rows
    give repeated rows, a null id stays null, and other columns of ``docs`` are left out. A task
    holds one slice of at most 1 MB of text, or one longer row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_file not in _kept:
            merges = RankedMerges(ranks_file)
            _kept[ranks_file] = merges, WordCoder(merges.encode)
        merges, coder = _kept[ranks_file]
        for part in text_slices(batches):
            ids, bounds = coder(part.column("text"))
            decoded = binary_column(*merges.decode(ids, bounds))
            yield pa.RecordBatch.from_arrays([part.column("id"), binary_column(ids, bounds), decoded], ["id", "ids", "decoded"])

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary, decoded binary").withColumnRenamed("id", id_column)


def document_round_trips(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes that they decode to."""
    coded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(tokenizer_folder, "byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
