"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.llm.spans import binary_column, ranges, text_slices
from linkrank.llm.wordpieces import library_coder, tokenizer_file

CAPACITY = 1024
END_ID = 2
OPEN_BINS = 1 << 16


class BestFit:
    """Online best fit with a fixed number of open bins.

    Open bins are kept by free space. A bitset marks the free spaces that some open bin has, so
    the tightest bin for a piece is the lowest set bit at or above its length. When a new bin is
    needed and all are open, the fullest closes first, as the least space is lost with it.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.room, self.next = capacity, open_bins, 0
        self.free_spaces = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.free_spaces ^= 1 << space
        self.room += 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset of a piece of 1 to ``capacity`` tokens."""
        fits = self.free_spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            if not self.room:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            space, number = self.capacity, self.next
            self.next += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.free_spaces |= 1 << left
            self.room -= 1
        return number, self.capacity - space


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document, closed by ``end_id``; longer ones than ``capacity`` are cut.

    Returns one row per piece: the id column (as long), ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    All pieces of a document but its first are full. A null or empty text is one piece that holds
    the end id alone. Repeated rows give repeated pieces; other columns are left out.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = library_coder(tokenizer)
        for part in text_slices(batches):
            ids, bounds = coder(part.column("text"))
            size = np.diff(bounds) + 1
            closed = np.full(int(size.sum()), end_id, np.uint32)
            closed[ranges(np.cumsum(size) - size, size - 1)] = ids
            count = -(-size // capacity)
            piece = ranges(np.zeros(len(size), np.int64), count)
            first = np.repeat(size - (count - 1) * capacity, count)
            start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first)
            document = part.column("id").take(pa.array(np.repeat(np.arange(len(size)), count)))
            yield pa.RecordBatch.from_arrays(
                [document, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary_column(closed, np.concatenate([[0], np.cumsum(length)]))],
                ["id", "piece", "start", "length", "ids"])

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(pieces, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """Place pieces of up to ``capacity`` tokens in as few sequences as best fit finds.

    ``pieces`` has a column ``length`` (1 to ``capacity``) and any others, which stay. Adds
    ``sequence_id`` (unique, with gaps) and ``offset``, the piece's place in its sequence; a
    sequence has no gap between its pieces. Pieces are dealt out evenly, whatever their document,
    and each task packs its own, longest first, so a task's last open bins are all that is lost.
    An existing ``sequence_id`` or ``offset`` is replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    columns = [c for c in kept.columns if kept.schema[c].dataType.simpleString() in ("bigint", "int")]
    schema = StructType([*kept.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    dealt = kept.repartition(F.xxhash64(*columns))
    return dealt.sortWithinPartitions(F.desc("length"), *columns).mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    pieces = tokenized_pieces(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(tokenizer_folder, "byte_bpe_50k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
