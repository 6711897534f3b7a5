"""A compact table of token ids: patched frame-of-reference blocks in Parquet files.

Each row of the table is a chunk: whole documents in ascending order of their ids. Its columns
are ``shard`` (the writing task; shards ascend with the document ids), ``chunk`` (place in the
shard), ``n_ids``, ``documents`` and ``lengths`` (ids of the documents and their numbers of
tokens) and ``payload``. All numbers of a payload are little-endian:

    uint32              number of token ids
    uint32 x (B + 1)    where each of the B blocks starts in the payload, and where the last ends
    per block of 256 token ids (the last is filled up with its minimum):
        uint32          minimum
        uint8           bits per value
        uint8           unused
        uint16          number of exceptions, E
        bytes           256 values less the minimum, cut to that many bits, lowest bit first
        uint8 x E       positions of the values that need more bits
        uint32 x E      those values less the minimum
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.spans import binary_column, ranges, text_slices
from linkrank.llm.wordpieces import library_coder, tokenizer_file
from linkrank.session import job_folder

BLOCK = 256
HEAD = 8
CHUNK_IDS = 1 << 18
CHUNKS = "shard int, chunk int, start long, n_ids long, documents array<bigint>, lengths array<bigint>, payload binary"


def compress(ids: np.ndarray, share: float = 0.98) -> bytes:
    """Payload of token ids. A block's width holds at least ``share`` of its values."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    values[:len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    least = values.min(1, initial=np.iinfo(np.uint32).max)
    if len(ids) % BLOCK:
        least[-1] = ids[-(len(ids) % BLOCK):].min()
        values[-1, len(ids) % BLOCK:] = least[-1]
    values = values - least[:, None]
    held = np.sort(values, 1)[:, int(np.ceil(share * BLOCK)) - 1]
    width = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.int64)
    over = values.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    count = over.sum(1)
    size = HEAD + width * (BLOCK // 8) + 5 * count
    index = 4 * (blocks + 2)
    starts = index + np.concatenate([[0], np.cumsum(size)])
    out = np.zeros(int(starts[-1]), np.uint8)
    out[:index] = np.concatenate([[len(ids)], starts]).astype("<u4").view(np.uint8)
    head = np.zeros((blocks, HEAD), np.uint8)
    head[:, :4] = least.astype("<u4").view(np.uint8).reshape(blocks, 4)
    head[:, 4] = width
    head[:, 6:] = count.astype("<u2").view(np.uint8).reshape(blocks, 2)
    out[starts[:-1, None] + np.arange(HEAD)] = head
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        bits = np.unpackbits(values[at].astype("<u4").view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, count=w, bitorder="little")
        out[starts[at, None] + HEAD + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
    block, position = np.nonzero(over)
    exceptions = starts[:-1] + HEAD + width * (BLOCK // 8)
    out[ranges(exceptions, count)] = position
    out[ranges(exceptions + count, 4 * count)] = values[block, position].astype("<u4").view(np.uint8)
    return out.tobytes()


def decompress(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Token ids of the blocks ``first`` to ``last`` (exclusive; all by default)."""
    data = np.frombuffer(payload, np.uint8)
    n = int(data[:4].view("<u4")[0])
    blocks = -(-n // BLOCK)
    last = blocks if last is None else min(last, blocks)
    starts = data[4:4 * (blocks + 2)].view("<u4").astype(np.int64)[first:last]
    head = data[starts[:, None] + np.arange(HEAD)]
    least, width = np.ascontiguousarray(head[:, :4]).view("<u4")[:, 0], head[:, 4].astype(np.int64)
    count = np.ascontiguousarray(head[:, 6:]).view("<u2")[:, 0].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        packed = data[starts[at, None] + HEAD + np.arange(w * BLOCK // 8)]
        bits = np.zeros((len(at), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(at), BLOCK, w)
        values[at] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    exceptions = starts + HEAD + width * (BLOCK // 8)
    values[np.repeat(np.arange(len(starts)), count), data[ranges(exceptions, count)]] = data[ranges(exceptions + count, 4 * count)].view("<u4")
    return (values + least[:, None]).ravel()[:min(n - first * BLOCK, BLOCK * len(starts))]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of all documents to a new folder, each document closed by ``end_id``.

    A null or empty text is the end id alone. Rows without an id come first; rows that share one
    are ordered by their text's hash. Documents are dealt out by ranges of their ids, and a task
    holds one chunk of about 260,000 ids, or one longer document.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, number = library_coder(tokenizer), TaskContext.get().partitionId(), 0
        start = 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate([x[2] for x in held])
            row = {"shard": shard, "chunk": number, "start": start, "n_ids": len(ids), "documents": [d for x in held for d in x[0]],
                   "lengths": np.concatenate([x[1] for x in held]), "payload": compress(ids)}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for part in text_slices(batches, limit=1 << 19):
            ids, bounds = coder(part.column("text"))
            size = np.diff(bounds) + 1
            closed = np.full(int(size.sum()), end_id, np.uint32)
            closed[ranges(np.cumsum(size) - size, size - 1)] = ids
            held.append((part.column("id").to_pylist(), size, closed))
            if sum(len(x[2]) for x in held) >= CHUNK_IDS:
                yield close()
                start += sum(len(x[2]) for x in held)
                held.clear()
                number += 1
        if held:
            yield close()

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))
    order = [F.asc_nulls_first("id"), F.xxhash64("text")]
    table = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(chunks, CHUNKS)
    table.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (token ids of all documents
    before it) and ``ids`` (little-endian unsigned 32-bit integers). An empty folder gives no rows."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, ids, lengths, payload in zip(*(batch.column(c) for c in ("before", "documents", "lengths", "payload"))):
                size = lengths.values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(size)])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(bounds[:-1] + before.as_py()), binary_column(decompress(payload.as_py()), bounds)], ["doc_id", "start", "ids"])

    table = spark.read.schema(CHUNKS).parquet(path)
    # One row for each written file, whatever the number of documents: small enough to broadcast.
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before_shard = shards.select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_shard"))
    placed = table.join(F.broadcast(before_shard), "shard").withColumn("before", F.col("before_shard") + F.col("start"))
    return placed.select("before", "documents", "lengths", "payload").mapInArrow(documents, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and describe each document as read back."""
    path = job_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer_file(tokenizer_folder, "byte_bpe_50k.json"))
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
