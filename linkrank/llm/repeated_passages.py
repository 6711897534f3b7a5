"""Removal of every byte that lies in a passage which the corpus holds twice.

A passage is a string of 200 bytes. It is addressed by the smallest hash of its 32-byte strings,
so equal passages share an address wherever they stand, and neighbours mostly share theirs. Only
stretches of text whose address occurs twice are compared, once for each distinct stretch. In
these, a suffix array decides which passages stand twice. It sorts two places of each passage whose
hash came up again, so neither many copies nor many near copies make its input long. An address
with very many distinct stretches, such as that of a common line amid other text, would fill one
task. Its passages are dealt out by their own hashes instead, and address and hash decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from linkrank.llm.spans import BYTE_VALUES, SpanHasher, binary_column, mixed, ranges, text_bytes, text_slices, whole_groups
from linkrank.llm.suffix_order import suffix_array
from linkrank.session import cut_lineage

PASSAGE = 200
GRAM = 32
REACH = PASSAGE - GRAM + 1
FILTER_BITS = 26
PART_BYTES = 1 << 25  # text for each range of addresses, which one task compares at a time
CROWD = 1 << 14  # distinct stretches of one address, beyond which its passages are dealt out
SORTED_BYTES = 1 << 16  # text of one suffix array; one address may need more
U = np.uint64


def stretches(texts: pa.Array) -> tuple[np.ndarray, SpanHasher, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of passages with one address.

    Returns the bytes, their hasher, the row boundaries, and each run's row, address, first byte,
    end, and whether the string that gave the address occurs twice in it.
    """
    data, bounds = text_bytes(texts)
    hasher = SpanHasher(BYTE_VALUES[data])
    empty = np.zeros(0, np.int64)
    if len(data) < PASSAGE:
        return data, hasher, bounds, empty, empty.astype(np.uint64), empty, empty, empty
    at = np.arange(len(data) - GRAM + 1)
    gram = hasher(at, at + GRAM)
    # The minimum of each REACH neighbours, from running minima of blocks in both directions.
    blocks = np.full(-(-len(gram) // REACH) * REACH, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(gram)] = gram
    blocks = blocks.reshape(-1, REACH)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(data) - PASSAGE + 1
    least = np.minimum(backward[:n], forward[REACH - 1:REACH - 1 + n])
    inside = np.zeros(n + 1, np.int8)  # passages that cross the end of a row are none
    count = np.maximum(np.diff(bounds) - PASSAGE + 1, 0)
    some = np.flatnonzero(count)
    np.add.at(inside, bounds[some], 1)
    np.add.at(inside, bounds[some] + count[some], -1)
    valid = np.cumsum(inside[:-1], dtype=np.int8) > 0
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    change[bounds[some]] = True
    start = np.flatnonzero(change)
    end = np.append(start[1:], n) + PASSAGE - 1
    held = valid[start]
    start, end = start[held], end[held]
    # A text can repeat itself inside a run; then the run's first passage to begin with the string
    # and its last to end with it show two places.
    begins, ends = np.flatnonzero(gram[:n] == least), np.flatnonzero(gram[REACH - 1:REACH - 1 + n] == least)
    first = np.append(begins, n)[np.searchsorted(begins, start)]
    last = np.concatenate([[-1], ends])[np.searchsorted(ends, end - PASSAGE, "right")]
    twice = (first <= end - PASSAGE) & (last >= start) & (first != last + REACH - 1)
    # Minima are small; mixed again, addresses spread evenly over ranges and filter bits.
    return data, hasher, bounds, np.searchsorted(bounds, start, "right") - 1, mixed(least[start]), start, end, twice


def _parts(address: np.ndarray, part_bits: int) -> tuple[pa.Array, np.ndarray]:
    """The ranges that hold some of the sorted addresses, and the boundaries between them."""
    part = (address >> U(64 - part_bits)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return pa.array(part[first]), np.append(first, len(part))


def _each_part(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[list[np.ndarray]]:
    """The joined columns of each range of addresses; ``batches`` are sorted by range."""
    for whole in whole_groups(batches, ["part"]):
        cuts = np.flatnonzero(np.diff(whole.column("part").to_numpy())) + 1
        for a, b in pairwise([0, *cuts.tolist(), whole.num_rows]):
            if a < b:
                yield [np.frombuffer(b"".join(whole.column(c).slice(a, b - a).to_pylist()), t) for c, t in types.items()]


def _addresses(batches: Iterator[pa.RecordBatch], part_bits: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        *_, address, _, _, twice = stretches(part.column("text"))
        address = np.sort(np.repeat(address, 1 + twice))
        parts, cuts = _parts(address, part_bits)
        yield pa.RecordBatch.from_arrays([parts, binary_column(address, cuts)], ["part", "addresses"])


def _repeated(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Bits of the addresses that occur twice, as words of 64 bits; without a word, addresses that occur more than ``crowd`` times."""
    for (address,) in _each_part(batches, {"addresses": U}):
        address = np.sort(address)
        many = np.unique(address[crowd:][address[crowd:] == address[:-crowd]])
        if len(many):
            yield pa.RecordBatch.from_arrays([pa.nulls(len(many), pa.int64()), pa.array(many.view(np.int64))], ["word", "bits"])
        bit = np.unique(address[1:][address[1:] == address[:-1]] >> U(64 - FILTER_BITS))
        if len(bit):
            word, first = np.unique(bit >> U(6), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(np.bitwise_or.reduceat(U(1) << (bit & U(63)), first).view(np.int64))], ["word", "bits"])


def _is_repeated(bitmap: np.ndarray, address: np.ndarray) -> np.ndarray:
    bit = address >> U(64 - FILTER_BITS)
    return (bitmap[(bit >> U(6)).astype(np.int64)] >> (bit & U(63))) & U(1) > 0


def _passages(batches: Iterator[pa.RecordBatch], chosen: np.ndarray, every: bool = True) -> Iterator[pa.RecordBatch]:
    """The passages (or only the first) of each slice's distinct stretches with one of the ``chosen`` addresses."""
    for part in text_slices(batches):
        _, hasher, _, _, address, start, end, _ = stretches(part.column("text"))
        held = np.flatnonzero(np.isin(address, chosen))
        name, first, count = np.unique(hasher(start[held], end[held]), return_index=True, return_counts=True)
        held = held[first]
        passages = end[held] - start[held] - PASSAGE + 1 if every else np.ones(len(held), np.int64)
        at = ranges(np.zeros(len(held), np.int64), passages)
        begin = np.repeat(start[held], passages) + at
        columns = [np.repeat(address[held], passages).view(np.int64), hasher(begin, begin + PASSAGE).view(np.int64), np.repeat(name, passages).view(np.int64), at, np.repeat(count, passages)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["address", "passage", "stretch", "at", "n"])


PASSAGES = "address long, passage long, stretch long, at long, n long"


def crowded(text: DataFrame, frequent: np.ndarray, crowd: int) -> np.ndarray:
    """Those of the ``frequent`` addresses that have more than ``crowd`` distinct stretches."""
    if not len(frequent):
        return frequent
    distinct = text.select("text").mapInArrow(partial(_passages, chosen=frequent, every=False), PASSAGES).select("address", "stretch").distinct()
    return distinct.groupBy("address").count().where(F.col("count") > crowd).toArrow().column("address").to_numpy().view(U)


def _compare_dealt(text: DataFrame, chosen: np.ndarray) -> DataFrame:
    """What ``_compare`` returns, for stretches of the ``chosen`` addresses, with no address in one task."""
    passages = text.select("text").mapInArrow(partial(_passages, chosen=chosen), PASSAGES)
    again = passages.groupBy("address", "passage").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    places = passages.join(again, ["address", "passage"], "left_semi").select("stretch", "at").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("stretch").orderBy("at"))
    return places.withColumn("run", run).groupBy("stretch", "run").agg(F.min("at").alias("first"), (F.max("at") + PASSAGE).alias("last")).drop("run")


def _send(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, part_bits: int, dealt: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct stretches of each slice whose address occurs twice and isn't ``dealt`` out, with their numbers."""
    for part in text_slices(batches, limit=1 << 21):
        data, hasher, _, _, address, start, end, _ = stretches(part.column("text"))
        held = np.flatnonzero(_is_repeated(bitmap, address) & ~np.isin(address, dealt))
        name, first, count = np.unique(hasher(start[held], end[held]), return_index=True, return_counts=True)
        held = held[first]
        order = np.argsort(address[held], kind="stable")
        held, name, count = held[order], name[order], count[order]
        size = end[held] - start[held]
        text, ends = data[ranges(start[held], size)], np.concatenate([[0], np.cumsum(size)])
        parts, cuts = _parts(address[held], part_bits)
        columns = [binary_column(x, cuts) for x in (name, address[held], count.astype(np.int32), size.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([parts, *columns, binary_column(text, ends[cuts])], ["part", *STRETCH])


STRETCH = {"names": U, "addresses": U, "counts": np.int32, "sizes": np.int32, "bytes": np.uint8}


def standing_twice(data: np.ndarray, start: np.ndarray, address: np.ndarray) -> np.ndarray:
    """Which of the passages that begin at ``start`` equal another of them, by the order of their suffixes.

    Equal passages must have equal addresses, and those must be sorted. Neighbours in ``data`` share
    their text. Runs of them are parted by a byte that UTF-8 lacks, so no match crosses from one to the next.
    """
    found = np.zeros(len(start), bool)
    if not len(start):
        return found
    run = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (np.diff(address) != 0)]))
    passages = np.diff(np.append(run, len(start)))
    size = passages + PASSAGE  # with the parting byte
    ends = np.cumsum(size)
    complete = np.append(np.flatnonzero(np.diff(address[run])) + 1, len(run))
    a = 0
    while a < len(run):
        enough = np.searchsorted(ends[complete - 1], ends[a] - size[a] + SORTED_BYTES)
        b = int(complete[min(enough, len(complete) - 1)])
        at = ends[a:b] - size[a:b] - (ends[a] - size[a])
        joined = np.full(int(size[a:b].sum()), 0xFF, np.uint8)
        joined[ranges(at, size[a:b] - 1)] = data[ranges(start[run[a:b]], size[a:b] - 1)]
        text = joined.tobytes()
        equal = bytearray(len(text))
        for i, k in pairwise(suffix_array(text)):
            if text[i:i + PASSAGE] == text[k:k + PASSAGE]:
                equal[i] = equal[k] = 1
        found[run[a]:run[a] + passages[a:b].sum()] = np.frombuffer(equal, bool)[ranges(at, passages[a:b])]
        a = b
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of repeated passages in each distinct stretch, as first byte and end."""
    for name, address, count, size, data in _each_part(batches, STRETCH):
        begin = np.cumsum(size, dtype=np.int64) - size
        _, first, same = np.unique(name, return_index=True, return_inverse=True)
        times = np.bincount(same, count).astype(np.int64)
        order = np.argsort(address[first], kind="stable")
        first, times = first[order], times[order]
        begin, size, name, address = begin[first], size[first].astype(np.int64), name[first], address[first]
        passages = size - PASSAGE + 1
        at = np.repeat(np.arange(len(name)), passages)
        start = ranges(begin, passages)
        hashes = np.zeros(len(at), np.uint64)
        ends = np.cumsum(passages)
        k = 0
        while k < len(name):  # a few MB at a time
            to = max(k + 1, int(np.searchsorted(np.cumsum(size[k:]), 1 << 21)) + k)
            hasher = SpanHasher(BYTE_VALUES[data[ranges(begin[k:to], size[k:to])]])
            local = ranges(np.cumsum(size[k:to]) - size[k:to], passages[k:to])
            hashes[ends[k] - passages[k]:ends[to - 1]] = hasher(local, local + PASSAGE)
            k = to
        order = np.argsort(hashes, kind="stable")
        group = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        places = np.diff(np.append(group, len(at)))
        several = group[places > 1]
        pair = np.sort(order[np.concatenate([several, several + 1])])
        again = times[at] > 1  # the whole stretch stands twice
        again[pair] |= standing_twice(data, start[pair], address[at[pair]])
        again[order] = np.repeat(np.logical_or.reduceat(again[order], group), places)
        change = np.ones(len(at), bool)
        change[1:] = (again[1:] != again[:-1]) | (at[1:] != at[:-1])
        run = np.flatnonzero(change)
        stop = np.append(run[1:], len(at))
        run, stop = run[again[run]], stop[again[run]]
        offset = (ends - passages)[at[run]]
        yield pa.RecordBatch.from_arrays([pa.array(name[at[run]].view(np.int64)), pa.array(run - offset), pa.array(stop - offset + PASSAGE - 1)], ["stretch", "first", "last"])


def _locate(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Where each distinct text of a slice holds which stretches."""
    for part in text_slices(batches):
        text = part.column("h").to_numpy()
        _, hasher, bounds, row, address, start, end, _ = stretches(part.column("text"))
        fresh = np.zeros(len(text), bool)
        fresh[np.unique(text, return_index=True)[1]] = True
        held = np.flatnonzero(_is_repeated(bitmap, address) & fresh[row])
        yield pa.RecordBatch.from_arrays([pa.array(text[row[held]]), pa.array(hasher(start[held], end[held]).view(np.int64)), pa.array(start[held] - bounds[row[held]])], ["h", "stretch", "at"])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes of each row's spans, which may overlap."""
    for part in text_slices(batches):
        data, bounds = text_bytes(part.column("text"))
        spans = part.column("spans")
        edges, count = spans.flatten(), np.diff(np.append(0, np.cumsum(spans.value_lengths().fill_null(0).to_numpy())))
        base = np.repeat(bounds[:-1], count)
        depth = np.zeros(len(data) + 1, np.int32)
        np.add.at(depth, base + edges.field("first").to_numpy(), 1)
        np.add.at(depth, base + edges.field("last").to_numpy(), -1)
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = bounds[:-1][np.diff(bounds) > 0]
        begins[inner] = gone[inner]
        removed, runs = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, begins))
        keep = [c for c in part.schema.names if c not in ("h", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in keep), binary_column(data[~gone], bounds - removed), pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(np.diff(runs))],
            [*keep, "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Add to every row of ``docs`` what is left of its ``text`` without repeated passages.

    New columns (older ones of these names are replaced): ``kept`` (binary, the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). All copies of a passage go,
    the first one too, and a repeated row counts as a copy. A null text is empty. Texts of under
    200 bytes stay as they are. A cut can split a character of several bytes. One task compares at
    most ``crowd`` distinct stretches of one address.
    """
    rows = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "h", "spans").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    text = rows.select(F.xxhash64("text").alias("h"), "text").where(F.octet_length("text") >= PASSAGE)
    size = text.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    part_bits = max(8, (size // PART_BYTES).bit_length())
    addresses = text.select("text").mapInArrow(partial(_addresses, part_bits=part_bits), "part int, addresses binary")
    repeated = cut_lineage(addresses.repartition("part").sortWithinPartitions("part").mapInArrow(partial(_repeated, crowd=crowd), "word long, bits long"))
    dealt = crowded(text, repeated.where("word IS NULL").select("bits").toArrow().column("bits").to_numpy().view(U), crowd)
    table = repeated.where("word IS NOT NULL").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most 2**20 rows
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    sent = text.select("text").mapInArrow(partial(_send, bitmap=bitmap, part_bits=part_bits, dealt=dealt), "part int, names binary, addresses binary, counts binary, sizes binary, bytes binary")
    found = cut_lineage(sent.repartition("part").sortWithinPartitions("part").mapInArrow(_compare, "stretch long, first long, last long"))
    if len(dealt):
        found = found.unionByName(_compare_dealt(text, dealt))
    places = text.mapInArrow(partial(_locate, bitmap=bitmap), "h long, stretch long, at long").distinct()
    spans = places.join(found, "stretch").select("h", F.struct((F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last")).alias("span"))
    # A list has no more spans than its text has stretches.
    per_text = spans.groupBy("h").agg(F.collect_list("span").alias("spans"))
    joined = rows.withColumn("h", F.xxhash64("text")).join(per_text, "h", "left")
    added = [StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    return joined.select(*rows.columns, "spans").mapInArrow(_strip, StructType([*rows.schema, *added]))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies in repeated passages, with a digest of what is left."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
