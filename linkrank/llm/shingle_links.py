"""An exact similarity join of documents on their five-word shingles.

Two sets of l and s shingles with a Jaccard similarity of 3/4 or more differ in at most
(l + s) / 7 shingles. Shingles are therefore hashed into segments, whose number depends on the
size band of l + s. Of more than that many segments, two such sets must agree on one. A set is
listed under its cheapest segment subsets only, those without frequent shingles first: one more
than the differences allowed. Sets that fill too few segments are also listed under their subsets
less one shingle, where a miss means two differences. Sets that share a list are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components, local_roots
from linkrank.llm.spans import BASE, BYTE_VALUES, SpanHasher, binary_column, mixed, ranges, text_bytes, text_slices, whole_groups, word_spans
from linkrank.session import cut_lineage

WORDS = 5
SHORT_LIST = 32
BLOCK = 1024
COST_BITS = 20
SKETCH = 256
FILTER_BITS = 24

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32
U = np.uint64


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, in order, and the n + 1 row boundaries.

    A text of one to four words is one shingle; one without words has none.
    """
    data, bounds = text_bytes(texts)
    data = _lower[data]
    start, end, rows = word_spans(data, bounds)
    count = np.diff(rows)
    shingles = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), shingles)
    first = ranges(rows[:-1], shingles)
    word = np.append(SpanHasher(BYTE_VALUES[data])(start, end), np.zeros(WORDS, np.uint64))
    value = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        value = mixed(value * U(BASE) + np.where(k < count[row], word[first + k], U(0)))
    order = np.lexsort((value, row))
    value = value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[fresh], np.concatenate([[0], np.cumsum(np.bincount(row[fresh], minlength=len(count)))])


def packed(value: np.ndarray) -> np.ndarray:
    """The upper 40 bits of each hash, in 5 bytes: enough to tell the shingles of two sets apart."""
    return value.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].ravel()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.ravel().view("<u8")


def sums(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])[bounds])


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's set: its address, its size and a histogram of its shingles, modulo 256.

    The distance of two histograms is never more than the number of differing shingles.
    """
    for part in text_slices(batches):
        value, bounds = shingle_sets(part.column("text"))
        row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        histogram = np.bincount(row * SKETCH + (value >> U(56)).astype(np.int64), minlength=part.num_rows * SKETCH).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(sums(mixed(value), bounds).view(np.int64)), pa.array(np.diff(bounds)), binary_column(histogram, np.arange(part.num_rows + 1) * SKETCH)],
            ["doc_id", "address", "n_shingles", "histogram"])


def _deletions(value: np.ndarray, segment: np.ndarray, allowed: int, band: int) -> np.ndarray:
    """Signatures of a set that fills too few segments: each subset, and each less one shingle."""
    found, worth = [], 0
    for s in np.unique(segment):
        own = mixed(value[segment == s])
        whole = own.sum(dtype=np.uint64)
        subsets = np.array([whole, *(whole - own if len(own) > 1 else [])], np.uint64)
        found.append(mixed(subsets + U(s) * U(BASE)))
        worth += min(len(own), 2)
    if worth <= allowed:  # too few even so: such sets of one band are all compared
        found.append(np.array([band], np.uint64))
    return mixed(np.concatenate(found) ^ U(0x5851F42D4C957F2D))


def signatures(value: np.ndarray, bounds: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets, and the row of each. ``costs`` are those of ``shingle_costs``."""
    size = np.diff(bounds)
    low = np.floor(np.log2(np.maximum(size + -(-3 * size // 4), 1))).astype(np.int64)
    high = np.floor(np.log2(np.maximum(size + 4 * size // 3, 1))).astype(np.int64)
    cost = costs[(value >> U(64 - COST_BITS)).astype(np.int64)]
    signature, owner = [], []
    for band, rows in ((low, size > 0), (high, (size > 0) & (high > low))):
        chosen = np.flatnonzero(rows)
        if not len(chosen):
            continue
        at = ranges(bounds[chosen], size[chosen])
        row = np.repeat(chosen, size[chosen])
        allowed = np.minimum(size + 4 * size // 3, 2 ** (band + 1) - 1) // 7
        salt = mixed(band.astype(np.uint64) + U(1))
        segment = (mixed(value[at] + salt[row]) % np.maximum(1 << band, 64).astype(np.uint64)[row]).astype(np.int64)
        order = np.argsort((row << 33) | segment, kind="stable")
        r, s, v, c = row[order], segment[order], value[at][order], cost[at][order]
        first = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (s[1:] != s[:-1])]))
        subset = mixed(np.add.reduceat(mixed(v), first) + s[first].astype(np.uint64) * U(BASE) + salt[r[first]])
        price, line = np.maximum.reduceat(c, first), r[first]
        cheap = np.lexsort((subset, price, line))
        rank = np.arange(len(line)) - np.searchsorted(line, line)
        kept = cheap[rank <= allowed[line]]
        signature.append(subset[kept])
        owner.append(line[kept])
        filled = np.bincount(line, minlength=len(size))
        for k in chosen[filled[chosen] <= allowed[chosen]]:
            more = _deletions(v[r == k], s[r == k], int(allowed[k]), int(band[k]))
            signature.append(more + salt[k])
            owner.append(np.full(len(more), k))
    return (np.concatenate(signature), np.concatenate(owner)) if signature else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a signature: as pairs from short lists, as members of a list from longer ones."""
    parts = [(np.frombuffer(s, U), np.frombuffer(a, np.int64)) for b in batches for s, a in zip(b.column("signatures").to_pylist(), b.column("addresses").to_pylist())]
    if not parts:
        return
    signature, address = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.argsort(signature)
    signature, address = signature[order], address[order]
    same = signature[1:] == signature[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    signature, address = signature[shared], address[shared]
    order = np.lexsort((address, signature))
    signature, address = signature[order], address[order]
    fresh = np.ones(len(signature), bool)
    fresh[1:] = (signature[1:] != signature[:-1]) | (address[1:] != address[:-1])
    signature, address = signature[fresh], address[fresh]
    first = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]])[:len(signature)])
    length = np.diff(np.append(first, len(signature)))
    size = np.repeat(length, length)
    short = size <= SHORT_LIST
    pairs, left = [], size - np.arange(len(size)) + np.repeat(first, length) - 1  # members after each in its list
    at = np.flatnonzero(short)
    for k in range(1, SHORT_LIST):
        at = at[left[at] >= k]
        pairs.append(np.stack([address[at], address[at + k]], 1))
    pair = np.unique(np.concatenate(pairs), axis=0)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(pair), pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1])], ["list", "a", "b"])
    # Longer lists with the same smallest member are joined, as lists of one dense group mostly hold the same sets.
    long = np.unique(np.stack([address[np.repeat(first, length)][~short], address[~short]], 1), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(long[:, 0]), pa.array(long[:, 1]), pa.nulls(len(long), pa.int64())], ["list", "a", "b"])


def _may_match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sizes or histograms differ too much for a similarity of 3/4."""
    for b in batches:
        if b.num_rows:
            x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH).astype(np.int16) for c in ("ha", "hb"))
            apart = np.abs(x - y)
            apart = np.minimum(apart, 256 - apart).sum(1)
            yield b.select(["a", "b"]).filter(pa.array(7 * apart <= b.column("na").to_numpy() + b.column("nb").to_numpy()))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar sets of each group, from exact intersections."""
    for batch in whole_groups(batches, ["list", "i", "j"]):
        column = {c: batch.column(c).to_numpy() for c in ("list", "i", "j", "side", "address")}
        new = np.ones(batch.num_rows, bool)
        new[1:] = (column["list"][1:] != column["list"][:-1]) | (column["i"][1:] != column["i"][:-1]) | (column["j"][1:] != column["j"][:-1])
        first, links = np.flatnonzero(new), []
        for at, to in zip(first.tolist(), [*first[1:].tolist(), batch.num_rows]):
            sets = [unpacked(x) for x in batch.column("shingles").slice(at, to - at).to_pylist()]
            size, side = np.array(list(map(len, sets))), column["side"][at:to]
            shingle, place = np.unique(np.concatenate(sets), return_inverse=True)
            row = np.repeat(np.arange(len(sets)), size)
            common = np.bincount(place, minlength=len(shingle)) > 1
            number = np.cumsum(common) - 1
            bits = np.zeros((len(sets), -(-int(common.sum() + 1) // 64) * 64), bool)
            bits[row[common[place]], number[place[common[place]]]] = True
            bits = np.packbits(bits, axis=1).view(U)
            a, b = [], []
            for k in range(len(sets) - 1):
                both = np.bitwise_count(bits[k] & bits[k + 1:]).sum(1, dtype=np.int64)
                linked = 100 * both >= 75 * (size[k] + size[k + 1:] - both)
                if column["i"][at] != column["j"][at]:
                    linked &= side[k + 1:] != side[k]
                b.append(np.flatnonzero(linked) + k + 1)
                a.append(np.full(len(b[-1]), k))
            if a:
                root = local_roots(len(sets), np.concatenate(a), np.concatenate(b))
                some = np.flatnonzero(root != np.arange(len(sets)))
                links.append(np.stack([column["address"][at + some], column["address"][at + root[some]]], 1))
        if links:
            found = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def shingle_costs(text: DataFrame) -> np.ndarray:
    """How many shingles of all texts have each value of the upper ``COST_BITS`` bits of their hash.

    The table has a fixed size. A frequent shingle makes its number large, whatever rare ones share it.
    """
    pieces = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COST_BITS, np.int64)
        for part in text_slices(batches):
            np.add.at(seen, (shingle_sets(part.column("text"))[0] >> U(64 - COST_BITS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(pieces)), binary_column(seen, np.arange(pieces + 1) * (len(seen) // pieces))], ["piece", "seen"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, seen in zip(batch.column("piece").to_pylist(), batch.column("seen").to_pylist()):
                total[piece] = total.get(piece, 0) + np.frombuffer(seen, np.int64)
        for piece, seen in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([seen.tobytes()])], ["piece", "seen"])

    schema = "piece long, seen binary"
    table = text.select("text").mapInArrow(count, schema).repartition(pieces, "piece").mapInArrow(add_up, schema).toArrow().sort_by("piece")
    return np.frombuffer(b"".join(table.column("seen").to_pylist()), np.int64) if table.num_rows else np.zeros(1 << COST_BITS, np.int64)


def _address_filter(addresses: DataFrame) -> np.ndarray:
    """A set of addresses as a bitmap of fixed size (2 MB); others may pass, none of them fails."""
    bit = F.shiftrightunsigned("address", 64 - FILTER_BITS)
    words = addresses.select((bit / 32).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(address, {64 - FILTER_BITS}) % 32 as int))").alias("bit"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bitmap[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return bitmap


def link_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of 3/4 or more.

    Returns one row per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links. Rows without words, or without an id, link with nothing.
    Equal sets are compared once, whatever their number. Other columns are left out.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    described = cut_lineage(text.mapInArrow(describe, "doc_id long, address long, n_shingles long, histogram binary"))
    sets = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("address").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("histogram").alias("h"))
    costs = shingle_costs(text)

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)  # addresses of this task, so that copies aren't sent again
        for part in text_slices(batches, limit=1 << 21):
            value, bounds = shingle_sets(part.column("text"))
            address = sums(mixed(value), bounds).view(np.int64)
            fresh = np.zeros(len(address), bool)
            fresh[np.unique(address, return_index=True)[1]] = True
            fresh &= ~np.isin(address, seen)
            seen = np.concatenate([seen, address[fresh]])
            size = np.diff(bounds)[fresh]
            signature, row = signatures(value[ranges(bounds[:-1][fresh], size)], np.concatenate([[0], np.cumsum(size)]), costs)
            order = np.argsort(signature)
            signature, owner = signature[order], address[fresh][row[order]]
            cuts = np.searchsorted(signature, np.arange(256, dtype=np.uint64) << U(56))
            cuts = np.append(cuts, len(signature))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), binary_column(signature, cuts), binary_column(owner, cuts)], ["part", "signatures", "addresses"])

    listed = text.where("id IS NOT NULL").mapInArrow(list_sets, "part int, signatures binary, addresses binary")
    met = cut_lineage(listed.repartition("part").mapInArrow(_meet, "list long, a long, b long"))
    one, other = (sets.select(F.col("address").alias(c), F.col("n").alias(f"n{c}"), F.col("h").alias(f"h{c}")) for c in "ab")
    pairs = met.where("list IS NULL").select("a", "b").distinct().join(one, "a").where("na > 0").join(other, "b")
    pairs = pairs.where("4 * least(na, nb) >= 3 * greatest(na, nb)").select("a", "b", "na", "nb", "ha", "hb").mapInArrow(_may_match, "a long, b long")
    pairs = pairs.select(F.xxhash64("a", "b").alias("list"), F.explode(F.array("a", "b")).alias("address"), F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(0).alias("side"))
    long = met.where("list IS NOT NULL").select("list", F.col("a").alias("address")).distinct()
    blocks = long.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = long.join(blocks, "list").withColumn("side", F.pmod(F.xxhash64("address"), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = cut_lineage(pairs.unionByName(cut.select("list", "address", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side")))
    wanted = _address_filter(groups.select("address"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            value, bounds = shingle_sets(part.column("text"))
            address = sums(mixed(value), bounds)
            bit = address >> U(64 - FILTER_BITS)
            held = np.flatnonzero((wanted[(bit >> U(5)).astype(np.int64)] >> (bit & U(31)).astype(np.uint32)) & np.uint32(1))
            held = held[np.unique(address[held], return_index=True)[1]]
            size = np.diff(bounds)[held]
            yield pa.RecordBatch.from_arrays([pa.array(address[held].view(np.int64)), binary_column(packed(value[ranges(bounds[held], size)]), 5 * np.concatenate([[0], np.cumsum(size)]))], ["address", "shingles"])

    shingles = text.mapInArrow(fetch, "address long, shingles binary").dropDuplicates(["address"])
    grouped = groups.join(shingles, "address").repartition("list", "i", "j").sortWithinPartitions("list", "i", "j", "address")
    links = grouped.mapInArrow(_verify, "a long, b long").distinct()
    reps = sets.select("address", "rep")
    links = links.join(reps.toDF("a", "ra"), "a").join(reps.toDF("b", "rb"), "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
    found = reps.join(connected_components(links).withColumnRenamed("id", "rep"), "rep", "left")
    found = found.select("address", F.coalesce("component_id", "rep").alias("component_id"))
    rows = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("address")).alias("address"))
    return rows.join(found, "address", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(spark.read.parquet(f"{tables}/documents.parquet"))
