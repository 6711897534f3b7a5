"""Near-duplicate embeddings, found through the reference points that they have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from linkrank.llm.components import connected_components, local_roots
from linkrank.llm.spans import whole_groups
from linkrank.session import cut_lineage

PIVOTS = 1024
NEAREST = 8
SHARED = 2
COSINE = 0.9
BLOCK = 2048
# Pivots are counted on this many 64-bit words; two pivots on one bit can only raise a count.
WORDS = 4


def pick_pivots(vectors: DataFrame, count: int = PIVOTS, apart: float = 0.6) -> np.ndarray:
    """Up to ``count`` unit vectors as reference points, those of the smallest hashed ids.

    A candidate with a cosine of ``apart`` or more to an earlier one is left out, as pivots from
    one dense group would split that group's lists.
    """
    rows = vectors.orderBy(F.xxhash64("rep"), "rep").limit(count).select("v").collect()
    chosen: list[np.ndarray] = []
    for row in rows:
        v = np.array(row["v"], np.float64)
        v /= np.linalg.norm(v)
        if not chosen or (np.array(chosen) @ v).max() < apart:
            chosen.append(v)
    return np.array(chosen)


def unit_rows(column: pa.Array) -> np.ndarray:
    v = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def describe(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int = NEAREST) -> DataFrame:
    """Add ``size``, each vector's length, and ``near``, the numbers of its nearest pivots, the nearest first.

    Pivots are given by length; vectors of a length without any all have number 0.
    """

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                close = np.zeros((part.num_rows, 1), np.int32)
                if size in pivots:
                    k = min(nearest, len(pivots[size]))
                    apart = -(unit_rows(part.column("v")) @ pivots[size].T)
                    close = np.argpartition(apart, k - 1, axis=1)[:, :k]
                    close = np.take_along_axis(close, np.argsort(np.take_along_axis(apart, close, 1), 1), 1).astype(np.int32)
                bounds = pa.array(np.arange(len(close) + 1, dtype=np.int32) * close.shape[1])
                added = [pa.array(np.full(len(close), size, np.int32)), pa.ListArray.from_arrays(bounds, pa.array(close.ravel()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "size", "near"])

    return vectors.mapInArrow(order, StructType([*vectors.schema, StructField("size", IntegerType()), StructField("near", ArrayType(IntegerType()))]))


def _candidates(x: np.ndarray, y: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two sets of pivot lists with ``shared`` pivots in common, or with the same nearest one."""

    def bits(near: np.ndarray) -> np.ndarray:
        words = np.zeros((len(near), WORDS), np.uint64)
        for pivot in near.T:
            words[np.arange(len(near)), pivot // 64 % WORDS] |= np.uint64(1) << (pivot % 64).astype(np.uint64)
        return words

    count = np.zeros((len(x), len(y)), np.uint8)
    for a, b in zip(bits(x).T, bits(y).T):
        count += np.bitwise_count(a[:, None] & b)
    return np.nonzero((count >= shared) | (x[:, :1] == y[:, 0]))


def _close(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (a, b) of rows of ``x`` and ``y`` whose cosine is high enough."""
    if len(a) * 16 > len(x) * len(y):
        # Most of a dense group is compared: one matrix product is faster than single pairs.
        near = (x @ y.T)[a, b] >= cosine
    else:
        step = max(1, (1 << 21) // x.shape[1])
        near = np.concatenate([np.zeros(0, bool), *[np.einsum("ij,ij->i", x[a[i:i + step]], y[b[i:i + step]]) >= cosine for i in range(0, len(a), step)]])
    return a[near], b[near]


def _linked(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Direct links and local roots of the vectors of each block pair."""
    for batch in whole_groups(batches, ["size", "p", "i", "j"]):
        column = {c: batch.column(c).to_numpy() for c in ("size", "p", "i", "j", "rep", "copies", "side")}
        key = np.stack([column[c] for c in ("size", "p", "i", "j")], 1)
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(1)]))
        out = []
        for at, to in zip(first.tolist(), [*first[1:].tolist(), len(key)]):
            if to - at < 2:
                continue
            unit = unit_rows(batch.column("v").slice(at, to - at))
            near = np.stack(batch.column("near").slice(at, to - at).to_numpy(zero_copy_only=False))
            rep, copies, side = (column[c][at:to] for c in ("rep", "copies", "side"))
            cross = column["i"][at] != column["j"][at]
            x, y = (np.flatnonzero(side == column[c][at]) if cross else np.arange(to - at) for c in ("i", "j"))
            a, b = _close(unit[x], unit[y], *_candidates(near[x], near[y], SHARED), cosine)
            a, b = x[a], y[b]
            a, b = (a, b) if cross else (a[a < b], b[a < b])
            # Vectors that share several pivots meet in several lists; the list of the smallest counts.
            lower = np.where(near < column["p"][at], near, -1)
            earlier = np.zeros(len(a), bool)
            for k in range(near.shape[1]):
                one = lower[a, k]
                for m in range(near.shape[1]):
                    earlier |= (one >= 0) & (one == lower[b, m])
            a, b = a[~earlier], b[~earlier]
            if len(a):
                n, root = to - at, local_roots(to - at, a, b)
                links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                some = np.flatnonzero(links)
                out.append((rep[some], rep[root[some]], links[some].astype(np.int64)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["rep", "root", "links"])


def link_embeddings(embeddings: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Near-duplicate links of all vectors (``vec_id``, ``embedding``), whatever their other columns.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows with a cosine of ``cosine`` or
    more), ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (that is its own). Null,
    zero and empty vectors and those with null or non-finite components link with nothing, and
    others only with vectors of their length. Equal vectors are compared once. A vector is listed under each of its 8
    nearest pivots. Within a list, those pairs are compared that share two pivots or have the same
    nearest one: about 99 of 100 pairs at a cosine of 0.9, more of closer ones, and few others. Lists
    of more than ``block`` vectors are cut into blocks, and each pair of blocks is a group of its own.
    """
    v = F.col("v")
    good = F.size(v).__gt__(0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(good & F.col("vec_id").isNotNull(), F.lit(False))
    address: list[Column] = [F.xxhash64("v").alias("h1"), F.hash("v").alias("h2")]
    rows = rows.select("vec_id", F.when(usable, v).alias("v"))
    distinct = cut_lineage(rows.where("v IS NOT NULL").groupBy(*address).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v")))
    # So few vectors of one length would all share their pivots.
    lengths = distinct.groupBy(F.size("v").alias("size")).count().where(F.col("count") > NEAREST).collect()
    pivots = {r["size"]: pick_pivots(distinct.where(F.size("v") == r["size"])) for r in lengths}
    near = describe(distinct.select("rep", "copies", "v"), pivots)
    listed = near.withColumn("p", F.explode("near"))
    lists = listed.groupBy("size", "p").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = listed.join(lists, ["size", "p"]).withColumn("side", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = ["size", "p", "i", "j"]
    placed = placed.select("size", "p", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "rep", "copies", "v", "near")
    found = placed.repartition(*group).sortWithinPartitions(*group, "rep").mapInArrow(lambda b: _linked(b, cosine), "rep long, root long, links long")
    found = cut_lineage(found)
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "rep")
    reps = distinct.select("h1", "h2", "rep", "copies").join(links, "rep", "left").join(components, "rep", "left")
    joined = rows.select("vec_id", *[F.when(F.col("v").isNotNull(), a).alias(n) for a, n in zip(address, ("h1", "h2"))]).join(reps, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "rep", "vec_id")
    return joined.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{tables}/embeddings.parquet"))
