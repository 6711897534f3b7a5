"""Total orders over whole tables without funnelling rows through one task.

``with_positions`` numbers rows 1, 2, 3, ... in a total order, over the
whole table or within groups. A window over the whole table (or over one
large group) would move all its rows into a single task; instead the rows
are range-partitioned on the sort key, numbered within each range, and
shifted by the sizes of the ranges before them. ``with_next`` looks one row
ahead in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from linkrank.session import cut_lineage, shuffle_partitions


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based bigint ``name`` following ``order``, restarting per ``partition_by`` group.

    Rows are range-partitioned on (group keys, order), numbered within each
    range, and shifted by the sizes of the earlier ranges of the same group.
    Those sizes come from a window over the per-(group, range) counts, a
    table with at most one row per range and group, so neither a large group
    nor the whole table ever lands in a single task. The order must be total
    within a group (unique per row) for the numbering to be unique.
    """
    spark = df.sparkSession
    keys = list(partition_by)
    ranged = df.repartitionByRange(shuffle_partitions(spark), *[F.col(k) for k in keys], *order).withColumn(
        "_range", F.spark_partition_id())
    numbered = cut_lineage(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))))
    sizes = numbered.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, [*keys, "_range"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def _look_ahead(batches: Iterator[pa.RecordBatch], keys: Sequence[str], value: str, name: str) -> Iterator[pa.RecordBatch]:
    """Add ``name``, the next row's ``value`` within equal ``keys``, to sorted rows, and ``_edge``, true for the first and last row."""
    held, first = None, True

    def emitted(rows: pa.RecordBatch, after: pa.RecordBatch, edge: list[bool]) -> pa.RecordBatch:
        same = pa.array([True] * rows.num_rows, pa.bool_())
        for key in keys:
            same = pc.and_(same, pc.equal(rows.column(key), after.column(key)))
        found = after.column(value).take(pc.if_else(same, pa.array(range(rows.num_rows)), None))
        return pa.RecordBatch.from_arrays([*rows.columns, found, pa.array(edge)], [*rows.schema.names, name, "_edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        count, held = rows.num_rows - 1, rows.slice(rows.num_rows - 1)
        if count:
            yield emitted(rows.slice(0, count), rows.slice(1), [first] + [False] * (count - 1))
            first = False
    if held is not None:
        nothing = pa.RecordBatch.from_arrays([pa.nulls(1, c.type) for c in held.columns], held.schema.names)
        yield emitted(held, nothing, [True])


def with_next(df: DataFrame, order: str, value: str, name: str, partition_by: Sequence[str]) -> DataFrame:
    """Add ``name``: ``value`` of the row that follows in the ``partition_by`` group by ``order``, null after the last.

    Rows are range-partitioned on (group keys, order), which no two rows may share and none may lack. Only a range's
    last row can have its next one elsewhere: as the first row of a later range. There are two such rows a range.
    """
    keys = list(partition_by)
    sort = [*keys, order]
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *sort).sortWithinPartitions(*sort)
    schema = StructType([*df.schema.fields, StructField(name, df.schema[value].dataType), StructField("_edge", BooleanType())])
    placed = cut_lineage(ranged.mapInArrow(partial(_look_ahead, keys=keys, value=value, name=name), schema))
    edges = placed.where("_edge").drop("_edge")
    after = Window.partitionBy(*keys).orderBy(order)
    edges = edges.withColumn(name, F.coalesce(name, F.lead(value).over(after)))
    return placed.where("NOT _edge").drop("_edge").unionByName(edges)


def rank_order(rank: str = "rank", title: str = "title") -> list[Column]:
    """Highest rank first, ties by title in code-point order."""
    return [F.col(rank).desc(), F.col(title).asc()]
