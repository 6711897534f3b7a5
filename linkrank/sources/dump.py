"""Reading wiki XML dumps as tagged page records.

Two inputs carry dumps:

* a table of dump blocks (``page_records``), one row per block cut at each
  ``<page>`` start tag, where the same block may have been loaded twice;
* raw dump files, scanned here with the start tag as Hadoop's record
  delimiter, so every split of a file yields each record exactly once and
  gzip/bzip2 files are decompressed transparently by the file source.

Tags are matched as literal text: ``<page id="1">`` is not a start tag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START_TAG = "<page>"
END_TAG = "</page>"

PAGE_RECORDS_COLUMNS = ["record_id", "dump_name", "byte_offset", "page_id", "loaded_at", "xml"]


def read_page_records(spark: SparkSession, path: str) -> DataFrame:
    """The dump-block table: record_id, dump_name, byte_offset, page_id, loaded_at, xml."""
    return spark.read.parquet(path).select(*PAGE_RECORDS_COLUMNS)


def _quoted(tag: str) -> str:
    return r"\Q" + tag + r"\E"


def tagged_record(text: Column, start: str = START_TAG, end: str = END_TAG) -> Column:
    """Leftmost span of ``text`` from ``start`` through ``end`` holding neither tag inside.

    Null when there is none, as for a block cut short before its end tag.
    The usual block has one start tag followed by its end tag, which plain
    position lookups cut out; only a block with another start tag before the
    first end tag takes the general path that splits it at every start tag.
    """
    if start == end:
        raise ValueError("start and end tags must differ")
    first_start = F.instr(text, start)
    first_end = F.call_function("locate", F.lit(end), text, first_start + len(start))
    second_start = F.call_function("locate", F.lit(start), text, first_start + len(start))
    simple = (first_start > 0) & ((second_start == 0) | (second_start > first_end))
    pieces = F.split(text, _quoted(start))
    after_starts = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
    closed = F.filter(after_starts, lambda p: F.instr(p, end) > 0)
    first = F.try_element_at(closed, F.lit(1))
    general = F.when(
        F.size(closed) > 0,
        F.concat(F.lit(start), F.substring_index(first, end, 1), F.lit(end)),
    )
    return (
        F.when(first_start == 0, F.lit(None).cast("string"))
        .when(simple & (first_end > 0), F.substring(text, first_start, first_end + len(end) - first_start))
        .when(simple, F.lit(None).cast("string"))
        .otherwise(general)
    )


def with_records(blocks: DataFrame, text_col: str = "xml", start: str = START_TAG,
                 end: str = END_TAG) -> DataFrame:
    """Add a ``record`` column (null for unterminated blocks); a narrow projection."""
    return blocks.withColumn("record", tagged_record(F.col(text_col), start, end))


def read_tagged_records(blocks: DataFrame, start: str = START_TAG, end: str = END_TAG) -> DataFrame:
    """One row per distinct block holding a complete record.

    Columns record_id, dump_name, byte_offset, record. Blocks loaded twice
    share a record_id and appear once. The record is cut before the repeat
    removal, so the shuffle carries the record only, not the whole block.
    """
    return (
        with_records(blocks, "xml", start, end)
        .where(F.col("record").isNotNull())
        .select("record_id", "dump_name", "byte_offset", "record")
        .dropDuplicates(["record_id"])
    )


_COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|zst|lz4|snappy)$"


def scan_dump_files(spark: SparkSession, path: str, start: str = START_TAG, end: str = END_TAG) -> DataFrame:
    """Scan whole dump files into records: columns dump_name, record.

    The start tag is the record delimiter of the line reader, so a file split
    at any byte position yields each record once: a split skips the partial
    record it begins in and reads past its end to finish its last one. A piece
    holding no end tag was never closed and yields nothing; text after the end
    tag (indentation, ``</mediawiki>``) is dropped, and so is all text before a
    file's first start tag. ``dump_name`` is the file name without a compression
    suffix.
    """
    if start == end:
        raise ValueError("start and end tags must differ")
    raw = spark.read.option("lineSep", start).text(path)
    closed = F.instr("value", end) > 0
    pieces = raw.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        (F.col("_metadata.file_block_start") == 0).alias("opens_file"),
        F.regexp_replace(F.col("_metadata.file_name"), _COMPRESSION_SUFFIX, "").alias("dump_name"),
        F.when(closed, F.concat(F.lit(start), F.substring_index("value", end, 1), F.lit(end))).alias("record"))
    return pieces.mapInArrow(_after_first_start, "dump_name string, record string")


def _after_first_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop unclosed pieces and the first piece of each file, which stands before any start tag.

    Only the order of rows within a split tells which piece is first, and no built-in expression sees it.
    """
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        split = batch.column("split").to_numpy()
        new = np.append(last is None or split[0] != last, split[1:] != split[:-1])
        last = split[-1]
        header = new & batch.column("opens_file").to_numpy(zero_copy_only=False)
        kept = pc.and_(pa.array(~header), batch.column("record").is_valid())
        yield batch.select(["dump_name", "record"]).filter(kept)
