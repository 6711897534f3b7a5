"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession

LOADED = datetime.datetime(2026, 3, 1, 12, 0, 0)


def write_page_records(spark: SparkSession, folder: str, blocks: list[str], repeat_first: bool = False) -> str:
    """Write ``blocks`` as a page_records table under ``folder``; returns the folder."""
    rows = [(i + 1, "dump-0000.xml", i * 1000, i + 1, LOADED, xml) for i, xml in enumerate(blocks)]
    if repeat_first and rows:
        rows.append(rows[0])
    schema = "record_id long, dump_name string, byte_offset long, page_id long, loaded_at timestamp, xml string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "page_records.parquet"))
    return folder


def write_lines_table(spark: SparkSession, folder: str, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def page(title: str, body: str | None) -> str:
    text = "" if body is None else f"<text xml:space=\"preserve\">{body}</text>"
    return f"  <page>\n    <title>{title}</title>\n    <revision>{text}</revision>\n  </page>\n"
