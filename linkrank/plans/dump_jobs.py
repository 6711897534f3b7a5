"""Jobs that turn the dump-block table into records, pages, links and the clean graph.

Each job takes the session and the folder holding the tables, optionally an
output folder (by default a fresh folder inside the shared checkpoint
folder), writes what it publishes there, and returns its result DataFrame.
Pages that no text line can hold, because a title has a tab or line break, are
in every result; beside the text files they stand in a table ``_unwritable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import extract
from linkrank.operators.graph import inlinks as inlink_lists
from linkrank.operators.graph import outlinks
from linkrank.plans.dump import dump_graph, once_per_record, page_records, parsed_pages, usable_pages
from linkrank.session import job_folder
from linkrank.sources.dump import read_tagged_records as tagged_records
from linkrank.sources.text_files import count_line, write_adjacency, write_lines


def read_tagged_records(spark: SparkSession, tables: str) -> DataFrame:
    """One complete ``<page>…</page>`` record per distinct block; unterminated blocks dropped.

    Columns: record_id, dump_name, byte_offset, record.
    """
    return tagged_records(page_records(spark, tables))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """First title (normalised) and first text body of each distinct usable record.

    Columns: record_id, title, body.
    """
    return once_per_record(usable_pages(page_records(spark, tables)).select("record_id", "title", "body"))


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Every kept wiki link of every distinct record, in order, repeats and self-links included.

    Columns: record_id, title, position (1-based), target.
    """
    pages = usable_pages(page_records(spark, tables)).select(
        "record_id", "title", extract.link_targets(F.col("body")).alias("targets"))
    return extract.number_targets(once_per_record(pages))


def parse_dump(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Title and ordered, de-duplicated link targets of each distinct record; red links kept.

    Writes one adjacency line ``title<TAB>link…`` per record under ``out``.
    Columns: record_id, title, links.
    """
    parsed = once_per_record(parsed_pages(page_records(spark, tables)).select("record_id", "title", "links"))
    out = out or job_folder(spark, "parse_dump")
    saved = spark.read.parquet(_saved(parsed, f"{out}/records"))
    write_adjacency(saved, f"{out}/adjacency", strict=False)
    return saved


def _saved(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def build_link_graph(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The clean link graph: one sorted out-link list per page, red links removed.

    Records sharing a title merge into one page and keep each record's links,
    so an edge can count twice. Writes the adjacency as ``title<TAB>link…``
    lines (a lone trailing tab for an empty list) under ``out``.
    Columns: title, out_links, out_degree.
    """
    lists = outlinks(dump_graph(page_records(spark, tables)))
    out = out or job_folder(spark, "build_link_graph")
    saved = spark.read.parquet(_saved(lists, f"{out}/graph"))
    write_adjacency(saved, f"{out}/adjacency", links="out_links", strict=False)
    return saved


def calculate_n(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Number of pages: distinct normalised titles of usable records. Writes ``N=<n>``.

    Column: n (0 for an empty dump).
    """
    titles = usable_pages(page_records(spark, tables)).select("title").distinct()
    n = titles.agg(F.count(F.lit(1)).cast("long").alias("n"))
    out = out or job_folder(spark, "calculate_n")
    saved = spark.read.parquet(_saved(n, f"{out}/count"))
    write_lines(saved.select(count_line(F.col("n")).alias("line")).coalesce(1), f"{out}/n")
    return saved


def inlinks(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """For every page, the sorted titles of the pages linking to it, one entry per edge.

    Writes in-link lines ``title<TAB>source…`` under ``out``.
    Columns: title, in_links, in_degree.
    """
    lists = inlink_lists(dump_graph(page_records(spark, tables)))
    out = out or job_folder(spark, "inlinks")
    saved = spark.read.parquet(_saved(lists, f"{out}/graph"))
    write_adjacency(saved, f"{out}/inlinks", links="in_links", strict=False)
    return saved
