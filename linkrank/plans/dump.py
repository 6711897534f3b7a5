"""From dump blocks to the clean link graph.

The dump-block table may hold a block more than once (a file loaded again);
copies share ``record_id`` and count once. Extraction is narrow, so it runs on
every row in the scan stage and repeats are removed afterwards, on the small
extracted rows, either with ``dropDuplicates`` or, where the rows are grouped
anyway, inside the aggregation as a distinct count of ``record_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import MAX_LINK_UNITS, evaluated_once, link_inner, normalise_target, utf16_length_at_most
from linkrank.operators.extract import (
    extract_pages,
    is_redirect,
    link_matches,
    parse_pages,
    raw_title,
)
from linkrank.operators.graph import Graph, drop_red_links
from linkrank.operators.rank import prepare_edges
from linkrank.session import cut_lineage
from linkrank.sources.dump import read_page_records, tagged_record, with_records


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """The ``page_records`` table under the folder ``tables``."""
    return read_page_records(spark, f"{tables}/page_records.parquet")


def blocks_with_status(blocks: DataFrame) -> DataFrame:
    """Every block row with ``record`` and why it cannot become a page.

    ``reason`` is null for a usable block, else 'unterminated' (no complete
    tagged record), 'no_title' (no ``<title>`` or no ``</title>`` after it) or
    'empty_title'.
    """
    recs = with_records(blocks).withColumn("raw_title", raw_title("record"))
    return recs.withColumn(
        "reason",
        F.when(F.col("record").isNull(), "unterminated")
        .when(F.col("raw_title").isNull(), "no_title")
        .when(F.col("raw_title") == "", "empty_title"),
    )


def usable_pages(blocks: DataFrame) -> DataFrame:
    """Rows of usable blocks (repeats not yet removed) with title and body."""
    recs = blocks.select("*", evaluated_once(tagged_record(F.col("xml"))).alias("record")).where(F.col("record").isNotNull())
    return extract_pages(recs).withColumn("raw_title", raw_title("record"))


def parsed_pages(blocks: DataFrame) -> DataFrame:
    """Usable rows with ``links``: ordered, de-duplicated targets without self-links."""
    return parse_pages(usable_pages(blocks))


def once_per_record(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["record_id"])


def mentions(blocks: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """One row per kept link of every usable row, plus one marker row per row.

    Columns: record_id, title, redirect (the body is a ``#REDIRECT``), k (0
    for the marker, else the 1-based index of the link match in the body) and
    target (null for the marker). Repeats and self-links stay. Built by exploding the matches into rows, so the target
    rules run as plain column expressions under whole-stage code generation
    rather than as per-element array lambdas. ``more`` adds columns made from ``record``.
    """
    added = more or {}
    pages = usable_pages(blocks).select(
        "record_id", "title", is_redirect(F.col("body")).alias("redirect"), "body", *[c.alias(name) for name, c in added.items()])
    with_marker = F.concat(F.array(F.lit(None).cast("string")), link_matches(F.col("body")))
    rows = pages.select("record_id", "title", "redirect", *added, F.posexplode(with_marker).alias("k", "m"))
    kept = F.col("m").isNull() | utf16_length_at_most(F.col("m"), MAX_LINK_UNITS)
    target = F.when(F.col("m").isNotNull(), normalise_target(link_inner(F.col("m"))))
    return (
        rows.where(kept)
        .select("record_id", "title", "redirect", *added, F.col("k").cast("int").alias("k"), evaluated_once(target).alias("target"))
        .where(F.col("target").isNull() | (F.col("target") != ""))
        .where((F.col("k") == 0) | F.col("target").isNotNull())
    )


def clean_graph(table: DataFrame, vertices: DataFrame) -> Graph:
    """Clean graph of a mention table and its distinct titles; copies of a record count once."""
    links = table.where(F.col("target").isNotNull() & (F.col("target") != F.col("title")))
    edges = links.groupBy(F.col("title").alias("src"), F.col("target").alias("dst")).agg(
        F.count_distinct("record_id").alias("mult"))
    return drop_red_links(Graph(vertices, edges))


def graph_of_mentions(table: DataFrame) -> Graph:
    return clean_graph(table, table.select("title").distinct())


def mention_table(blocks: DataFrame) -> DataFrame:
    """``mentions`` materialised, so every later use reads it instead of parsing the dump again."""
    return cut_lineage(mentions(blocks))


def dump_graph(blocks: DataFrame) -> Graph:
    """The clean graph: every distinct title is a vertex, red links removed.

    The mention table is materialised first, so the dump is parsed once
    although vertices and edges are both derived from it.
    """
    return graph_of_mentions(mention_table(blocks))


@dataclass(frozen=True)
class CleanGraph:
    """A clean graph materialised for repeated use, with its page count."""

    graph: Graph
    n: int


def materialised_graph(mention_rows: DataFrame) -> CleanGraph:
    """Keep the mentions, the vertices and the source-partitioned edges, each computed once.

    Of a dump, only the extracted mentions are kept (never the block text),
    so ranking reads a table far smaller than the dump.
    """
    return graph_of_saved(cut_lineage(mention_rows))


def graph_of_saved(table: DataFrame) -> CleanGraph:
    """``materialised_graph`` of mentions that a saved table holds, without a further copy of them."""
    vertices = cut_lineage(table.select("title").distinct())
    edges = prepare_edges(clean_graph(table, vertices).edges)
    return CleanGraph(Graph(vertices, edges), vertices.count())
