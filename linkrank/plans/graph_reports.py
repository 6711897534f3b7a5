"""Reports over the dump's clean link graph and its extraction, for monitoring and cleanup.

Each job reads the dump-block table under ``tables`` and returns a DataFrame.
Degrees and counts are aggregations with map-side partial steps, so hub pages
and the heavily edited pages are combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import normalise_title
from linkrank.operators.extract import body as body_of
from linkrank.operators.extract import distinct_links, link_targets, rejected_link_counts
from linkrank.operators.graph import in_degrees, out_degrees
from linkrank.plans.dump import (
    blocks_with_status,
    dump_graph,
    graph_of_mentions,
    mention_table,
    once_per_record,
    page_records,
    parsed_pages,
)
from linkrank.session import job_folder


def in_degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many pages have each in-degree (0 included). Columns: in_degree, pages."""
    deg = in_degrees(dump_graph(page_records(spark, tables)))
    return deg.groupBy("in_degree").agg(F.count(F.lit(1)).alias("pages"))


def out_degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many pages have each clean out-degree (0 included). Columns: out_degree, pages."""
    deg = out_degrees(dump_graph(page_records(spark, tables)))
    return deg.groupBy("out_degree").agg(F.count(F.lit(1)).alias("pages"))


def top_cited_pages(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` pages with the most in-edges, ties by title.

    Columns: position, title, in_degree, distinct_sources.
    """
    graph = dump_graph(page_records(spark, tables))
    cited = graph.edges.groupBy("dst").agg(
        F.sum("mult").cast("long").alias("in_degree"), F.count(F.lit(1)).cast("long").alias("distinct_sources"))
    everyone = graph.vertices.join(cited.withColumnRenamed("dst", "title"), "title", "left").select(
        "title", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("distinct_sources", F.lit(0)).cast("long").alias("distinct_sources"))
    order = [F.col("in_degree").desc(), F.col("title").asc()]
    top = everyone.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "title", "in_degree", "distinct_sources")


def _raw_link_totals(table: DataFrame) -> DataFrame:
    """(title, raw_links, redirect): distinct non-self targets summed over each title's records."""
    return table.groupBy("title").agg(
        F.count_distinct(F.col("record_id"), F.when(F.col("target") != F.col("title"), F.col("target")))
        .cast("long").alias("raw_links"),
        F.max(F.col("redirect").cast("int")).cast("boolean").alias("redirect"))


def dangling_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages without clean out-links; ``raw_links`` shows links lost as red. Columns: title, raw_links, redirect."""
    table = mention_table(page_records(spark, tables))
    dangling = out_degrees(graph_of_mentions(table)).where(F.col("out_degree") == 0).select("title")
    return dangling.join(_raw_link_totals(table), "title").select("title", "raw_links", "redirect")


def orphan_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages no page links to; they receive only the base rank. Columns: title, out_degree."""
    graph = dump_graph(page_records(spark, tables))
    orphans = in_degrees(graph).where(F.col("in_degree") == 0).select("title")
    return orphans.join(out_degrees(graph), "title")


def _red_targets(table: DataFrame) -> DataFrame:
    """(target, linking_pages, mentions) for targets that name no page.

    Mentions are counted per target before the vertex check, so the check
    joins one row per target and a much-wanted missing page is no hot key.
    """
    links = table.where(F.col("target").isNotNull() & (F.col("target") != F.col("title")))
    wanted = links.groupBy("target").agg(
        F.count_distinct("title").cast("long").alias("linking_pages"),
        F.count_distinct("record_id").cast("long").alias("mentions"))
    vertices = table.select(F.col("title").alias("target")).distinct()
    return wanted.join(vertices, "target", "left_anti")


def wanted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets without a page, with how many pages and records want them.

    Columns: target, linking_pages, mentions.
    """
    return _red_targets(mention_table(page_records(spark, tables)))


def reciprocal_links(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of pages linking to each other, each pair once. Columns: page_a, page_b."""
    edges = dump_graph(page_records(spark, tables)).edges.select("src", "dst")
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("page_a"), F.col("dst").alias("page_b"))
    backward = edges.where(F.col("dst") < F.col("src")).select(F.col("dst").alias("page_a"), F.col("src").alias("page_b"))
    return forward.join(backward, ["page_a", "page_b"], "left_semi")


def _namespace(title: F.Column) -> F.Column:
    return F.when(F.instr(title, ":") > 0, F.substring_index(title, ":", 1)).otherwise(F.lit(""))


def namespace_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Pages and clean edges by title namespace (text before the first colon).

    Columns: namespace, pages, out_edges, in_edges.
    """
    graph = dump_graph(page_records(spark, tables))
    pages = graph.vertices.groupBy(_namespace(F.col("title")).alias("namespace")).agg(
        F.count(F.lit(1)).cast("long").alias("pages"))
    out_edges = graph.edges.groupBy(_namespace(F.col("src")).alias("namespace")).agg(
        F.sum("mult").cast("long").alias("out_edges"))
    in_edges = graph.edges.groupBy(_namespace(F.col("dst")).alias("namespace")).agg(
        F.sum("mult").cast("long").alias("in_edges"))
    return (
        pages.join(out_edges, "namespace", "left").join(in_edges, "namespace", "left")
        .select("namespace", "pages", F.coalesce("out_edges", F.lit(0)).cast("long").alias("out_edges"),
                F.coalesce("in_edges", F.lit(0)).cast("long").alias("in_edges"))
    )


def redirect_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose body is a ``#REDIRECT``, the page it points to and whether it exists.

    Columns: record_id, title, target, target_exists.
    """
    table = mention_table(page_records(spark, tables))
    redirects = table.where("redirect").groupBy("record_id", "title").agg(
        F.min_by("target", F.when(F.col("target").isNotNull(), F.col("k"))).alias("first_target"))
    vertices = table.select(F.col("title").alias("first_target"), F.lit(True).alias("found")).distinct()
    return redirects.join(vertices, "first_target", "left").select(
        "record_id", "title", F.col("first_target").alias("target"),
        F.coalesce("found", F.lit(False)).alias("target_exists"))


# Greek small letters with a iota subscript. Full upper-casing writes the iota out as a second letter; their
# one-character capitals stand 8 (in the rows of eight) or 9 places further on.
_IOTA_ROWS = [chr(start + i) for start in (0x1F80, 0x1F90, 0x1FA0) for i in range(8)]
_IOTA_SINGLE = [chr(0x1FB3), chr(0x1FC3), chr(0x1FF3)]
_IOTA_SMALL = "".join(_IOTA_ROWS + _IOTA_SINGLE)
_IOTA_CAPITAL = "".join([chr(ord(c) + 8) for c in _IOTA_ROWS] + [chr(ord(c) + 9) for c in _IOTA_SINGLE])


def _upper_first(t: F.Column) -> F.Column:
    """First character upper-cased by the one-character mapping; unchanged when it has none."""
    first = F.substring(t, 1, 1)
    upper = F.upper(first)
    mapped = F.when(F.length(upper) == 1, upper).otherwise(F.translate(first, _IOTA_SMALL, _IOTA_CAPITAL))
    return F.concat(mapped, F.substring(t, 2, 2**31 - 1))


def anchor_and_case_red_links(spark: SparkSession, tables: str) -> DataFrame:
    """Red links that reach a page once a ``#section`` is cut ('anchor') or the first letter is upper-cased ('case').

    Columns: target, reason, page, mentions.
    """
    table = mention_table(page_records(spark, tables))
    red = _red_targets(table).select("target", "mentions")
    vertices = table.select("title").distinct()
    cut = red.withColumn("anchor_page", F.substring_index("target", "#", 1)).withColumn(
        "case_page", _upper_first(F.col("target")))
    by_anchor = cut.join(vertices.select(F.col("title").alias("anchor_page"), F.lit(True).alias("a")), "anchor_page", "left")
    both = by_anchor.join(vertices.select(F.col("title").alias("case_page"), F.lit(True).alias("c")), "case_page", "left")
    return both.where(F.col("a").isNotNull() | F.col("c").isNotNull()).select(
        "target",
        F.when(F.col("a").isNotNull(), "anchor").otherwise("case").alias("reason"),
        F.when(F.col("a").isNotNull(), F.col("anchor_page")).otherwise(F.col("case_page")).alias("page"),
        "mentions",
    )


def repeated_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Clean edges listed by two or more records of the same title. Columns: src, dst, multiplicity."""
    edges = dump_graph(page_records(spark, tables)).edges
    return edges.where(F.col("mult") >= 2).select("src", "dst", F.col("mult").cast("long").alias("multiplicity"))


def page_link_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Links of each page at each rule stage: extracted, distinct targets, kept, red.

    Columns: title, records, extracted, distinct_targets, kept, red.
    """
    table = mention_table(page_records(spark, tables))
    sums = table.groupBy("title").agg(
        F.count_distinct("record_id").cast("long").alias("records"),
        F.count_distinct(F.col("record_id"), F.when(F.col("target").isNotNull(), F.col("k"))).cast("long").alias("extracted"),
        F.count_distinct(F.col("record_id"), F.when(F.col("target") != F.col("title"), F.col("target")))
        .cast("long").alias("distinct_targets"))
    kept = out_degrees(graph_of_mentions(table)).withColumnRenamed("out_degree", "kept")
    return sums.join(kept, "title").select(
        "title", "records", "extracted", "distinct_targets", "kept",
        (F.col("distinct_targets") - F.col("kept")).alias("red"))


def duplicate_title_records(spark: SparkSession, tables: str) -> DataFrame:
    """Titles carried by two or more distinct records, which the graph merges.

    Columns: title, n_records, record_ids (sorted), n_raw_titles.
    """
    pages = once_per_record(parsed_pages(page_records(spark, tables)).select("record_id", "title", "raw_title"))
    grouped = pages.groupBy("title").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.count_distinct("raw_title").cast("long").alias("n_raw_titles"))
    return grouped.where(F.col("n_records") >= 2)


def invalid_records(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Blocks that cannot become pages, with the first failing reason.

    The rejected blocks are also written unchanged to a quarantine table under
    ``out``. Columns: record_id, dump_name, byte_offset, reason.
    """
    status = blocks_with_status(page_records(spark, tables)).where(F.col("reason").isNotNull())
    rejected = once_per_record(status.select("record_id", "dump_name", "byte_offset", "page_id", "loaded_at", "xml", "reason"))
    out = out or job_folder(spark, "invalid_records")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("record_id", "dump_name", "byte_offset", "reason")


def rejected_links(spark: SparkSession, tables: str) -> DataFrame:
    """Per record, bracketed links the rules drop: too long, empty target, or with a colon.

    Columns: record_id, title, too_long, empty_target, with_colon.
    """
    pages = once_per_record(parsed_pages(page_records(spark, tables)).select(
        "record_id", "title", *rejected_link_counts(F.col("body"))))
    return pages.where((F.col("too_long") > 0) | (F.col("empty_target") > 0) | (F.col("with_colon") > 0))


def dump_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Load profile per dump file: rows, distinct blocks, rejected blocks by reason, pages, links, load times."""
    blocks = page_records(spark, tables)
    loads = blocks.groupBy("dump_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
    status = blocks_with_status(blocks)
    title = normalise_title(F.col("raw_title"))
    n_links = F.when(F.col("reason").isNull(),
                     F.size(distinct_links(link_targets(body_of("record")), title)))
    per_block = once_per_record(status.select("record_id", "dump_name", "reason", n_links.alias("links")))
    counts = per_block.groupBy("dump_name").agg(
        F.count(F.lit(1)).cast("long").alias("blocks"),
        F.count(F.when(F.col("reason") == "unterminated", 1)).cast("long").alias("unterminated"),
        F.count(F.when(F.col("reason") == "no_title", 1)).cast("long").alias("no_title"),
        F.count(F.when(F.col("reason") == "empty_title", 1)).cast("long").alias("empty_title"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("long").alias("pages"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("links"))
    return loads.join(counts, "dump_name").select(
        "dump_name", "rows", "blocks", "unterminated", "no_title", "empty_title", "pages", "links",
        "first_loaded", "last_loaded")
