"""Quick answers about the dump, each from one scan and without building the link graph.

The page count uses a HyperLogLog++ sketch (``approx_count_distinct``): each
task folds its rows into a fixed-size sketch and only the sketches are merged,
so the cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.dump import mentions, page_records, usable_pages

# Relative standard deviation of the sketch (2^14 registers).
SKETCH_RSD = 0.01


def approx_page_count(spark: SparkSession, tables: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated number of distinct page titles; repeated blocks and titles do not inflate it.

    Column: n_estimate.
    """
    titles = usable_pages(page_records(spark, tables)).select("title")
    return titles.agg(F.approx_count_distinct("title", rsd).cast("double").alias("n_estimate"))


def approx_distinct_link_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct link targets, and how many of them name no page, from one scan and one grouping by name.

    Few red links among many pages would drown in the error of sketches, so names are counted; each
    task first reduces its rows to distinct names. Columns: targets_estimate, red_estimate.
    """
    is_page = F.col("k") == 0
    table = mentions(page_records(spark, tables)).where(is_page | (F.col("target") != F.col("title")))
    names = table.groupBy(F.when(is_page, F.col("title")).otherwise(F.col("target")).alias("name")).agg(
        F.max(is_page).alias("page"), F.max(~is_page).alias("linked"))
    return names.where("linked").agg(
        F.count(F.lit(1)).cast("double").alias("targets_estimate"), F.count_if(~F.col("page")).cast("double").alias("red_estimate"))


def approx_top_cited_pages(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The most cited pages from one scan, without building the graph or its lists.

    Mentions are counted per target with a map-side partial count (a copy of
    a block counts once), and the same grouping sees whether the target is a
    page's title; the ``k`` largest are kept. Counts are exact, so they
    are within any error bound. Columns: title, in_degree_estimate.
    """
    table = mentions(page_records(spark, tables))
    is_page = F.col("k") == 0
    named = table.where(is_page | (F.col("target") != F.col("title"))).select(
        F.when(is_page, F.col("title")).otherwise(F.col("target")).alias("title"), is_page.alias("is_page"),
        F.when(~is_page, F.col("record_id")).alias("citing"))
    cited = named.groupBy("title").agg(F.count_distinct("citing").alias("cited"), F.max("is_page").alias("is_page"))
    return cited.where(F.col("is_page") & (F.col("cited") > 0)).orderBy(F.col("cited").desc(), F.col("title")).limit(k).select(
        "title", F.col("cited").cast("double").alias("in_degree_estimate"))
