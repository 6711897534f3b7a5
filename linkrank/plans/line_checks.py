"""Checks of the line files earlier runs left: lines the readers repair or that would skew ranks.

Each check yields one row per (line, issue) so a file can be cleaned up
before it is ranked or resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import is_blank, strip_controls
from linkrank.plans.runs import adjacency_lines, rank_state_lines, read_rank_state
from linkrank.sources.text_files import after_first_tab


def _issue_rows(df: DataFrame, keys: list[str], flags: dict[str, F.Column]) -> DataFrame:
    """One row per true flag: keys..., issue."""
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]), lambda x: x.isNotNull())
    return df.select(*keys, F.explode(issues).alias("issue"))


def adjacency_line_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacency lines that readers repair or that change ranks, one row per issue.

    Issues: blank_line, no_tab, blank_token, padded_token, self_link,
    repeated_link, repeated_title. Columns: line_id, run_name, issue.
    """
    lines = adjacency_lines(spark, tables)
    blank = is_blank(F.col("line"))
    rest = after_first_tab(F.col("line"))
    pieces = F.coalesce(F.split(rest, "\t"), F.array().cast("array<string>"))
    stripped = F.transform(pieces, lambda p: strip_controls(p))
    kept = F.filter(stripped, lambda p: p != "")
    title = F.substring_index(F.col("line"), "\t", 1)
    described = lines.select(
        "line_id", "run_name", blank.alias("blank"), title.alias("title"),
        rest.isNull().alias("no_tab"),
        ((F.size(pieces) > 1) & F.exists(stripped, lambda p: p == "")).alias("blank_token"),
        F.exists(F.arrays_zip(pieces.alias("raw"), stripped.alias("clean")),
                 lambda z: z["clean"] != z["raw"]).alias("padded_token"),
        F.array_contains(kept, title).alias("self_link"),
        (F.size(F.array_distinct(kept)) < F.size(kept)).alias("repeated_link"),
    )
    titled = described.where(~F.col("blank"))
    repeated = titled.groupBy("run_name", "title").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)
    flagged = described.join(repeated.select("run_name", "title", F.lit(True).alias("repeated_title")),
                             ["run_name", "title"], "left")
    not_blank = ~F.col("blank")
    return _issue_rows(flagged, ["line_id", "run_name"], {
        "blank_line": F.col("blank"),
        "no_tab": not_blank & F.col("no_tab"),
        "blank_token": not_blank & F.col("blank_token"),
        "padded_token": not_blank & F.col("padded_token"),
        "self_link": not_blank & F.col("self_link"),
        "repeated_link": not_blank & F.col("repeated_link"),
        "repeated_title": not_blank & F.coalesce(F.col("repeated_title"), F.lit(False)),
    })


def rank_state_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Saved rank-state lines that cannot be parsed or would corrupt a resumed run.

    Issues: no_rank, non_finite, negative, repeated_title, foreign_link,
    self_link. Columns: line_id, run_name, iteration, issue.
    """
    keys = ["run_name", "iteration"]
    lines = rank_state_lines(spark, tables)
    parsed = read_rank_state(spark, tables)
    unparsed = lines.join(parsed.select("line_id"), "line_id", "left_anti").select(
        "line_id", "run_name", "iteration", F.lit("no_rank").alias("issue"))
    titles = parsed.groupBy(*keys, "title").agg(F.count(F.lit(1)).alias("lines"))
    repeated = titles.where(F.col("lines") > 1).select(*keys, "title", F.lit(True).alias("repeated_title"))
    mentions = parsed.select("line_id", *keys, F.explode("links").alias("link")).distinct()
    known = titles.select(*keys, F.col("title").alias("link"), F.lit(True).alias("known"))
    foreign = mentions.join(known, [*keys, "link"], "left").where(F.col("known").isNull()).select(
        "line_id").distinct().withColumn("foreign_link", F.lit(True))
    flagged = parsed.join(repeated, [*keys, "title"], "left").join(foreign, "line_id", "left")
    rank = F.col("rank")
    issues = _issue_rows(flagged, ["line_id", "run_name", "iteration"], {
        "non_finite": F.isnan(rank) | (F.abs(rank) == F.lit(float("inf"))),
        "negative": ~F.isnan(rank) & (rank < 0),
        "repeated_title": F.coalesce(F.col("repeated_title"), F.lit(False)),
        "foreign_link": F.coalesce(F.col("foreign_link"), F.lit(False)),
        "self_link": F.array_contains(F.col("links"), F.col("title")),
    })
    return unparsed.unionByName(issues).select("line_id", "run_name", F.col("iteration").cast("int"), "issue")
