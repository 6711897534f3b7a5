"""Page and link extraction: from a tagged record to a title and its link targets.

All steps are narrow projections made of built-in string, regex and array
functions, so extraction runs in the scan stage, before any shuffle, and the
large record text never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import (
    LINK_RE,
    MAX_LINK_UNITS,
    link_inner,
    normalise_target,
    normalise_title,
    utf16_length_at_most,
)

# Where a colon rejects a link: a "[[" whose text up to the next "]" holds a
# colon. Only one bracket is consumed per hit, so overlapping starts count.
_COLON_LINK_START_RE = r"\[(?=\[[^\]:]*:[^\]]*\])"


def _locate_from(needle: str, record: str, after: Column) -> Column:
    """1-based position of ``needle`` in ``record`` at or after position ``after``; 0 when absent."""
    return F.call_function("locate", F.lit(needle), F.col(record), after)


def raw_title(record: str = "record") -> Column:
    """Text between the first ``<title>`` and the next ``</title>``; null when either is missing."""
    start = F.instr(F.col(record), "<title>")
    end = _locate_from("</title>", record, start + 7)
    found = (start > 0) & (end > 0)
    return F.when(found, F.substring(F.col(record), start + 7, end - start - 7))


def body(record: str = "record") -> Column:
    """Text after the first ``>`` that follows the first ``<text``, up to the first ``</text>``.

    Empty when any of the three is missing or the ``</text>`` comes first.
    The body is not decoded.
    """
    rec = F.col(record)
    open_at = F.instr(rec, "<text")
    gt_at = _locate_from(">", record, open_at + 5)
    close_at = F.instr(rec, "</text>")
    has_body = (open_at > 0) & (gt_at > 0) & (close_at > gt_at)
    return F.when(has_body, F.substring(rec, gt_at + 1, close_at - gt_at - 1)).otherwise(F.lit(""))


def extract_pages(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``title`` (normalised) and ``body``; drop records without a usable title.

    The title is decoded (``&amp;`` then ``&quot;``) and spaces become ``_``;
    nothing else is decoded, trimmed or case-folded. Other columns are kept.
    """
    return (
        records.withColumn("title", normalise_title(raw_title(record)))
        .where(F.col("title").isNotNull() & (F.col("title") != ""))
        .withColumn("body", body(record))
    )


def link_matches(body_col: Column) -> Column:
    """Every non-overlapping ``[[...]]`` match of the link pattern, left to right."""
    return F.regexp_extract_all(body_col, F.lit(LINK_RE), 0)


def targets_of(matches: Column, max_length: int = MAX_LINK_UNITS) -> Column:
    """Normalised targets of the matches that pass the length and emptiness rules, in order."""
    short = F.filter(matches, lambda m: utf16_length_at_most(m, max_length))
    targets = F.transform(short, lambda m: normalise_target(link_inner(m)))
    return F.filter(targets, lambda t: t != "")


def link_targets(body_col: Column, max_length: int = MAX_LINK_UNITS) -> Column:
    """Kept link targets of a body, in order, repeats and self-links included.

    ``max_length`` bounds a whole match, brackets and label included, in
    UTF-16 code units.
    """
    return targets_of(link_matches(body_col), max_length)


def distinct_links(targets: Column, title: Column) -> Column:
    """First occurrence of each target, in order, without the page's own title."""
    return F.array_remove(F.array_distinct(targets), title)


def parse_pages(pages: DataFrame, body_col: str = "body", title_col: str = "title") -> DataFrame:
    """Add ``links``: the ordered, de-duplicated targets of each page, red links included."""
    return pages.withColumn(
        "links", distinct_links(link_targets(F.col(body_col)), F.col(title_col))
    )


def number_targets(pages: DataFrame) -> DataFrame:
    """One row per element of ``targets``, with its 1-based ``position``."""
    keep = [c for c in pages.columns if c != "targets"]
    return pages.select(*keep, F.posexplode("targets").alias("position", "target")).withColumn("position", (F.col("position") + 1).cast("int"))


def rejected_link_counts(body_col: Column) -> list[Column]:
    """too_long, empty_target and with_colon counts for a body."""
    matches = link_matches(body_col)
    too_long = F.size(F.filter(matches, lambda m: ~utf16_length_at_most(m, MAX_LINK_UNITS)))
    short = F.filter(matches, lambda m: utf16_length_at_most(m, MAX_LINK_UNITS))
    empty = F.size(F.filter(short, lambda m: normalise_target(link_inner(m)) == ""))
    colon = F.size(F.regexp_extract_all(body_col, F.lit(_COLON_LINK_START_RE), 0))
    return [
        too_long.cast("long").alias("too_long"),
        empty.cast("long").alias("empty_target"),
        colon.cast("long").alias("with_colon"),
    ]


def is_redirect(body_col: Column) -> Column:
    """Body starts, after characters up to U+0020, with ``#REDIRECT`` in any letter case."""
    return F.regexp_like(body_col, F.lit(r"^[\x00-\x20]*(?i:#redirect)"))
