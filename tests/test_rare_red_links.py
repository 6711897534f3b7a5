"""Red links that estimates and letter case make easy to miss."""

from __future__ import annotations

import unicodedata

from helpers import page, write_page_records
from pyspark.sql import functions as F

from linkrank.plans import approx, graph_reports


def test_few_red_links_among_many_pages_are_counted(spark, tmp_path):
    blocks = [page(f"P{i}", f"[[P{i + 1}]] [[P{i}]]" + (f" [[Red{i}]]" if i % 100 == 0 else "")) for i in range(4000)]
    row = approx.approx_distinct_link_targets(spark, write_page_records(spark, str(tmp_path), blocks, repeat_first=True)).first()
    # P4000 has no page either.
    assert (row["targets_estimate"], row["red_estimate"]) == (4000 + 40, 41)


def test_first_letters_follow_the_one_character_mapping(spark, tmp_path):
    letters = [chr(c) for c in range(0x1F80, 0x2000) if unicodedata.name(chr(c), "").startswith("GREEK SMALL") and len(chr(c).upper()) > 1]
    # Python's title case of these letters is the one-character capital, where there is one.
    capitals = {c: c.title() if len(c.title()) == 1 else c for c in letters}
    rows = spark.createDataFrame([(c + "x",) for c in [*letters, "é", "ß", "z"]], "t string")
    found = {r[0][0]: r[1][0] for r in rows.select("t", graph_reports._upper_first(F.col("t"))).collect()}
    assert found == capitals | {"é": "É", "ß": "ß", "z": "Z"}
    folder = write_page_records(spark, str(tmp_path), [page("ᾼx", ""), page("A", "[[ᾳx]]")])
    assert [tuple(r) for r in graph_reports.anchor_and_case_red_links(spark, folder).collect()] == [("ᾳx", "case", "ᾼx", 1)]
