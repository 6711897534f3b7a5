"""Page and link rules on hand-made records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators.extract import extract_pages, link_targets, parse_pages
from linkrank.plans.dump import mentions
from linkrank.sources.dump import tagged_record

LINK_CASES = [
    ("[[A]]", ["A"]),
    ("[[A b|label]]", ["A_b"]),
    ("[[ A ]]", ["_A_"]),
    ("[[A\nb]]", ["A_b"]),
    ("[[A b]]", ["A b"]),
    ("[[\u0001A]]", ["A"]),
    ("[[a]] [[A#s]]", ["a", "A#s"]),
    ("[[Category:X]]", []),
    ("[[A|x: y]]", []),
    ("[[File:x.jpg|see [[B]] now]]", ["B"]),
    ("[[A|see [[B]]]]", ["A"]),
    ("[[[A]]]", ["[A"]),
    ("[[A]b]] [A]", []),
    ("[[]] [[|x]]", []),
    ("[[p.jpg]] [[../u]]", ["p.jpg", "../u"]),
    ("[[R&amp;D]]", ["R&D"]),
    ("[[&amp;quot;]]", ['"']),
    ("[[a&lt;b]]", ["a&lt;b"]),
    ("#REDIRECT [[A]]", ["A"]),
    ("&lt;!-- [[A]] --&gt;", ["A"]),
    ("[[" + "x" * 96 + "]]", ["x" * 96]),
    ("[[" + "x" * 97 + "]]", []),
    ("[[A|" + "x" * 95 + "]]", []),
    ("[[" + "\U0001F600" * 48 + "]]", ["\U0001F600" * 48]),
    ("[[" + "\U0001F600" * 49 + "]]", []),
]


@pytest.mark.parametrize("body,expected", LINK_CASES)
def test_link_rules(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(link_targets(F.col("body"))).first()[0] == expected


PAGE_CASES = [
    ('<title>A b</title><text x="1">t</text>', ("A_b", "t")),
    ('<title>A</title><text x="1" />', ("A", "")),
    ("<title>A</title>", ("A", "")),
    ("<title>A</title><text>one</text><text>two</text>", ("A", "one")),
    ("<title>A</title><text/><text>two</text>", ("A", "<text>two")),
    ("<title>Category:X</title><text>t</text>", ("Category:X", "t")),
    ("<title>&amp;quot;x&lt;</title>", ('"x&lt;', "")),
    ("<title>A<text>t</text>", None),
    ("<text>t</text>", None),
    ("<title></title><text>t</text>", None),
]


@pytest.mark.parametrize("content,expected", PAGE_CASES)
def test_page_rules(spark, content, expected):
    records = spark.createDataFrame([(1, f"<page>{content}</page>")], "record_id long, record string")
    rows = extract_pages(records).select("title", "body").collect()
    assert (tuple(rows[0]) if rows else None) == expected


def test_dedupe_keeps_first_and_drops_self(spark):
    pages = spark.createDataFrame([("A", "[[B]] [[A]] [[C]] [[B]] [[ A]]")], "title string, body string")
    assert parse_pages(pages).first()["links"] == ["B", "C", "_A"]


@pytest.mark.parametrize("block,expected", [
    ("  <page><title>A</title></page>\n", "<page><title>A</title></page>"),
    ("  <page><title>A</title></page>\n</mediawiki>", "<page><title>A</title></page>"),
    ("  <page><title>A</title>", None),
    ('<page id="1"><title>A</title></page>', None),
    ("<page>x<page>y</page>", "<page>y</page>"),
    ("</page><page>y</page>", "<page>y</page>"),
    ("no tags", None),
])
def test_tagged_record(spark, block, expected):
    df = spark.createDataFrame([(block,)], "xml string")
    assert df.select(tagged_record(F.col("xml"))).first()[0] == expected


def test_costly_texts_are_evaluated_once(spark):
    blocks = spark.createDataFrame([(1, "<page><title>A</title><text>[[ B\tc |label]]</text></page>")], "record_id long, xml string")
    rows = mentions(blocks)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", |, 1)") == 1
    assert not any("<page>" in line for line in plan.splitlines() if "Filter" in line)
    assert [r["target"] for r in rows.orderBy("k").collect()] == [None, "_B_c_"]
