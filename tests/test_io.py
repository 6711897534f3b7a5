"""Sources and sinks: round trips, split safety, compression, number text."""

from __future__ import annotations

import bz2
import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.functions.text import float_text
from linkrank.sources.dump import scan_dump_files
from linkrank.sources.text_files import (
    adjacency_line,
    count_value,
    parse_adjacency,
    parse_rank_state,
    rank_state_line,
    read_adjacency,
    read_rank_state,
    write_lines,
    write_single_file,
)

DUMP = (
    "<mediawiki>\n<siteinfo><sitename>Tiny</sitename></siteinfo>\n"
    "<page><title>Alpha</title><text>[[Beta]] x</text></page>\n"
    '<page id="9"><title>Fake</title></page>\n'
    "  <page><title>Beta</title><text>" + "y" * 3000 + "[[Alpha]]</text></page>\n"
    "  <page><title>Gamma</title><text>[[Alpha]]</text></page>\n</mediawiki>\n"
    "  <page><title>Cut</title><text>[[Alpha]]\n"
)
EXPECTED_RECORDS = [
    "<page><title>Alpha</title><text>[[Beta]] x</text></page>",
    "<page><title>Beta</title><text>" + "y" * 3000 + "[[Alpha]]</text></page>",
    "<page><title>Gamma</title><text>[[Alpha]]</text></page>",
]


def _scan(spark, path, split_bytes):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        return sorted(r["record"] for r in scan_dump_files(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


@pytest.mark.parametrize("split_bytes", [64, 333, 1000, 128 * 1024 * 1024])
def test_scan_is_split_safe(spark, tmp_path, split_bytes):
    path = tmp_path / "dump.xml"
    path.write_text(DUMP)
    assert _scan(spark, str(path), split_bytes) == sorted(EXPECTED_RECORDS)


def test_text_before_the_first_start_tag_is_no_record(spark, tmp_path):
    # Made-up headers that mention the end tag.
    (tmp_path / "a.xml").write_text("<mediawiki> see </page> tag\n" + "<page>1</page>\n" * 3)
    (tmp_path / "b.xml").write_text("</page><page>2</page> <page>cut")
    (tmp_path / "c.xml").write_text("<page>3</page>")
    (tmp_path / "d.xml").write_text("no record </page>")
    for split_bytes in (16, 40, 128 * 1024 * 1024):
        assert _scan(spark, str(tmp_path / "*.xml"), split_bytes) == ["<page>1</page>"] * 3 + ["<page>2</page>", "<page>3</page>"]


@pytest.mark.parametrize("opener,suffix", [(gzip.open, ".gz"), (bz2.open, ".bz2")])
def test_compressed_dumps(spark, tmp_path, opener, suffix):
    path = os.path.join(tmp_path, "dump.xml" + suffix)
    with opener(path, "wb") as f:
        f.write(DUMP.encode("utf-8"))
    assert _scan(spark, path, 256) == sorted(EXPECTED_RECORDS)
    names = {r["dump_name"] for r in scan_dump_files(spark, path).collect()}
    assert names == {"dump.xml"}


def test_adjacency_round_trip(spark, tmp_path):
    rows = [("A", ["B", "C", "B"]), ("B", []), ("C&D", ["A"]), ("!", ["A"])]
    df = spark.createDataFrame(rows, "title string, links array<string>")
    write_lines(df.select(adjacency_line(F.col("title"), F.col("links")).alias("line")), str(tmp_path / "adj"))
    back = {r["title"]: r["links"] for r in read_adjacency(spark, str(tmp_path / "adj")).collect()}
    assert back == dict(rows)
    lines = {line for p in (tmp_path / "adj").glob("part-*") for line in p.read_text().splitlines()}
    assert "B\t" in lines


def test_line_with_tab_is_refused(spark, tmp_path):
    df = spark.createDataFrame([("A\tB", ["C"])], "title string, links array<string>")
    with pytest.raises(Exception, match="tab or line break"):
        write_lines(df.select(adjacency_line(F.col("title"), F.col("links")).alias("line")), str(tmp_path / "adj"))


def test_rank_state_round_trip(spark, tmp_path):
    ranks = [0.02, 1e-4, 3.3333334e-5, float("inf"), 0.123456789]
    rows = [(f"P{i}", r, ["P0"] if i else []) for i, r in enumerate(ranks)]
    df = spark.createDataFrame(rows, "title string, rank double, links array<string>")
    write_lines(df.select(rank_state_line(F.col("title"), F.col("rank"), F.col("links")).alias("line")), str(tmp_path / "rs"))
    back = {r["title"]: (r["rank"], r["links"]) for r in read_rank_state(spark, str(tmp_path / "rs")).collect()}
    for title, rank, links in rows:
        assert back[title][0] == rank and back[title][1] == links


def _java_text(x: float) -> str:
    f = np.float32(x)
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0 or 1e-3 <= abs(float(f)) < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    mantissa, exponent = np.format_float_scientific(f, unique=True, trim="0").split("e")
    if mantissa.endswith("."):
        mantissa += "0"
    elif "." not in mantissa:
        mantissa += ".0"
    return f"{mantissa}E{int(exponent)}"


def test_float_text_is_shortest(spark):
    rng = np.random.default_rng(7)
    values = (rng.random(3000) * 10.0 ** rng.integers(-12, 12, 3000)).astype(np.float32).tolist()
    values += [1e-3, 1e7, 9999999.0, 44278888.0, 1.0, 0.1, 1e-4, 3.3333334e-5, float("inf")]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r[0] for r in df.select(float_text(F.col("v"))).collect()]
    assert got == [_java_text(v) for v in values]


def test_single_file_is_sorted(spark, tmp_path):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).select(
        "k", F.format_string("%05d", "k").alias("line")).repartition(7)
    path = write_single_file(df, [F.col("k").desc()], str(tmp_path), "out.txt")
    with open(path) as f:
        lines = f.read().splitlines()
    assert lines == [f"{k:05d}" for k in range(4999, -1, -1)]


def test_sink_helpers_round_trip(spark, tmp_path):
    from linkrank.sources.text_files import write_adjacency, write_rank_state

    adj = spark.createDataFrame([("A", ["B"]), ("B", [])], "title string, links array<string>")
    write_adjacency(adj, str(tmp_path / "adj"))
    assert {r["title"]: r["links"] for r in read_adjacency(spark, str(tmp_path / "adj")).collect()} == {"A": ["B"], "B": []}
    state = spark.createDataFrame([("A", 0.5, ["B"]), ("B", 0.25, [])], "title string, rank double, links array<string>")
    write_rank_state(state, str(tmp_path / "rs"))
    back = {r["title"]: (r["rank"], r["links"]) for r in read_rank_state(spark, str(tmp_path / "rs")).collect()}
    assert back == {"A": (0.5, ["B"]), "B": (0.25, [])}


@pytest.mark.parametrize("ending", ["\r", "\x85", "\u2028"])
def test_line_endings_inside_a_field_are_no_end(spark, ending):
    """Made-up lines that hold a character which some tools take for a line end."""
    lines = spark.createDataFrame([(f"A\t0.5{ending}",), (f"B\t0.5{ending}\tC",)], "line string")
    assert parse_rank_state(lines).count() == 0
    counts = spark.createDataFrame([(f"N=10{ending}",)], "line string")
    assert counts.select(count_value(F.col("line"))).first()[0] is None
    blank = spark.createDataFrame([(ending,), (f"A\tB {ending}",)], "line string")
    rows = {r["title"]: r["links"] for r in parse_adjacency(blank).collect()}
    assert rows == ({"A": ["B"]} if ending == "\r" else {ending: [], "A": [f"B {ending}"]})
