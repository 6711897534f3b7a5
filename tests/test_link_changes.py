"""Link histories of small made-up pages."""

from __future__ import annotations

from helpers import page, write_page_records

from linkrank.operators.ordering import with_next
from linkrank.plans import link_changes


def test_links_that_come_back_have_a_row_for_each_stay(spark, tmp_path):
    def version(body: str, time: str) -> str:
        return page("A", body).replace("<revision>", f"<revision><timestamp>{time}</timestamp>")

    blocks = [version("[[B]] [[C]]", "3"), version("[[B]] [[B]]", "1"), version("[[C]]", "2"), version("[[Lost]]", "4"), version("[[C]] [[A]]", "4"),
              page("A", "[[No_time]]"), version("[[B]]", "5")]
    found = link_changes.link_history(spark, write_page_records(spark, str(tmp_path), blocks, repeat_first=True))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("A", "B", "1", "2"), ("A", "B", "3", "4"), ("A", "B", "5", None), ("A", "C", "2", "5")]


def test_the_next_row_is_found_across_ranges(spark):
    rows = [(g, i, i * i) for g in ("a", "b", "c") for i in range({"a": 1, "b": 200, "c": 3}[g])]
    found = with_next(spark.createDataFrame(rows, "g string, i long, v long").repartition(5), "i", "v", "after", ("g",)).collect()
    assert sorted(tuple(r) for r in found if r["after"] is not None) == [(g, i, v, (i + 1) ** 2) for g, i, v in rows if (g, i + 1, (i + 1) ** 2) in rows]
    assert len(found) == len(rows)
