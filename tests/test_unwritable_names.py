"""Titles with a tab or line break: in every result, and kept apart from the written lines."""

from __future__ import annotations

import pytest
from helpers import page, write_lines_table, write_page_records

from linkrank.plans import dump_jobs, dump_rank, runs

# Made-up titles that no text line can hold.
BROKEN = ["Tab\there", "Line\nbreak", "Return\r"]


@pytest.fixture(scope="module")
def dump(spark, tmp_path_factory):
    pages = [page(title, "[[Hub]]") for title in BROKEN] + [page("Hub", "[[Leaf]]"), page("Leaf", "")]
    return write_page_records(spark, str(tmp_path_factory.mktemp("dump")), pages + [page(f"P{i}", "[[Hub]]") for i in range(30)])


@pytest.mark.parametrize("job,folder", [("build_link_graph", "adjacency"), ("parse_dump", "adjacency"), ("inlinks", "inlinks")])
def test_link_lists_keep_every_page(spark, dump, out_dir, job, folder):
    rows = {r["title"] for r in getattr(dump_jobs, job)(spark, dump, out_dir).collect()}
    names = {title.replace(" ", "_") for title in BROKEN}
    assert names < rows and len(rows) == 35
    apart = {r["title"] for r in spark.read.parquet(f"{out_dir}/{folder}/_unwritable").collect()}
    # The list of pages that link to Hub names the broken titles too.
    assert apart == (names | {"Hub"} if job == "inlinks" else names)
    assert spark.read.text(f"{out_dir}/{folder}").count() == 35 - len(apart)


def test_dump_is_ranked_and_published(spark, dump, out_dir):
    assert {r["title"] for r in dump_rank.rank_dump(spark, dump, out_dir).collect()} == {"Hub"}
    outlinks = f"{out_dir}/results/{dump_rank.OUTLINK_FILE}"
    assert spark.read.text(outlinks).count() == 32
    apart = spark.read.parquet(f"{out_dir}/results/_unwritable/{dump_rank.OUTLINK_FILE}")
    assert {(r["title"], tuple(r["out_links"])) for r in apart.collect()} == {(t, ("Hub",)) for t in BROKEN}
    lines = dump_rank.export_results(spark, dump).where("file = 'outlink'").collect()
    assert sorted(r["position"] for r in lines) == list(range(1, 33))


def test_one_broken_title_stops_no_run(spark, tmp_path, out_dir):
    lines = [(i, "a", f"P{i}\tB\r") for i in range(20)] + [(20, "a", "B\r"), (21, "a", "B"), (22, "b", "X\tY"), (23, "b", "Y\tX")]
    lines += [(24 + i, "a", f"Q{i}\tB\rx") for i in range(8)] + [(40, "a", "B\rx")]
    tables = write_lines_table(spark, str(tmp_path), "adjacency_lines", lines, "line_id long, run_name string, line string")
    write_lines_table(spark, tables, "count_lines", [("b", "N=40")], "run_name string, line string")
    write_lines_table(spark, tables, "rank_states", [(i, run, 3, f"{line.partition(chr(9))[0]}\t0.5\tB\rx") for i, run, line in lines],
                      "line_id long, run_name string, iteration int, line string")
    reported = {(r["run_name"], r["title"]) for r in runs.rank_adjacency(spark, tables, out_dir).collect()}
    assert reported == {("a", "B"), ("a", "B\rx")}
    assert [r["title"] for r in spark.read.parquet(f"{out_dir}/reports/_unwritable").collect()] == ["B\rx"]
    apart = spark.read.parquet(f"{out_dir}/rank_state/_unwritable")
    broken = {"B\r", "B\rx"} | {f"Q{i}" for i in range(8)}
    assert {r["title"] for r in apart.collect()} == broken and apart.count() == 9 * 10
    written = spark.read.text(f"{out_dir}/rank_state")
    assert written.count() == 9 * (len(lines) - 10)
    assert runs.init_rank_state(spark, tables).count() == len(lines)
    assert runs.merge_adjacency_runs(spark, tables).count() == len(lines)
    assert runs.rank_iteration(spark, tables).count() == len(lines)
    assert runs.resume_rank_state(spark, tables).count() == len(lines)
    assert runs.sort_rank_report(spark, tables).count() > 0
