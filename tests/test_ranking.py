"""Ranking on hand-made dumps and graphs with values worked out by hand."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank import session
from linkrank.operators import graph, rank
from linkrank.plans.dump_rank import COUNT_FILE, ITER1_FILE, ITER8_FILE, OUTLINK_FILE
from linkrank.plans import dump, dump_jobs, dump_rank, runs
from helpers import page, write_lines_table, write_page_records

FIVE_PAGE_DUMP = [
    page("Alpha", "[[Beta Two|b]] [[C&amp;C]]\n[[Beta_Two]] [[Alpha]] [[Missing]] [[Category:X]]"),
    page("Beta Two", "[[File:x.jpg|see [[C&amp;C]] here]] [[alpha]]"),
    page("C&amp;C", "[[Alpha]] [[Delta]] [[Delta#History]]"),
    page("Delta", "[[Missing]]"),
    "  <page>\n    <title>Echo</title>\n    <revision><text xml:space=\"preserve\" /></revision>\n  </page>\n",
    "  <page>\n    <title>Truncated</title>\n    <revision><text>[[Alpha]]\n",
]


@pytest.fixture()
def five_pages(spark, tmp_path):
    return write_page_records(spark, str(tmp_path / "tables"), FIVE_PAGE_DUMP, repeat_first=True)


def test_five_page_graph(spark, five_pages, tmp_path):
    graph = {r["title"]: (r["out_links"], r["out_degree"])
             for r in dump_jobs.build_link_graph(spark, five_pages, str(tmp_path / "g")).collect()}
    assert graph == {
        "Alpha": (["Beta_Two", "C&C"], 2),
        "Beta_Two": (["C&C"], 1),
        "C&C": (["Alpha", "Delta"], 2),
        "Delta": ([], 0),
        "Echo": ([], 0),
    }
    inl = {r["title"]: r["in_links"] for r in dump_jobs.inlinks(spark, five_pages, str(tmp_path / "i")).collect()}
    assert inl == {"Alpha": ["C&C"], "Beta_Two": ["Alpha"], "C&C": ["Alpha", "Beta_Two"], "Delta": ["C&C"], "Echo": []}
    assert dump_jobs.calculate_n(spark, five_pages, str(tmp_path / "n")).first()["n"] == 5


def test_five_page_ranks(spark, five_pages, tmp_path):
    snaps = dump_rank.rank_snapshots(spark, five_pages, str(tmp_path / "s"))
    got = {(r["iteration"], r["title"]): r["rank"] for r in snaps.collect()}
    expected = {
        (1, "Alpha"): 0.115, (1, "Beta_Two"): 0.115, (1, "C&C"): 0.285, (1, "Delta"): 0.115, (1, "Echo"): 0.03,
        (2, "Alpha"): 0.151125, (2, "Beta_Two"): 0.078875, (2, "C&C"): 0.176625, (2, "Delta"): 0.151125,
        (8, "Alpha"): 0.084098589, (8, "Beta_Two"): 0.066556179, (8, "C&C"): 0.123671783,
        (8, "Delta"): 0.084098589, (8, "Echo"): 0.03,
    }
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-6), key
    sums = {t: sum(v for (i, _), v in got.items() if i == t) for t in (1, 2, 8)}
    assert math.isclose(sums[1], 0.66, rel_tol=1e-6) and math.isclose(sums[8], 0.388425139, rel_tol=1e-6)
    # 5/N = 1: nothing reaches the threshold.
    assert dump_rank.rank_dump(spark, five_pages, str(tmp_path / "d")).count() == 0


def test_published_files(spark, five_pages, tmp_path):
    out = str(tmp_path / "job")
    dump_rank.rank_dump(spark, five_pages, out)
    results = os.path.join(out, "results")
    assert sorted(n for n in os.listdir(results) if not n.startswith(".")) == [
        ITER1_FILE, ITER8_FILE, COUNT_FILE, OUTLINK_FILE]
    with open(os.path.join(results, OUTLINK_FILE)) as f:
        assert f.read().split("\n")[:5] == ["Alpha\tBeta_Two\tC&C", "Beta_Two\tC&C", "C&C\tAlpha\tDelta", "Delta\t", "Echo\t"]
    with open(os.path.join(results, COUNT_FILE)) as f:
        assert f.read().strip() == "N=5"
    with pytest.raises(FileExistsError):
        dump_rank.publish_results(dump_rank.rank_blocks(spark.read.parquet(five_pages + "/page_records.parquet")), out)


def _hub_dump():
    blocks = [page(f"L{i:02d}", "[[H]]") for i in range(1, 19)]
    return blocks + [page("H", "[[G]]"), page("G", "[[H]]")]


def test_hub_graph_reports(spark, tmp_path):
    tables = write_page_records(spark, str(tmp_path / "t"), _hub_dump())
    snaps = {(r["iteration"], r["title"]): r["rank"]
             for r in dump_rank.rank_snapshots(spark, tables, str(tmp_path / "s")).collect()}
    assert math.isclose(snaps[(1, "H")], 0.815, rel_tol=1e-6)
    assert math.isclose(snaps[(1, "G")], 0.05, rel_tol=1e-6)
    assert math.isclose(snaps[(8, "H")], 0.350834999, rel_tol=1e-6)
    assert math.isclose(snaps[(8, "G")], 0.514165001, rel_tol=1e-6)
    assert math.isclose(snaps[(8, "L07")], 0.0075, rel_tol=1e-6)
    for t in range(9):
        assert math.isclose(sum(v for (i, _), v in snaps.items() if i == t), 1.0, rel_tol=1e-5)
    out = str(tmp_path / "job")
    report = dump_rank.rank_dump(spark, tables, out).orderBy("iteration", F.col("rank").desc()).collect()
    assert [(r["iteration"], r["title"]) for r in report] == [(1, "H"), (8, "G"), (8, "H")]
    with open(os.path.join(out, "results", ITER8_FILE)) as f:
        lines = f.read().splitlines()
    assert [line.split("\t")[0] for line in lines] == ["G", "H"]
    assert lines[0].split("\t")[1] == repr(float(np.float32(snaps[(8, "G")])))[:len(lines[0].split("\t")[1])]


def test_merged_titles_count_edges_twice(spark, tmp_path):
    blocks = [page("A b", "[[X]]"), page("A_b", "[[X]] [[Y]]"), page("X", ""), page("Y", "")]
    tables = write_page_records(spark, str(tmp_path / "t"), blocks)
    graph = {r["title"]: r["out_links"] for r in dump_jobs.build_link_graph(spark, tables, str(tmp_path / "g")).collect()}
    assert graph["A_b"] == ["X", "X", "Y"]
    assert dump_jobs.calculate_n(spark, tables, str(tmp_path / "n")).first()["n"] == 3


def test_bang_title_is_ordinary(spark, tmp_path):
    tables = write_page_records(spark, str(tmp_path / "t"), [page("!", "[[A]] [[Gone]]"), page("A", "[[!]]")])
    graph = {r["title"]: r["out_links"] for r in dump_jobs.build_link_graph(spark, tables, str(tmp_path / "g")).collect()}
    assert graph == {"!": ["A"], "A": ["!"]}


def test_empty_dump(spark, tmp_path):
    tables = write_page_records(spark, str(tmp_path / "t"), ["<page><title>x"])
    assert dump_jobs.calculate_n(spark, tables, str(tmp_path / "n")).first()["n"] == 0
    assert dump_rank.rank_dump(spark, tables, str(tmp_path / "d")).count() == 0


def _adjacency_tables(spark, folder, lines, counts):
    write_lines_table(spark, folder, "adjacency_lines", [(i, "run", line) for i, line in enumerate(lines)],
                      "line_id long, run_name string, line string")
    write_lines_table(spark, folder, "count_lines", [("run", c) for c in counts], "run_name string, line string")
    return folder


@pytest.mark.parametrize("counts,a,b", [([], 0.075, 0.2875), (["N=10"], 0.015, 0.0575), (["N=x"], 0.075, 0.2875)])
def test_adjacency_red_links_lose_rank(spark, tmp_path, counts, a, b):
    tables = _adjacency_tables(spark, str(tmp_path / "t"), ["A\tB\tGone", "B\t"], counts)
    out = str(tmp_path / "o")
    runs.rank_adjacency(spark, tables, out)
    state = spark.read.parquet(f"{out}/state/iteration=1").collect()
    got = {r["title"]: r["rank"] for r in state}
    assert set(got) == {"A", "B"}
    assert math.isclose(got["A"], a, rel_tol=1e-6) and math.isclose(got["B"], b, rel_tol=1e-6)


def test_adjacency_line_forms(spark, tmp_path):
    tables = _adjacency_tables(spark, str(tmp_path / "t"), ["A", "B\tC\t\tD ", "   ", "C\tB\tB\tC"], [])
    rows = {r["title"]: r["links"] for r in runs.read_adjacency(spark, tables).collect()}
    assert rows == {"A": [], "B": ["C", "D"], "C": ["B", "B", "C"]}
    degrees = {r["title"]: (r["out_degree"], r["red_links"]) for r in runs.adjacency_out_degree(spark, tables).collect()}
    assert degrees == {"A": (0, 0), "B": (2, 1), "C": (3, 0)}


def test_report_threshold_is_float32(spark, tmp_path):
    limit = float(np.float32(5.0 / 20))
    below = float(np.nextafter(np.float32(limit), np.float32(0)))
    lines = [f"P{i}\t{0.01 if i > 1 else (limit if i == 0 else below)}" for i in range(20)]
    write_lines_table(spark, str(tmp_path / "t"), "rank_states",
                      [(i, "ck", 0, line) for i, line in enumerate(lines)],
                      "line_id long, run_name string, iteration int, line string")
    write_lines_table(spark, str(tmp_path / "t"), "count_lines", [("ck", "N=20")], "run_name string, line string")
    rows = runs.sort_rank_report(spark, str(tmp_path / "t"), str(tmp_path / "o")).collect()
    assert [r["title"] for r in rows] == ["P0"]


def test_export_results_equals_published_files(spark, tmp_path):
    tables = write_page_records(spark, str(tmp_path / "t"), _hub_dump())
    out = str(tmp_path / "job")
    rows = dump_rank.export_results(spark, tables, out).collect()
    names = {"outlink": OUTLINK_FILE, "n": COUNT_FILE,
             "iter1": ITER1_FILE, "iter8": ITER8_FILE}
    for key, name in names.items():
        with open(os.path.join(out, "results", name)) as f:
            lines = f.read().splitlines()
        got = [r["line"] for r in sorted((r for r in rows if r["file"] == key), key=lambda r: r["position"])]
        assert got == lines, key
        assert [r["position"] for r in rows if r["file"] == key] and sorted(
            r["position"] for r in rows if r["file"] == key) == list(range(1, len(lines) + 1))
    assert [r["line"] for r in rows if r["file"] == "n"] == ["N=20"]


def test_quarantine_keeps_rejected_blocks_unchanged(spark, tmp_path):
    from linkrank.plans import graph_reports

    # Made-up broken blocks: one cut short, one without a title, one with an empty title.
    broken = ["  <page>\n    <title>Cut</title>\n    <text>[[A]]", "<page><text>[[A]]</text></page>\n",
              "<page><title></title><text>x</text></page>"]
    tables = write_page_records(spark, str(tmp_path / "t"), [page("A", "[[Cut]]"), *broken], repeat_first=True)
    out = str(tmp_path / "q")
    reasons = {r["record_id"]: r["reason"] for r in graph_reports.invalid_records(spark, tables, out).collect()}
    assert reasons == {2: "unterminated", 3: "no_title", 4: "empty_title"}
    kept = {r["record_id"]: r["xml"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == {2: broken[0], 3: broken[1], 4: broken[2]}


def test_rerun_resumes_from_saved_iterations(spark, five_pages, tmp_path):
    first = str(tmp_path / "s")
    one = sorted(tuple(r) for r in dump_rank.rank_snapshots(spark, five_pages, first).collect())
    again = sorted(tuple(r) for r in dump_rank.rank_snapshots(spark, five_pages, first).collect())
    assert one == again


def test_a_job_stopped_during_a_write_resumes(spark, five_pages, tmp_path, monkeypatch):
    want = sorted(tuple(r) for r in dump_rank.rank_snapshots(spark, five_pages, str(tmp_path / "whole")).collect())
    written = []

    def stop_in_the_fourth(spark, path, write):
        written.append(path)
        if len(written) == 4:
            os.makedirs(os.path.join(os.path.dirname(path), "_attempt-stopped", "_temporary"))
            raise KeyboardInterrupt
        publish(spark, path, write)

    publish = session.publish_whole
    monkeypatch.setattr(session, "publish_whole", stop_in_the_fourth)
    with pytest.raises(KeyboardInterrupt):
        dump_rank.rank_snapshots(spark, five_pages, str(tmp_path / "stopped"))
    again = sorted(tuple(r) for r in dump_rank.rank_snapshots(spark, five_pages, str(tmp_path / "stopped")).collect())
    assert again == want and len(written) == len(set(written)) + 1


def test_hot_sources_are_dealt_over_slices(spark):
    titles = ["Hub", *(f"P{i:03d}" for i in range(300))]
    pairs = [("Hub", t) for t in titles[1:]] + [(t, "Hub") for t in titles[1:4]] + [("P000", "P001")]
    vertices = spark.createDataFrame([(t,) for t in titles], "title string")
    clean = graph.graph_from_pairs(vertices, spark.createDataFrame(pairs, "src string, dst string"))
    state = rank.initial_state(graph.out_degrees(clean).withColumn("n", F.lit(len(titles))))

    def ranks(edges):
        return sorted((r["title"], r["rank"]) for r in rank.iterate(state, edges, 3)[-1].collect())

    sliced = rank.prepare_edges(clean.edges, size=20)
    sizes = [r["count"] for r in sliced.where("src = 'Hub'").groupBy("slice").count().collect()]
    assert len(sizes) == 15 and max(sizes) < 60
    whole = rank.prepare_edges(clean.edges)
    assert whole.where("slice > 0").count() == 0
    got, want = ranks(sliced), ranks(whole)
    assert [t for t, _ in got] == sorted(titles)
    assert np.allclose([r for _, r in got], [r for _, r in want], rtol=1e-12)


def test_saved_steps_of_other_input_are_refused(spark, five_pages, tmp_path):
    out = str(tmp_path / "s")
    dump_rank.rank_snapshots(spark, five_pages, out)
    other = write_page_records(spark, str(tmp_path / "other"), _hub_dump())
    with pytest.raises(ValueError, match="other input"):
        dump_rank.rank_snapshots(spark, other, out)


def test_adjacency_ranking_stopped_between_outputs_continues(spark, tmp_path, monkeypatch):
    tables = _adjacency_tables(spark, str(tmp_path / "t"), ["A\tB\tC", "B\tA", "C\tA"], [])
    out = str(tmp_path / "o")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(runs, "_write_states", stop)
        with pytest.raises(KeyboardInterrupt):
            runs.rank_adjacency(spark, tables, out, factor=1.0)
    got = sorted(tuple(r) for r in runs.rank_adjacency(spark, tables, out, factor=1.0).collect())
    assert got == sorted(tuple(r) for r in runs.rank_adjacency(spark, tables, str(tmp_path / "whole"), factor=1.0).collect())
    assert got and spark.read.text(f"{out}/rank_state").count() == 27


def test_files_rank_like_tables(spark, tmp_path):
    tables = write_page_records(spark, str(tmp_path / "t"), _hub_dump())
    dump = tmp_path / "dump.xml"
    dump.write_text("<mediawiki>\n" + "".join(_hub_dump()) + "</mediawiki>\n")
    want = sorted(tuple(r) for r in dump_rank.rank_dump(spark, tables, str(tmp_path / "d")).collect())
    got = dump_rank.rank_dump_files(spark, str(dump), str(tmp_path / "f"))
    assert want and sorted(tuple(r) for r in got.collect()) == want

    lines = ["A\tB\tC", "B\tA", "C\tA", "D\t"]
    (tmp_path / "adjacency.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "count.txt").write_text("N=9\n")
    for counts, count_file in (["N=9"], str(tmp_path / "count.txt")), ([], None):
        table = _adjacency_tables(spark, str(tmp_path / f"a{len(counts)}"), lines, counts)
        want = runs.rank_adjacency(spark, table, factor=1.0).drop("run_name")
        got = runs.rank_adjacency_files(spark, str(tmp_path / "adjacency.txt"), count_file, factor=1.0)
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


@pytest.mark.parametrize("stop_after", [0, 1, 7])
def test_a_restarted_ranking_ends_like_a_whole_one(spark, tmp_path, stop_after):
    tables = write_page_records(spark, str(tmp_path / "t"), _hub_dump())
    want = sorted(tuple(r) for r in dump_rank.rank_dump(spark, tables, str(tmp_path / "whole")).collect())
    out = str(tmp_path / "o")
    dump_rank.save_ranks(spark, tables, out, stop_after)
    saved = [os.path.join(out, "state", f"iteration={t}", "_SUCCESS") for t in range(9)]
    assert [os.path.exists(f) for f in saved] == [t <= stop_after for t in range(9)]
    written = [os.stat(f).st_mtime_ns for f in saved[:stop_after + 1]]
    assert sorted(tuple(r) for r in dump_rank.rank_dump(spark, tables, out).collect()) == want != []
    assert [os.stat(f).st_mtime_ns for f in saved[:stop_after + 1]] == written
    for name in (OUTLINK_FILE, COUNT_FILE, ITER1_FILE, ITER8_FILE):
        assert open(os.path.join(out, "results", name)).read() == open(tmp_path / "whole" / "results" / name).read()


def test_runs_in_folders_rank_like_tables(spark, tmp_path):
    lines = {"007": ["A\tB\tC", "B\tA", "C\tA"], "run b/ü": ["A\tB", "B\tA\tA", "D"], "none": ["X\tY", "Y"]}
    rows = [(run, line) for run, own in lines.items() for line in own]
    spark.createDataFrame(rows, "run_name string, line string").write.partitionBy("run_name").text(str(tmp_path / "adjacency"))
    counts = [("007", "N=9\nN=50"), ("run b/ü", "none\nN=2")]
    spark.createDataFrame(counts, "run_name string, line string").write.partitionBy("run_name").text(str(tmp_path / "counts"))
    found = {}
    for r in runs.rank_run_files(spark, str(tmp_path / "adjacency"), str(tmp_path / "counts"), factor=1.0).collect():
        found.setdefault(r["run_name"], set()).add((r["iteration"], r["title"], r["rank"]))
    for (run, own), recorded in zip(lines.items(), (["N=9"], [], [])):
        table = _adjacency_tables(spark, str(tmp_path / str(len(own)) / str(len(recorded)) / run[:3]), own, recorded)
        assert found[run] == {(r["iteration"], r["title"], r["rank"]) for r in runs.rank_adjacency(spark, table, factor=1.0).collect()}


def test_edges_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(title):
        computed.add(1)
        return title

    rows = spark.createDataFrame([(f"P{i % 7}", f"P{i}", 1) for i in range(40)], "src string, dst string, mult long")
    edges = rank.prepare_edges(rows.withColumn("src", F.udf(seen, "string")("src")), size=5)
    assert edges.count() == 40 and edges.where("slice > 0").count() > 0
    assert computed.value == 40


def test_steps_move_numbers_not_titles(spark):
    pages = spark.createDataFrame([(run, t, 1, 2) for run in ("a", "b") for t in ("X", "Y")], "run string, title string, out_degree long, n long")
    edges = spark.createDataFrame([("a", "X", "Y", 1), ("a", "Y", "X", 1), ("b", "X", "Y", 1), ("b", "Y", "X", 1)], "run string, src string, dst string, mult long")
    state = rank.number_pages(rank.initial_state(pages, ["run"]), ["run"]).withColumn("last_slice", F.lit(0)).localCheckpoint()
    numbered = rank.number_edges(rank.prepare_edges(edges, ["run"]), state, ["run"])
    assert dict(numbered.dtypes) == {"src": "bigint", "slice": "int", "dst": "bigint", "mult": "bigint"}
    # No edge leads from one run to the other, though their titles are the same.
    run_of = {r["id"]: r["run"] for r in state.collect()}
    links = numbered.collect()
    assert len(run_of) == len(links) == 4 and all(run_of[r["src"]] == run_of[r["dst"]] and r["src"] != r["dst"] for r in links)
