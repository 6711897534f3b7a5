"""Every job against its reference SQL, run by DuckDB over the same tables.

Runs on the ``odd`` tables (nulls, repeated rows and keys) and on sf0.01.
"""

from __future__ import annotations

import pytest

from conftest import same_as_sql, tables_at
from linkrank.plans import dump_jobs, dump_rank, dump_sql, graph_reports, line_checks, link_changes, runs, runs_sql

JOBS = {
    "read_tagged_records": (dump_jobs.read_tagged_records, dump_sql.READ_TAGGED_RECORDS_SQL),
    "extract_pages": (dump_jobs.extract_pages, dump_sql.EXTRACT_PAGES_SQL),
    "extract_links": (dump_jobs.extract_links, dump_sql.EXTRACT_LINKS_SQL),
    "parse_dump": (dump_jobs.parse_dump, dump_sql.PARSE_DUMP_SQL),
    "build_link_graph": (dump_jobs.build_link_graph, dump_sql.BUILD_LINK_GRAPH_SQL),
    "calculate_n": (dump_jobs.calculate_n, dump_sql.CALCULATE_N_SQL),
    "inlinks": (dump_jobs.inlinks, dump_sql.INLINKS_SQL),
    "rank_dump": (dump_rank.rank_dump, dump_sql.RANK_DUMP_SQL),
    "rank_deep": (dump_rank.rank_deep, dump_sql.RANK_CUSTOM_SQL),
    "rank_snapshots": (dump_rank.rank_snapshots, dump_sql.RANK_SNAPSHOTS_SQL),
    "rank_contributions": (dump_rank.rank_contributions, dump_sql.RANK_CONTRIBUTIONS_SQL),
    "rank_mass_per_iteration": (dump_rank.rank_mass_per_iteration, dump_sql.RANK_MASS_PER_ITERATION_SQL),
    "rank_change_per_iteration": (dump_rank.rank_change_per_iteration, dump_sql.RANK_CHANGE_PER_ITERATION_SQL),
    "top_ranked_pages": (dump_rank.top_ranked_pages, dump_sql.TOP_RANKED_PAGES_SQL),
    "report_movers": (dump_rank.report_movers, dump_sql.REPORT_MOVERS_SQL),
    "rank_quantiles": (dump_rank.rank_quantiles, dump_sql.RANK_QUANTILES_SQL),
    "in_degree_histogram": (graph_reports.in_degree_histogram, dump_sql.IN_DEGREE_HISTOGRAM_SQL),
    "out_degree_histogram": (graph_reports.out_degree_histogram, dump_sql.OUT_DEGREE_HISTOGRAM_SQL),
    "top_cited_pages": (graph_reports.top_cited_pages, dump_sql.TOP_CITED_PAGES_SQL),
    "dangling_pages": (graph_reports.dangling_pages, dump_sql.DANGLING_PAGES_SQL),
    "orphan_pages": (graph_reports.orphan_pages, dump_sql.ORPHAN_PAGES_SQL),
    "wanted_pages": (graph_reports.wanted_pages, dump_sql.WANTED_PAGES_SQL),
    "reciprocal_links": (graph_reports.reciprocal_links, dump_sql.RECIPROCAL_LINKS_SQL),
    "namespace_summary": (graph_reports.namespace_summary, dump_sql.NAMESPACE_SUMMARY_SQL),
    "redirect_pages": (graph_reports.redirect_pages, dump_sql.REDIRECT_PAGES_SQL),
    "anchor_and_case_red_links": (graph_reports.anchor_and_case_red_links, dump_sql.ANCHOR_AND_CASE_RED_LINKS_SQL),
    "repeated_edges": (graph_reports.repeated_edges, dump_sql.REPEATED_EDGES_SQL),
    "page_link_stats": (graph_reports.page_link_stats, dump_sql.PAGE_LINK_STATS_SQL),
    "duplicate_title_records": (graph_reports.duplicate_title_records, dump_sql.DUPLICATE_TITLE_RECORDS_SQL),
    "invalid_records": (graph_reports.invalid_records, dump_sql.INVALID_RECORDS_SQL),
    "rejected_links": (graph_reports.rejected_links, dump_sql.REJECTED_LINKS_SQL),
    "dump_summary": (graph_reports.dump_summary, dump_sql.DUMP_SUMMARY_SQL),
    "link_history": (link_changes.link_history, dump_sql.LINK_HISTORY_SQL),
    "read_adjacency": (runs.read_adjacency, runs_sql.READ_ADJACENCY_SQL),
    "read_rank_state": (runs.read_rank_state, runs_sql.READ_RANK_STATE_SQL),
    "adjacency_out_degree": (runs.adjacency_out_degree, runs_sql.ADJACENCY_OUT_DEGREE_SQL),
    "merge_adjacency_runs": (runs.merge_adjacency_runs, runs_sql.MERGE_ADJACENCY_RUNS_SQL),
    "init_rank_state": (runs.init_rank_state, runs_sql.INIT_RANK_STATE_SQL),
    "rank_adjacency": (runs.rank_adjacency, runs_sql.RANK_ADJACENCY_SQL),
    "rank_iteration": (runs.rank_iteration, runs_sql.RANK_ITERATION_SQL),
    "sort_rank_report": (runs.sort_rank_report, runs_sql.SORT_RANK_REPORT_SQL),
    "resume_rank_state": (runs.resume_rank_state, runs_sql.RESUME_RANK_STATE_SQL),
    "latest_checkpoint_per_run": (runs.latest_checkpoint_per_run, runs_sql.LATEST_CHECKPOINT_PER_RUN_SQL),
    "count_line_check": (runs.count_line_check, runs_sql.COUNT_LINE_CHECK_SQL),
    "adjacency_line_issues": (line_checks.adjacency_line_issues, runs_sql.ADJACENCY_LINE_ISSUES_SQL),
    "rank_state_issues": (line_checks.rank_state_issues, runs_sql.RANK_STATE_ISSUES_SQL),
}

# Sums of many doubles depend on the order of summation in their last bits.
TOLERANT = {"rank_mass_per_iteration": 1e-9, "rank_change_per_iteration": 1e-9}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name):
    job, sql = JOBS[name]
    tables = tables_at("odd")
    same_as_sql(job(spark, tables), sql, tables, TOLERANT.get(name, 0.0))


def test_custom_defaults_equal_flagship(spark):
    tables = tables_at("sf0.01")
    custom = sorted(tuple(r) for r in dump_rank.rank_custom(spark, tables).collect())
    flagship = sorted(tuple(r) for r in dump_rank.rank_dump(spark, tables).collect())
    assert custom == flagship


@pytest.mark.parametrize("name", ["rank_dump", "build_link_graph", "rank_adjacency", "resume_rank_state"])
def test_flagship_jobs_at_sf001(spark, name):
    job, sql = JOBS[name]
    tables = tables_at("sf0.01")
    same_as_sql(job(spark, tables), sql, tables)
