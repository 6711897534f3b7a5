"""Jobs over the files earlier ranking runs left behind.

* adjacency files (``adjacency_lines``): ``title<TAB>link<TAB>...`` per line;
* saved iterations (``rank_states``): ``title<TAB>rank<TAB>link...`` per line;
* count files (``count_lines``): ``N=<count>``, one per run, often stale.

Every run is an independent graph. All runs are processed together by the
same Spark jobs, keyed by ``run_name`` (and ``iteration`` for saved states),
never one run at a time from a driver loop. Pages that no text line can hold,
because a name has a tab or line break, are in every result; of the written
lines they are kept apart, in a table ``_unwritable``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numeric import DAMPING, ITERATIONS, REPORT_FACTOR, f32, reported, threshold
from linkrank.operators.graph import Graph, drop_red_links
from linkrank.operators.ordering import rank_order, with_positions
from linkrank.operators.rank import initial_state, iterate, prepare_edges, report, snapshots
from linkrank.session import cut_lineage, job_folder, publish_once
from linkrank.sources.text_files import (
    breaks_lines,
    count_value,
    parse_adjacency,
    parse_rank_state,
    rank_state_line,
    report_line,
    set_aside,
    write_adjacency,
    write_lines,
    write_rank_state,
)
from linkrank.sources.text_files import read_adjacency as read_adjacency_files

RUN = ("run_name",)
RUN_ITERATION = ("run_name", "iteration")


def adjacency_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/adjacency_lines.parquet").select("line_id", "run_name", "line")


def rank_state_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/rank_states.parquet").select("line_id", "run_name", "iteration", "line")


def recorded_counts(spark: SparkSession, tables: str) -> DataFrame:
    """(run_name, recorded): the count of each well-formed ``N=<digits>`` line; null otherwise."""
    lines = spark.read.parquet(f"{tables}/count_lines.parquet").select("run_name", "line")
    return lines.select("run_name", count_value(F.col("line")).alias("recorded"))


def merged_lists(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per (keys..., title): links of all its lines concatenated and sorted.

    Only for jobs that write or return lists; ranking counts the links row by row.
    """
    return lines.groupBy(*keys, "title").agg(F.sort_array(F.flatten(F.collect_list("links"))).alias("links"))


def run_graph(lines: DataFrame, keys: tuple[str, ...]) -> tuple[Graph, DataFrame]:
    """Graph of parsed lines and each page's out-degree (every link occurrence counts).

    Returns the graph, whose edges keep only targets that are titles of the
    same run, and ``(keys..., title, out_degree)``. Where lines carry a
    ``rank``, each page keeps the largest of its lines.
    """
    rank = [F.max("rank").alias("rank")] if "rank" in lines.columns else []
    pages = lines.groupBy(*keys, "title").agg(F.sum(F.size("links")).cast("long").alias("out_degree"), *rank)
    mentions = lines.select(*keys, F.col("title").alias("src"), F.explode("links").alias("dst"))
    edges = mentions.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    return drop_red_links(Graph(pages.select(*keys, "title"), edges, keys)), pages


def counted_graph(lines: DataFrame, counts: DataFrame, keys: tuple[str, ...]) -> tuple[Graph, DataFrame]:
    """``run_graph`` with each run's page count ``n`` beside its pages."""
    graph, pages = run_graph(lines, keys)
    return graph, pages.join(page_counts(pages, counts, keys), list(keys))


def page_counts(pages: DataFrame, counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(keys..., n): the run's recorded count when it is positive, else its number of titles."""
    titles = pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("titles"))
    recorded = counts.where(F.col("recorded") > 0)
    return titles.join(recorded, "run_name", "left").select(
        *keys, F.coalesce("recorded", "titles").cast("long").alias("n"))


# -- readers -----------------------------------------------------------------------------


def read_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacency lines parsed: title before the first tab, stripped non-empty links after it.

    Blank lines give no row. Columns: line_id, run_name, title, links.
    """
    return parse_adjacency(adjacency_lines(spark, tables)).select("line_id", "run_name", "title", "links")


def read_rank_state(spark: SparkSession, tables: str) -> DataFrame:
    """Saved rank-state lines parsed; lines without a numeric rank give no row.

    Columns: line_id, run_name, iteration, title, rank, links.
    """
    return parse_rank_state(rank_state_lines(spark, tables)).select(
        "line_id", "run_name", "iteration", "title", "rank", "links")


# -- adjacency runs ----------------------------------------------------------------------


def adjacency_out_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and page: link occurrences the ranker divides by, and how many name no page.

    Columns: run_name, title, out_degree, red_links.
    """
    graph, degrees = run_graph(read_adjacency(spark, tables), RUN)
    kept = graph.edges.groupBy("run_name", F.col("src").alias("title")).agg(F.sum("mult").alias("kept"))
    return degrees.join(kept, ["run_name", "title"], "left").select(
        "run_name", "title", "out_degree",
        (F.col("out_degree") - F.coalesce("kept", F.lit(0))).cast("long").alias("red_links"))


def merge_adjacency_runs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """All runs' adjacency merged into one graph; writes the merged adjacency file.

    Columns: title, links (sorted, repeats kept), n_lines, n_runs.
    """
    lists = read_adjacency(spark, tables)
    merged = lists.groupBy("title").agg(
        F.sort_array(F.flatten(F.collect_list("links"))).alias("links"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_distinct("run_name").cast("long").alias("n_runs"))
    out = out or job_folder(spark, "merge_adjacency_runs")
    merged.write.mode("errorifexists").parquet(f"{out}/merged")
    saved = spark.read.parquet(f"{out}/merged")
    write_adjacency(saved, f"{out}/adjacency", strict=False)
    return saved


def init_rank_state(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Iteration 0 of every adjacency run: rank f32(1/N) and the page's merged links.

    Writes rank-state lines per run. Columns: run_name, title, rank, links.
    """
    lines = cut_lineage(read_adjacency(spark, tables))
    _, pages = counted_graph(lines, recorded_counts(spark, tables), RUN)
    state = initial_state(pages, RUN).join(merged_lists(lines, RUN), ["run_name", "title"]).select("run_name", "title", "rank", "links")
    out = out or job_folder(spark, "init_rank_state")
    state.write.mode("errorifexists").parquet(f"{out}/state")
    saved = spark.read.parquet(f"{out}/state")
    write_rank_state(saved, f"{out}/lines", partition_by=("run_name",), strict=False)
    return saved


def _write_reports(reports: DataFrame, keys: tuple[str, ...], path: str) -> None:
    """One report file per key group: ``title<TAB>rank`` lines, highest rank first, ties by title."""
    lines = (
        reports.repartition(*keys)
        .sortWithinPartitions(*keys, *rank_order())
        .select(*keys, report_line(F.col("title"), F.col("rank"), strict=False).alias("line"))
    )

    def write(folder: str) -> None:
        write_lines(lines, folder, partition_by=keys)
        set_aside(reports.where(breaks_lines(F.col("title"))), folder)

    publish_once(reports.sparkSession, path, write)


def _write_states(states: DataFrame, parsed: DataFrame, keys: tuple[str, ...], path: str) -> None:
    """Rank-state lines of every saved step, with the merged links of the ``parsed`` lines.

    Pages that no line can hold are looked for in ``parsed``, so only theirs are joined a second time.
    """
    page = [*RUN, "title"]
    lines = states.join(merged_lists(parsed, RUN), page).select(
        *keys, rank_state_line(F.col("title"), F.col("rank"), F.col("links"), strict=False).alias("line"))
    broken = parsed.where(breaks_lines(F.col("title"), F.col("links"))).select(*page).distinct()

    def write(folder: str) -> None:
        write_lines(lines, folder, partition_by=keys)
        if not broken.isEmpty():
            set_aside(states.join(merged_lists(parsed.join(broken, page, "left_semi"), RUN), page), folder)

    publish_once(states.sparkSession, path, write)


def rank_adjacency(spark: SparkSession, tables: str, out: str | None = None, iterations: int = ITERATIONS,
                   damping: float = DAMPING, factor: float = REPORT_FACTOR) -> DataFrame:
    """Rank every adjacency run on its own and report iterations 1 and 8.

    N is the run's count line when well formed and positive, else its number
    of pages. Out-degree counts every link occurrence; shares to pages outside
    the run are lost. Writes the per-run report files and every iteration's
    rank state; a stopped job continues when run again with the same ``out``.
    Columns: run_name, iteration, title, rank.
    """
    return _rank_runs(read_adjacency(spark, tables), recorded_counts(spark, tables),
                      out or job_folder(spark, "rank_adjacency"), iterations, damping, factor)


def rank_adjacency_files(spark: SparkSession, path: str, count_path: str | None = None, out: str | None = None,
                         iterations: int = ITERATIONS, damping: float = DAMPING,
                         factor: float = REPORT_FACTOR) -> DataFrame:
    """``rank_adjacency`` for adjacency text files that hold one graph, and its ``N=`` file if there is one.

    Columns: iteration, title, rank.
    """
    run = F.lit("files").alias("run_name")
    lines = read_adjacency_files(spark, path).select(run, "title", "links")
    counts = spark.range(0).select(run, F.col("id").alias("recorded"))
    if count_path is not None:
        counts = spark.read.text(count_path, wholetext=True).agg(F.max(_first_count()).alias("recorded")).select(run, "recorded")
    reports = _rank_runs(lines, counts, out or job_folder(spark, "rank_adjacency_files"), iterations, damping, factor)
    return reports.drop("run_name")


def _first_count() -> Column:
    """The count in the first line of a whole file."""
    return count_value(F.regexp_extract("value", r"\A[^\r\n]*", 0))


def rank_run_files(spark: SparkSession, path: str, count_path: str | None = None, out: str | None = None,
                   iterations: int = ITERATIONS, damping: float = DAMPING, factor: float = REPORT_FACTOR) -> DataFrame:
    """``rank_adjacency`` for the files of many runs, each in its own folder ``run_name=<run>`` under ``path``.

    ``count_path`` has folders of the same names for those runs that have an ``N=`` file; its first line counts.
    Columns: run_name, iteration, title, rank.
    """
    schema = "value string, run_name string"
    lines = parse_adjacency(spark.read.schema(schema).text(path).withColumnRenamed("value", "line"))
    counts = spark.createDataFrame([], "run_name string, recorded long")
    if count_path is not None:
        counts = spark.read.schema(schema).text(count_path, wholetext=True).select("run_name", _first_count().alias("recorded"))
    return _rank_runs(lines, counts, out or job_folder(spark, "rank_run_files"), iterations, damping, factor)


def _rank_runs(lines: DataFrame, counts: DataFrame, out: str, iterations: int, damping: float, factor: float) -> DataFrame:
    lines = cut_lineage(lines)
    graph, pages = counted_graph(lines, counts, RUN)
    edges = prepare_edges(graph.edges, RUN)
    states = iterate(initial_state(pages, RUN), edges, iterations, RUN, damping, folder=f"{out}/state",
                     settings=(iterations, factor))
    edges.unpersist()
    parts = [report(states[t], RUN, factor).withColumn("iteration", F.lit(t).cast("int")) for t in sorted({1, iterations})]
    reports = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    reports = reports.select("run_name", "iteration", "title", "rank")
    _write_reports(reports, ("run_name", "iteration"), f"{out}/reports")
    _write_states(snapshots(states, RUN), lines, ("iteration", "run_name"), f"{out}/rank_state")
    return reports


# -- saved rank states ---------------------------------------------------------------------


def rank_iteration(spark: SparkSession, tables: str, out: str | None = None, damping: float = DAMPING) -> DataFrame:
    """Advance every saved iteration of every run by one step; writes the new rank-state lines.

    Columns: run_name, iteration (the new one), title, rank, links.
    """
    lines = cut_lineage(read_rank_state(spark, tables))
    graph, pages = counted_graph(lines, recorded_counts(spark, tables), RUN_ITERATION)
    edges = prepare_edges(graph.edges, RUN_ITERATION)
    states = iterate(initial_state(pages, RUN_ITERATION, rank=F.col("rank")), edges, 1, RUN_ITERATION, damping)
    edges.unpersist()
    stepped = states[1].join(merged_lists(lines, RUN_ITERATION), [*RUN_ITERATION, "title"]).select(
        "run_name", (F.col("iteration") + 1).cast("int").alias("iteration"), "title", "rank", "links")
    out = out or job_folder(spark, "rank_iteration")
    stepped.write.mode("errorifexists").parquet(f"{out}/state")
    saved = spark.read.parquet(f"{out}/state")
    write_rank_state(saved, f"{out}/lines", partition_by=("run_name", "iteration"), strict=False)
    return saved


def sort_rank_report(spark: SparkSession, tables: str, out: str | None = None,
                     factor: float = REPORT_FACTOR) -> DataFrame:
    """Report of every saved iteration of every run, numbered highest rank first; one file each.

    Columns: run_name, iteration, title, rank, position.
    """
    _, pages = counted_graph(read_rank_state(spark, tables), recorded_counts(spark, tables), RUN_ITERATION)
    rows = pages.where(reported(F.col("rank"), threshold(F.col("n"), factor))).select(
        "run_name", "iteration", "title", f32(F.col("rank")).alias("rank"))
    ranked = with_positions(rows, rank_order(), partition_by=RUN_ITERATION)
    out = out or job_folder(spark, "sort_rank_report")
    ranked.write.mode("errorifexists").parquet(f"{out}/report")
    saved = spark.read.parquet(f"{out}/report")
    _write_reports(saved, RUN_ITERATION, f"{out}/reports")
    return saved


def resume_rank_state(spark: SparkSession, tables: str, out: str | None = None, target: int = ITERATIONS,
                      damping: float = DAMPING, factor: float = REPORT_FACTOR) -> DataFrame:
    """Continue every run from its last saved iteration (at most ``target``) up to ``target``.

    All runs step together; a run that started later stays frozen once it
    reaches ``target``. Writes every computed iteration's rank state and the
    final report per run; a stopped job continues when run again with the same
    ``out``. Columns: run_name, title, rank, reported.
    """
    saved = read_rank_state(spark, tables).where(F.col("iteration") <= target)
    last = cut_lineage(saved.groupBy("run_name").agg(F.max("iteration").alias("last")))
    lines = cut_lineage(saved.join(last.withColumnRenamed("last", "iteration"), ["run_name", "iteration"]))
    graph, pages = counted_graph(lines, recorded_counts(spark, tables), RUN)
    steps_needed = int(last.agg(F.coalesce(F.max(F.lit(target) - F.col("last")), F.lit(0))).first()[0])
    state0 = initial_state(pages, RUN, rank=F.col("rank")).join(last, "run_name").withColumn(
        "steps_left", F.lit(target) - F.col("last"))
    out = out or job_folder(spark, "resume_rank_state")
    edges = prepare_edges(graph.edges, RUN)
    states = iterate(state0, edges, steps_needed, RUN, damping, folder=f"{out}/state", settings=(target, factor))
    edges.unpersist()
    final = states[-1]
    result = final.select("run_name", "title", "rank",
                          reported(F.col("rank"), threshold(F.col("n"), factor)).alias("reported"))
    computed = [
        states[t].where(F.col("last") + t <= target).select(
            "run_name", (F.col("last") + t).cast("int").alias("iteration"), "title", "rank")
        for t in range(1, len(states))
    ]
    if computed:
        every = computed[0]
        for part in computed[1:]:
            every = every.unionByName(part)
        _write_states(every, lines, ("run_name", "iteration"), f"{out}/rank_state")
    _write_reports(report(final, RUN, factor), RUN, f"{out}/reports")
    return result


def latest_checkpoint_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Per saved run: the iteration a restart resumes from and whether it is complete.

    Columns: run_name, last_iteration, lines, titles, start_titles, complete.
    """
    lines = rank_state_lines(spark, tables)
    last = lines.groupBy("run_name").agg(F.max("iteration").alias("last_iteration"))
    at_last = lines.join(last, "run_name").where(F.col("iteration") == F.col("last_iteration")).groupBy(
        "run_name", "last_iteration").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    parsed = read_rank_state(spark, tables)
    titles = parsed.join(last, "run_name").where(F.col("iteration") == F.col("last_iteration")).groupBy(
        "run_name").agg(F.count_distinct("title").cast("long").alias("titles"))
    start = parsed.where(F.col("iteration") == 0).groupBy("run_name").agg(
        F.count_distinct("title").cast("long").alias("start_titles"))
    joined = at_last.join(titles, "run_name", "left").join(start, "run_name", "left")
    return joined.select(
        "run_name", F.col("last_iteration").cast("int").alias("last_iteration"), "lines",
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"), "start_titles",
        F.coalesce(F.col("titles") == F.col("start_titles"), F.lit(False)).alias("complete"))


def count_line_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's recorded page count against its actual number of pages.

    Columns: run_name, recorded, actual, matches.
    """
    recorded = recorded_counts(spark, tables)
    adjacency = read_adjacency(spark, tables).select("run_name", "title")
    saved = read_rank_state(spark, tables).where(F.col("iteration") == 0).select("run_name", "title")
    actual = adjacency.unionByName(saved).groupBy("run_name").agg(F.count_distinct("title").cast("long").alias("actual"))
    runs = (
        adjacency_lines(spark, tables).select("run_name")
        .unionByName(rank_state_lines(spark, tables).select("run_name"))
        .unionByName(recorded.select("run_name"))
        .distinct()
    )
    return runs.join(recorded, "run_name", "left").join(actual, "run_name", "left").select(
        "run_name", "recorded", "actual",
        F.coalesce(F.col("recorded") == F.col("actual"), F.lit(False)).alias("matches"))
