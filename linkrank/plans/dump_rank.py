"""Ranking jobs over the dump's clean link graph.

``rank_dump`` is the flagship: dump → clean graph → page count → eight damped
steps → the pages at or above five times the uniform rank after iterations
1 and 8, published as four result files.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.numeric import DAMPING, ITERATIONS, REPORT_FACTOR, f32, start_rank
from linkrank.operators.graph import Graph, in_degrees, out_degrees, outlinks
from linkrank.operators.ordering import rank_order, with_positions
from linkrank.operators.rank import initial_state, iterate, prepare_edges, report, snapshots
from linkrank.plans.dump import CleanGraph, materialised_graph, mentions, page_records
from linkrank.session import job_folder, publish_whole, refuse_existing
from linkrank.sources.dump import scan_dump_files
from linkrank.sources.text_files import (
    adjacency_line,
    breaks_lines,
    count_line,
    report_line,
    write_single_file,
)

# Names of the four published result files.
OUTLINK_FILE = "PageRank.outlink.out"
COUNT_FILE = "PageRank.n.out"
ITER1_FILE = "PageRank.iter1.out"
ITER8_FILE = "PageRank.iter8.out"


@dataclass(frozen=True)
class DumpRanking:
    clean: CleanGraph
    states: list[DataFrame]

    @property
    def n(self) -> int:
        return self.clean.n

    def release(self) -> DumpRanking:
        """Free the kept edges; the ranks are saved, and a later use of the graph computes its edges again."""
        self.clean.graph.edges.unpersist()
        return self


def rank_graph(clean: CleanGraph, iterations: int = ITERATIONS, damping: float = DAMPING,
               folder: str | None = None, stop=None, track_change: bool = False) -> DumpRanking:
    """Rank a materialised clean graph; with ``track_change`` each state keeps the ranks before its step."""
    pages = out_degrees(clean.graph).withColumn("n", F.lit(clean.n).cast("long"))
    state0 = initial_state(pages)
    if track_change:
        state0 = state0.withColumn("previous", F.lit(None).cast("double"))
    states = iterate(state0, clean.graph.edges, iterations, damping=damping, folder=folder, stop=stop)
    return DumpRanking(clean, states)


def rank_blocks(blocks: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING,
                folder: str | None = None) -> DumpRanking:
    return rank_graph(materialised_graph(mentions(blocks)), iterations, damping, folder)


def reports(ranking: DumpRanking, factor: float = REPORT_FACTOR, first: int = 1,
            last: int | None = None) -> DataFrame:
    """(iteration, title, rank float) for the first and last reported iterations."""
    last = len(ranking.states) - 1 if last is None else last
    parts = [report(ranking.states[t], factor=factor).select(F.lit(t).cast("int").alias("iteration"), "title", "rank")
             for t in sorted({first, last})]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def publish_results(ranking: DumpRanking, out: str, factor: float = REPORT_FACTOR) -> dict[str, str]:
    """Publish the four result files together as ``out/results``; refuses an existing folder.

    Pages whose title holds a tab or line break stand in tables under ``out/results/_unwritable`` instead.
    """
    spark = ranking.states[0].sparkSession
    results = f"{out}/results"
    refuse_existing(spark, results)

    def write(folder: str) -> None:
        lists = outlinks(ranking.clean.graph)
        write_single_file(lists.select("title", "out_links", adjacency_line(F.col("title"), F.col("out_links"), strict=False).alias("line")),
                          [F.col("title")], folder, OUTLINK_FILE)
        write_single_file(spark.range(1).select(count_line(F.lit(ranking.n)).alias("line")), [], folder, COUNT_FILE)
        for t, name in ((1, ITER1_FILE), (-1, ITER8_FILE)):
            rep = report(ranking.states[t], factor=factor)
            write_single_file(rep.select("title", "rank", report_line(F.col("title"), F.col("rank"), strict=False).alias("line")),
                              rank_order(), folder, name)

    publish_whole(spark, results, write)
    files = {"outlink": OUTLINK_FILE, "n": COUNT_FILE, "iter1": ITER1_FILE, "iter8": ITER8_FILE}
    return {key: f"{results}/{name}" for key, name in files.items()}


def _rank_and_publish(blocks: DataFrame, out: str) -> DataFrame:
    refuse_existing(blocks.sparkSession, f"{out}/results")
    ranking = rank_blocks(blocks, folder=f"{out}/state")
    publish_results(ranking, out)
    return reports(ranking.release())


def rank_dump(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Flagship job: clean graph, page count and the iteration-1 and -8 reports of the dump.

    Publishes the link graph, the page count and both reports under ``out/results``. Every step is saved under
    ``out/state``; a stopped job continues there when run again with the same ``out``.
    Columns: iteration, title, rank (32-bit float).
    """
    return _rank_and_publish(page_records(spark, tables), out or job_folder(spark, "rank_dump"))


def save_ranks(spark: SparkSession, tables: str, out: str, iterations: int) -> None:
    """Compute and save only the first ``iterations`` steps of ``rank_dump``, which continues from them."""
    rank_blocks(page_records(spark, tables), iterations, folder=f"{out}/state").release()


def rank_dump_restart(spark: SparkSession, tables: str, out: str | None = None, stop_after: int = 3) -> DataFrame:
    """``rank_dump`` as two jobs: one ends once iteration ``stop_after`` is saved, the other goes on and publishes.

    The second knows only the tables and ``out``. It refuses steps that were saved for other input.
    """
    out = out or job_folder(spark, "rank_dump_restart")
    save_ranks(spark, tables, out, stop_after)
    return rank_dump(spark, tables, out)


def rank_dump_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """``rank_dump`` for XML dump files, plain or compressed. Each record in the files counts."""
    records = scan_dump_files(spark, path).select(
        F.monotonically_increasing_id().alias("record_id"), F.col("record").alias("xml"))
    return _rank_and_publish(records, out or job_folder(spark, "rank_dump_files"))


def export_results(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The exact lines of the four result files, numbered: file, position, line.

    Pages that no line can hold (a tab or line break in the title) are in neither.
    """
    out = out or job_folder(spark, "export_results")
    ranking = rank_blocks(page_records(spark, tables))
    publish_results(ranking, out)
    lists = outlinks(ranking.clean.graph).where(~breaks_lines(F.col("title")))
    outlink = with_positions(lists, [F.col("title")]).select(
        F.lit("outlink").alias("file"), "position", adjacency_line(F.col("title"), F.col("out_links")).alias("line"))
    count = spark.range(1).select(F.lit("n").alias("file"), F.lit(1).cast("long").alias("position"),
                                  count_line(F.lit(ranking.n)).alias("line"))
    parts = [outlink, count]
    last = len(ranking.states) - 1
    for name, t in (("iter1", 1), ("iter8", last)):
        rep = with_positions(report(ranking.states[t]).where(~breaks_lines(F.col("title"))), rank_order())
        parts.append(rep.select(F.lit(name).alias("file"), "position", report_line(F.col("title"), F.col("rank")).alias("line")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def rank_custom(spark: SparkSession, tables: str, iterations: int = ITERATIONS, damping: float = DAMPING,
                factor: float = REPORT_FACTOR) -> DataFrame:
    """Reports of the first and last iteration with a chosen step count, damping and report factor.

    With the defaults (8 steps, damping 0.85, factor 5) it equals ``rank_dump``.
    Columns: iteration, title, rank.
    """
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    if not 0.0 <= damping <= 1.0:
        raise ValueError("damping must lie between 0 and 1")
    ranking = rank_blocks(page_records(spark, tables), iterations=iterations, damping=damping)
    return reports(ranking.release(), factor=factor, last=iterations)


def rank_deep(spark: SparkSession, tables: str) -> DataFrame:
    """A longer, less damped run: twelve steps at damping 0.9, reporting pages at 3/N or more.

    More rank flows along links before the report, and the lower bar lists
    more pages. Columns: iteration (1 and 12), title, rank.
    """
    return rank_custom(spark, tables, iterations=12, damping=0.9, factor=3.0)


def rank_snapshots(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every page's double rank after each step, iterations 0 (start) through 8.

    Each iteration is kept as a table under ``out/state`` so a stopped run resumes.
    Columns: iteration, title, rank.
    """
    out = out or job_folder(spark, "rank_snapshots")
    return snapshots(rank_blocks(page_records(spark, tables), folder=f"{out}/state").release().states)


def rank_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """The shares the first step sends: one row per distinct edge with its multiplicity.

    share = f32(f32(1/N) / out_degree(src)). Columns: src, dst, multiplicity, share.
    """
    clean = materialised_graph(mentions(page_records(spark, tables)))
    deg = out_degrees(clean.graph).withColumnRenamed("title", "src")
    start = start_rank(F.lit(clean.n).cast("long"))
    return clean.graph.edges.join(deg, "src").select(
        "src", "dst", F.col("mult").cast("long").alias("multiplicity"),
        f32(f32(start) / F.col("out_degree")).alias("share"))


def rank_mass_per_iteration(spark: SparkSession, tables: str) -> DataFrame:
    """Total rank and the part held by dangling pages at iterations 0 to 8.

    Columns: iteration, total, dangling, pages.
    """
    ranking = rank_blocks(page_records(spark, tables)).release()
    snaps = snapshots(ranking.states, more=["out_degree"])
    return snaps.groupBy("iteration").agg(
        F.sum("rank").alias("total"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        F.lit(ranking.n).cast("long").alias("pages"),
    )


def rank_change_per_iteration(spark: SparkSession, tables: str) -> DataFrame:
    """How far ranks move at each step: l1, max_change and moved (f32 differs) for 1..8."""
    clean = materialised_graph(mentions(page_records(spark, tables)))
    ranking = rank_graph(clean, track_change=True).release()
    steps = snapshots(ranking.states, more=["previous"]).where(F.col("iteration") >= 1)
    change = F.abs(F.col("rank") - F.col("previous"))
    return steps.groupBy("iteration").agg(
        F.sum(change).alias("l1"),
        F.max(change).alias("max_change"),
        F.count(F.when(f32(F.col("rank")) != f32(F.col("previous")), 1)).cast("long").alias("moved"),
    )


def top_ranked_pages(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after eight steps, threshold ignored.

    Columns: position, title, rank (f32), in_degree.
    """
    ranking = rank_blocks(page_records(spark, tables))
    last = ranking.states[-1].select("title", f32(F.col("rank")).alias("rank"))
    top = last.orderBy(*rank_order()).limit(k)
    ranked = top.join(in_degrees(ranking.clean.graph), "title")
    w = Window.orderBy(*rank_order())
    return ranked.select(F.row_number().over(w).cast("int").alias("position"), "title", "rank", "in_degree")


def report_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Pages that entered, left or moved between the iteration-1 and iteration-8 reports.

    Columns: title, pos1, pos8, status.
    """
    ranking = rank_blocks(page_records(spark, tables))
    first = with_positions(report(ranking.states[1]), rank_order()).select("title", F.col("position").alias("pos1"))
    last = with_positions(report(ranking.states[-1]), rank_order()).select("title", F.col("position").alias("pos8"))
    both = first.join(last, "title", "full")
    status = (
        F.when(F.col("pos1").isNull(), "entered")
        .when(F.col("pos8").isNull(), "left")
        .when(F.col("pos8") < F.col("pos1"), "up")
        .when(F.col("pos8") > F.col("pos1"), "down")
        .otherwise("same")
    )
    return both.select("title", "pos1", "pos8", status.alias("status"))


# Quantiles reported by the rank distribution queries.
EXACT_QUANTILES = ("0", "0.01", "0.1", "0.25", "0.5", "0.75", "0.9", "0.99", "1")
APPROX_QUANTILES = ("0.01", "0.1", "0.25", "0.5", "0.75", "0.9", "0.99")


def quantile_positions(n: int, quantiles=EXACT_QUANTILES) -> dict[int, list[float]]:
    """1-based sorted position of each quantile: the smallest k with k >= q * n (at least 1)."""
    wanted: dict[int, list[float]] = {}
    for q in quantiles:
        frac = Fraction(q)
        k = max(1, -((-frac.numerator * n) // frac.denominator))
        wanted.setdefault(k, []).append(float(frac))
    return wanted


def rank_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact iteration-8 rank at fixed quantiles: the smallest r with at least q*N ranks <= r.

    Columns: q, value. No rows for an empty dump.
    """
    ranking = rank_blocks(page_records(spark, tables))
    if ranking.n == 0:
        return spark.createDataFrame([], "q double, value double")
    wanted = quantile_positions(ranking.n)
    pairs = spark.createDataFrame([(k, q) for k, qs in wanted.items() for q in qs], "position long, q double")
    ordered = with_positions(ranking.states[-1].select("title", "rank"), [F.col("rank"), F.col("title")])
    # As many rows as quantiles: a fixed size.
    return ordered.join(F.broadcast(pairs), "position").select("q", F.col("rank").alias("value"))


def approx_rank_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Iteration-8 rank at fixed quantiles from one sketch pass, within 1/accuracy in rank position.

    Columns: q, value.
    """
    ranking = rank_blocks(page_records(spark, tables))
    qs = [float(q) for q in APPROX_QUANTILES]
    values = ranking.states[-1].agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")


def rank_until_stable(spark: SparkSession, tables: str, tolerance: float = 1e-6, max_steps: int = 100,
                      out: str | None = None) -> DataFrame:
    """Repeat the rank step until the l1 change drops below ``tolerance`` (at most ``max_steps``).

    Each step's state is kept under ``out/state``, so a stopped run resumes.
    Columns: title, rank, steps.
    """
    out = out or job_folder(spark, "rank_until_stable")

    def stop(t: int, previous: DataFrame, current: DataFrame) -> bool:
        l1 = current.agg(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0]
        return l1 is None or l1 < tolerance

    clean = materialised_graph(mentions(page_records(spark, tables)))
    ranking = rank_graph(clean, iterations=max_steps, folder=f"{out}/state", stop=stop, track_change=True).release()
    steps = len(ranking.states) - 1
    return ranking.states[-1].select("title", "rank", F.lit(steps).cast("int").alias("steps"))


def rank_graph_reports(graph: Graph, n: int, iterations: int = ITERATIONS, damping: float = DAMPING,
                       factor: float = REPORT_FACTOR) -> DataFrame:
    """Rank any clean graph with a given page count and report the first and last iteration.

    Columns: iteration, title, rank.
    """
    edges = prepare_edges(graph.edges)
    ranking = rank_graph(CleanGraph(Graph(graph.vertices, edges), n), iterations, damping)
    return reports(ranking, factor=factor, last=iterations)
