"""Damped, iterative link ranking over a ``Graph``.

Each step sets ``r'(v) = (1 - d)/N + d * S(v)`` where ``S(v)`` sums, over
every edge ``u -> v`` (a repeated edge each time), the share
``f32(f32(r(u)) / outdeg(u))``. A page without out-links passes nothing on,
and ranks are never renormalised, so rank mass leaks through dangling pages.

Plan per step: pages are numbered once, so the steps move numbers, not titles.
The edges, partitioned by source once and kept, join the rank state; only the
state side moves. A source with very many edges is dealt over several slices,
and its one share row is copied to each, so no partition holds all edges of a
hot page. The contributions are then summed by page with a map-side partial
aggregation, so hub targets are combined before they are shuffled, and the sums
join the state. The shuffle is bounded by the number of distinct edges.
Each step's state is materialised on shared storage so lineage stays one step
long and a lost executor costs one step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import DAMPING, REPORT_FACTOR, base_term, damped, f32, reported, share, start_rank
from linkrank.functions.numeric import threshold as threshold_of
from linkrank.session import claim_folder, resume_or_cut, shuffle_partitions

# Distinct edges of one source that may share a partition; more are dealt over slices.
SLICE_EDGES = 100_000


def initial_state(pages: DataFrame, keys: Sequence[str] = (), rank: Column | None = None) -> DataFrame:
    """Rank state from ``(keys..., title, out_degree, n)``: rank f32(1/N) unless ``rank`` is given."""
    k = list(keys)
    start = start_rank(F.col("n")) if rank is None else rank
    return pages.select(*k, "title", F.col("out_degree").cast("long"), F.col("n").cast("long"),
                        start.cast("double").alias("rank"))


def number_pages(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``id``, a number of its own for each page. It only stays the same once the rows are saved."""
    return state.repartition(shuffle_partitions(state.sparkSession), *keys, "title").withColumn("id", F.monotonically_increasing_id())


def slice_edges(edges: DataFrame, keys: Sequence[str] = (), size: int = SLICE_EDGES) -> DataFrame:
    """Add ``slice``: 0 for most edges, else the part of a hot source's edges that the target falls in."""
    k = list(keys)
    hot = edges.groupBy(*k, "src").agg(F.ceil(F.count(F.lit(1)) / size).alias("slices")).where("slices > 1")
    number = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("slices")), F.lit(0))
    # At most one row for every ``size`` edges.
    return edges.join(F.broadcast(hot), [*k, "src"], "left").withColumn("slice", number.cast("int")).drop("slices")


def prepare_edges(edges: DataFrame, keys: Sequence[str] = (), size: int = SLICE_EDGES) -> DataFrame:
    """Edges partitioned by source and slice once and persisted, for reuse by every step.

    Spark knows the partitioning of a persisted plan, so each step shuffles
    only the per-page side of its join and the edges never move again. Lost
    blocks are rebuilt from the edges' own inputs, which callers keep durable
    (a materialised extraction, or the source tables themselves). Until they
    are placed, the edges are kept as they come, so the search for hot sources
    doesn't compute them a second time.
    """
    place = [*keys, "src", "slice"]
    found = edges.persist(StorageLevel.MEMORY_AND_DISK)
    placed = slice_edges(found, keys, size).repartition(shuffle_partitions(edges.sparkSession), *place)
    placed = placed.sortWithinPartitions(*place).persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()
    found.unpersist()
    return placed


def number_edges(edges: DataFrame, state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``edges`` of ``prepare_edges`` with the numbers of their pages in ``state``, placed by source and persisted."""
    place = [*keys, "src", "slice"]
    sources = state.where(F.col("out_degree") > 0).select(
        *keys, F.col("title").alias("src"), F.col("id").alias("from"), F.explode(F.sequence(F.lit(0), F.col("last_slice"))).alias("slice"))
    targets = state.select(*keys, F.col("title").alias("dst"), F.col("id").alias("to"))
    numbered = edges.join(sources, place).select(*keys, "dst", "from", "slice", "mult").join(targets, [*keys, "dst"]).select(
        F.col("from").alias("src"), "slice", F.col("to").alias("dst"), "mult")
    placed = numbered.repartition(shuffle_partitions(edges.sparkSession), "src", "slice").sortWithinPartitions("src", "slice")
    return placed.persist(StorageLevel.MEMORY_AND_DISK)


def rank_step(state: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous step over the edges of ``number_edges``.

    ``last_slice`` in the state is the highest slice that holds edges of the page.
    Extra state columns are carried along; a ``previous`` column receives the rank before the step.
    When the state has a ``steps_left`` column, only rows
    with steps left are advanced (and the count goes down), so graphs that
    need different step counts can share the same jobs; graphs never
    exchange shares, since no edge leads from one to another.
    """
    senders = state.where(F.col("out_degree") > 0).select(
        F.col("id").alias("src"), share(F.col("rank"), F.col("out_degree")).alias("share"),
        F.explode(F.sequence(F.lit(0), F.col("last_slice"))).alias("slice"))
    received = edges.join(senders, ["src", "slice"]).groupBy(F.col("dst").alias("id")).agg(
        F.sum(F.col("share").cast("double") * F.col("mult")).alias("received"))
    stepped = damped(base_term(F.col("n"), damping), F.coalesce("received", F.lit(0.0)), damping)
    changed = {"rank": stepped}
    if "previous" in state.columns:
        changed["previous"] = F.col("rank")
    if "steps_left" in state.columns:
        changed["rank"] = F.when(F.col("steps_left") > 0, stepped).otherwise(F.col("rank"))
        changed["steps_left"] = F.greatest(F.col("steps_left") - 1, F.lit(0))
    return state.join(received, "id", "left").withColumns(changed).select(*state.columns)


def _fingerprint(table: DataFrame) -> str:
    """Number of rows and sum of row hashes: the same for the same rows in any order."""
    row_hash = F.xxhash64(*sorted(table.columns)).cast("decimal(28,0)")
    return ":".join(str(v) for v in table.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def iterate(state0: DataFrame, edges: DataFrame, iterations: int, keys: Sequence[str] = (),
            damping: float = DAMPING, folder: str | None = None, settings: Sequence[object] = (),
            stop: Callable[[int, DataFrame, DataFrame], bool] | None = None) -> list[DataFrame]:
    """Run up to ``iterations`` steps; return the materialised states 0..t.

    ``edges`` should come from ``prepare_edges``: partitioned by source and
    materialised once, since every step reads them. With a ``folder``, state t
    is written to ``folder/iteration=t`` as Parquet before step t+1 starts, and
    a rerun with the same folder reads the iterations already complete instead
    of computing them again. The folder is bound to the graph, the start ranks,
    the damping and the caller's ``settings``: with others it is refused.
    ``stop(t, previous, current)`` may end the loop early.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    k = list(keys)
    if folder is not None:
        made_from = ["numbered", _fingerprint(state0), _fingerprint(edges.drop("slice")), damping, *settings]
        claim_folder(state0.sparkSession, folder, " ".join(map(str, made_from)))
    hot = edges.where("slice > 0").groupBy(*k, F.col("src").alias("title")).agg(F.max("slice").alias("last_slice"))
    state0 = state0.join(hot, [*k, "title"], "left").withColumn("last_slice", F.coalesce("last_slice", F.lit(0)))

    def keep(df: DataFrame, t: int) -> DataFrame:
        return resume_or_cut(df, None if folder is None else f"{folder}/iteration={t}")

    states = [keep(number_pages(state0, k), 0)]
    numbered = number_edges(edges, states[0], k)
    for t in range(1, iterations + 1):
        states.append(keep(rank_step(states[-1], numbered, damping), t))
        if stop is not None and stop(t, states[-2], states[-1]):
            break
    numbered.unpersist()
    return states


def report(state: DataFrame, keys: Sequence[str] = (), factor: float = REPORT_FACTOR) -> DataFrame:
    """Pages with f32(rank) >= f32(factor/N): (keys..., title, rank as float)."""
    return state.where(reported(F.col("rank"), threshold_of(F.col("n"), factor))).select(
        *keys, "title", f32(F.col("rank")).alias("rank"))


def snapshots(states: Sequence[DataFrame], keys: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    """(keys..., iteration, title, rank, more...) for all iterations."""
    parts = [s.select(*keys, F.lit(t).cast("int").alias("iteration"), "title", "rank", *more)
             for t, s in enumerate(states)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
