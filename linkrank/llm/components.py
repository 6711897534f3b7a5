"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import cut_lineage


def _point_at_least(pairs: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each vertex to the smallest of them: those above it, or all of the lower ones and itself."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = pairs.join(least, "a")
    links = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if upwards else \
        moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return links.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round hangs the neighbours of every vertex on the smallest of them, until the links form
    stars. The number of links never grows, each round is cut from the ones before by a
    checkpoint, and hot vertices are reduced to their minimum before the shuffle.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, before = cut_lineage(now), None
    while True:
        sign = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if sign == before:
            break
        before = sign
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = cut_lineage(_point_at_least(_point_at_least(both, True), False))
    members = now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest vertex reachable from each of the vertices 0 .. n - 1 over the links (a, b)."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
