"""The clean link graph and the operators that read it.

A ``Graph`` is a pair of DataFrames:

* ``vertices(title)``: one row per page, isolated pages included;
* ``edges(src, dst, mult)``: one row per distinct edge, where ``mult`` counts
  how many records titled ``src`` list ``dst``. Records that share a title
  merge into one page but keep their edges, so an edge can count more than
  once; the multiplicity keeps that bag compact.

Both may carry extra key columns in front (such as ``run_name``) so that many
independent graphs are processed by the same jobs at once.

Skew: one title may carry a large share of all records, and a few hub pages
receive a large share of all links. Every grouping here is an aggregation
with a map-side partial step, so hot keys are combined before the shuffle;
the joins on hub targets are left to adaptive execution, which splits skewed
partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    keys: tuple[str, ...] = ()

    def cols(self, *names: str) -> list[str]:
        return [*self.keys, *names]


def drop_red_links(graph: Graph) -> Graph:
    """Remove edges whose target is not a vertex; every vertex stays."""
    targets = graph.vertices.withColumnRenamed("title", "dst")
    edges = graph.edges.join(targets, graph.cols("dst"), "left_semi")
    return Graph(graph.vertices, edges, graph.keys)


def out_degrees(graph: Graph) -> DataFrame:
    """(keys..., title, out_degree) for every vertex; 0 for dangling pages."""
    deg = graph.edges.groupBy(*graph.cols("src")).agg(F.sum("mult").alias("out_degree"))
    return (
        graph.vertices.join(deg.withColumnRenamed("src", "title"), graph.cols("title"), "left")
        .select(*graph.cols("title"), F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"))
    )


def in_degrees(graph: Graph) -> DataFrame:
    """(keys..., title, in_degree) for every vertex, repeated edges counting each time."""
    deg = graph.edges.groupBy(*graph.cols("dst")).agg(F.sum("mult").alias("in_degree"))
    return (
        graph.vertices.join(deg.withColumnRenamed("dst", "title"), graph.cols("title"), "left")
        .select(*graph.cols("title"), F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))
    )


def _sorted_bag(value: str) -> F.Column:
    """Sorted list with each value repeated ``mult`` times, from collected (value, mult) pairs."""
    pairs = F.collect_list(F.struct(F.col(value).alias("v"), F.col("mult").alias("m")))
    return F.sort_array(F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["m"].cast("int")))))


def _neighbour_lists(graph: Graph, by: str, other: str, list_name: str, degree_name: str) -> DataFrame:
    lists = graph.edges.groupBy(*graph.cols(by)).agg(_sorted_bag(other).alias(list_name))
    return (
        graph.vertices.join(lists.withColumnRenamed(by, "title"), graph.cols("title"), "left")
        .select(
            *graph.cols("title"),
            F.coalesce(list_name, F.array().cast("array<string>")).alias(list_name),
        )
        .withColumn(degree_name, F.size(list_name).cast("long"))
    )


def outlinks(graph: Graph) -> DataFrame:
    """(keys..., title, out_links, out_degree): sorted out-link list of every vertex."""
    return _neighbour_lists(graph, "src", "dst", "out_links", "out_degree")


def inlinks(graph: Graph) -> DataFrame:
    """(keys..., title, in_links, in_degree): sorted in-link list of every vertex."""
    return _neighbour_lists(graph, "dst", "src", "in_links", "in_degree")


def page_count(graph: Graph) -> DataFrame:
    """(keys..., n): the number of vertices, isolated pages included."""
    return graph.vertices.groupBy(*graph.keys).agg(F.count(F.lit(1)).alias("n"))


def graph_from_pairs(vertices: DataFrame, pairs: DataFrame, keys: tuple[str, ...] = ()) -> Graph:
    """Simple graph from raw ``(keys..., src, dst)`` link pairs.

    Self-links are removed, repeated pairs collapse to one edge, and pairs
    whose target is not a vertex are dropped.
    """
    k = list(keys)
    edges = (
        pairs.where(F.col("src") != F.col("dst"))
        .select(*k, "src", "dst").distinct()
        .withColumn("mult", F.lit(1).cast("long"))
    )
    return drop_red_links(Graph(vertices.select(*k, "title").distinct(), edges, keys))
