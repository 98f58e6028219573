"""Connected components of a graph given as a table of edges."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.joins import fits_broadcast, lookup_join
from rookery.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the edges (``a``, ``b``) with a representative of its ``component``.

    The graph is contracted until no edges remain. Each iteration merges vertices that select the
    same nearby target. Targets are selected by a new hash per iteration, which removes a steady
    fraction of the vertices regardless of topology (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Even a long chain converges in O(log n) iterations.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    labels = None
    for iteration in count():
        merge_targets = _find_merge_targets(edges, iteration)
        if labels is None:
            labels = merge_targets.withColumnRenamed("target", "component")
        elif fits_broadcast(merge_targets):
            labels = _relabel_vertices(labels, merge_targets, "component")
        else:
            labels = materialize(
                _relabel_vertices(labels, merge_targets, "component"), "labels"
            )
        edges = materialize(
            _normalize_edges(
                _relabel_vertices(edges, merge_targets, "a", "b").filter("a != b")
            ),
            "edges",
        )
        if edges.isEmpty():
            return labels.select("vertex", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Sort each edge's endpoints and deduplicate the edges.

    An edge with one null endpoint becomes a self-loop, which keeps its vertex in the graph.
    """
    endpoints = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return endpoints.dropna().distinct()


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each vertex to a merge target within two hops.

    The target is its minimum-hash neighbour or that neighbour's minimum-hash neighbour, whichever
    has the lower hash. The second hop lets a hub and all its leaves merge in one iteration.
    """

    def hash_vertex(column: str) -> Column:
        return F.xxhash64(F.lit(iteration), column)

    min_neighbours = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (vertex, near)")
        .groupBy("vertex")
        .agg(F.min_by("near", hash_vertex("near")).alias("near")),
        "neighbours",
    )
    two_hops = lookup_join(min_neighbours, min_neighbours.toDF("near", "far"), "near")
    target = F.when(hash_vertex("far") < hash_vertex("near"), F.col("far")).otherwise(
        F.col("near")
    )
    return materialize(two_hops.select("vertex", target.alias("target")), "merges")


def _relabel_vertices(
    df: DataFrame, merge_targets: DataFrame, *columns: str
) -> DataFrame:
    """Replace the vertices in ``columns`` with their merge targets. Hubs are hot keys here."""
    relabelled = df
    for column in columns:
        targets = merge_targets.withColumnRenamed("vertex", column)
        relabelled = lookup_join(
            relabelled, targets, column, "left", df.groupBy(column).count()
        )
        relabelled = relabelled.withColumn(column, F.coalesce("target", column)).drop(
            "target"
        )
    return relabelled
