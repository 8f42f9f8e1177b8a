"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond". Neither step increases the edge
count. Both are a per-node minimum followed by a join, so the neighbours of a high-degree node are
never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.llm.tables import null_safe_join, materialize_table


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node in its `component`.

    The smallest node of each component has no output row. Edges with a null endpoint are ignored.
    """
    canonical_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize_table(canonical_edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = null_safe_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return with_min.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    with_min = null_safe_join(edges, _find_min_neighbours(edges), ["high"])
    return with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0
