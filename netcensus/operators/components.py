"""Connected components by iterative graph contraction.

Each pass range-partitions the edges by node, and every task merges the connected nodes within its
partition. Nodes seen by several tasks define the edges between the merged groups, which form a much
smaller graph for the next pass. A node's neighbours all appear in its own range, so with randomly
chosen group representatives the graph shrinks by a constant factor in expectation, regardless of
its topology (Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.operators.joins import LookupTable
from netcensus.workspace import checkpoint, checkpoint_with_metrics

# Initial passes that label groups by their minimum node, not a random one. Enough for most graphs.
_ORDERED_PASSES = 2

# Number of Arrow batches a task merges at a time: about two million edges.
_BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges (`a`, `b`) with the minimum node of their component.

    Returns `node` and `component` for every node that has an edge to another node.
    """
    return _label_components(edges.filter("a != b"), depth=0)


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of each row's node as `output_col`; an isolated node is its own component."""
    labels = connected_components(edges).toDF(node_col, output_col)
    return df.join(labels, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _label_components(edges: DataFrame, depth: int) -> DataFrame:
    # A node is in at most one group per merge, so even high-degree nodes belong to few groups.
    memberships = _merge_within_partitions(edges, depth).groupBy("node")
    nodes, metrics = checkpoint_with_metrics(
        memberships.agg(
            F.expr("min(struct(visiting, group)).group AS home"),
            F.collect_set("group").alias("groups"),
        ),
        divided=F.expr("count_if(size(groups) > 1)"),
    )
    if not metrics["divided"]:
        return nodes.selectExpr("node", "home AS component")

    contracted_edges = (
        nodes.selectExpr("home AS a", "explode(groups) AS b")
        .filter("a != b")
        .distinct()
    )
    labels = _label_components(contracted_edges, depth + 1)
    if depth + 1 == _ORDERED_PASSES:
        labels = _relabel_by_min_node(checkpoint(labels))
    component_lookup = LookupTable(labels.toDF("home", "component"), ["home"])
    labelled_nodes = component_lookup.join(nodes.select("node", "home"), "left")
    return labelled_nodes.selectExpr("node", "coalesce(component, home) AS component")


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = LookupTable(
        labels.groupBy("component").agg(F.min("node").alias("smallest")), ["component"]
    )
    return min_nodes.join(labels).selectExpr("node", "smallest AS component")


def _merge_within_partitions(edges: DataFrame, depth: int) -> DataFrame:
    """Run union-find within each partition and return each `node` with its local `group`.

    `visiting` is true if the node appeared in that merge only as a neighbour (column `b`).
    """

    def node_rank(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(depth), node_col) if depth >= _ORDERED_PASSES else F.lit(0)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in "ab" for batch in chunk]
            )
            ranks = pa.concat_arrays(
                [batch[f"{side}_rank"] for side in "ab" for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            nodes = nodes.take(
                pc.sort_indices(ranks.take(pc.index_in(nodes, endpoints)))
            )
            a, b = np.split(
                pc.index_in(endpoints, nodes).to_numpy().astype(np.int64), 2
            )
            root = np.arange(len(nodes))
            is_neighbour_only = np.bincount(a, minlength=len(nodes)) == 0
            while (unmerged := a != b).any():
                a, b = a[unmerged], b[unmerged]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                a, b = root[a], root[b]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "group": nodes.take(root),
                    "visiting": is_neighbour_only,
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    # Range-partition on both endpoints to spread a high-degree node's edges across tasks and avoid skew.
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a")
        .withColumns({"a_rank": node_rank("a"), "b_rank": node_rank("b")})
        .mapInArrow(
            merge_partition, f"node {node_type}, group {node_type}, visiting boolean"
        )
    )
