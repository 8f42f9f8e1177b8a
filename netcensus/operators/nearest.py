"""Exact nearest-neighbour join on the sphere.

A fixed grid would compare all pairs in a dense cell and miss neighbours beyond an empty one.
Instead, targets are sorted along a Z-order curve and packed into a balanced tree of bounding boxes,
stored as one table per level. Query points traverse the tree with one join per level, pruning boxes
that cannot contain anything closer than the best target found so far. This typically leaves a few
boxes per level, regardless of how skewed the target distribution is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcensus.functions.sphere import (
    AXES,
    TOLERANCE_M,
    arc_to_chord_m,
    haversine_distance_m,
    distance_to_box,
    with_cartesian,
)
from netcensus.operators.joins import LookupTable
from netcensus.operators.ordering import with_running_totals
from netcensus.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

# Number of children (boxes or targets) per tree node.
_FAN_OUT = 16

_TARGET_DISTANCE_SQL = (
    f"sqrt({' + '.join(f'pow({axis} - target_{axis}, 2)' for axis in AXES)})"
)


def find_nearest(
    queries: DataFrame,
    targets: DataFrame,
    within: Sequence[str] = (),
    max_m: float = math.inf,
) -> DataFrame:
    """Find the nearest target for each distinct query position.

    Args:
        queries: Query points with `lat`, `lon` and the `within` columns.
        targets: The same columns, plus a `label`. Distance ties are broken by the smallest label.
        within: Join keys on which a query point and its target must match.
        max_m: Maximum search distance, in metres.

    Returns:
        One row per query position that has a target within `max_m`, with the `within` columns,
        `lat`, `lon`, `label` and the great-circle `distance_m`.
    """
    points, metrics = checkpoint_with_metrics(
        _index_by_z_order(queries, targets, within), last_parent=F.max("parent")
    )
    target_cols = [
        F.col(name).alias(f"target_{name}") for name in ("lat", "lon", *AXES)
    ]
    target_points = points.filter("label IS NOT NULL").select(
        *within, "parent", "node", "label", *target_cols
    )
    levels, leaves = run_concurrently(
        points.sparkSession,
        lambda: _build_bounding_box_tree(
            target_points, within, metrics["last_parent"] or 0
        ),
        lambda: LookupTable(target_points.drop("node"), [*within, "parent"]),
    )

    # Targets adjacent to a query point on the curve are usually nearby, giving an initial upper bound.
    query_cols = ["curve", *within, "lat", "lon", *AXES]
    initial_bound = F.least(
        F.min(F.expr(_TARGET_DISTANCE_SQL)), F.lit(arc_to_chord_m(max_m))
    ).alias("bound")
    root = F.expr(f"min(parent) div {_FAN_OUT ** len(levels)} AS parent")
    curve_neighbours = leaves.join(
        points.filter("seeking").select(*query_cols, "parent")
    )
    frontier = curve_neighbours.groupBy(*query_cols).agg(initial_bound, root)

    search_radius = F.col("bound") + TOLERANCE_M
    is_box_in_range = distance_to_box() <= search_radius
    min_distance = F.min(F.expr(_TARGET_DISTANCE_SQL)).over(
        Window.partitionBy(*query_cols)
    )
    for level in reversed(levels):
        frontier = (
            _expand_frontier(frontier, level)
            .filter(is_box_in_range)
            .withColumn("bound", F.least("bound", min_distance))
            .filter(is_box_in_range)
            .select(*query_cols, "bound", F.col("node").alias("parent"))
        )

    distance = haversine_distance_m("lat", "lon", "target_lat", "target_lon").alias(
        "distance_m"
    )
    return (
        _expand_frontier(frontier, leaves)
        .filter(F.expr(_TARGET_DISTANCE_SQL) <= search_radius)
        .groupBy(*query_cols)
        .agg(F.min(F.struct(distance, "label")).alias("best"))
        .select(*within, "lat", "lon", "best.label", "best.distance_m")
        .filter(F.col("distance_m") <= max_m)
    )


def _index_by_z_order(
    queries: DataFrame, targets: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return one row per position, with the 0-based index of the last target up to it as `node`."""
    position_cols = [*within, "lat", "lon"]
    positions = (
        queries.select(*position_cols, F.lit(True).alias("seeking"))
        .unionByName(targets.select(*position_cols, "label"), allowMissingColumns=True)
        .groupBy(_z_order().alias("curve"), *position_cols)
        .agg(F.max("seeking").alias("seeking"), F.min("label").alias("label"))
    )
    is_target = F.isnotnull("label").cast("long")
    with_counts = with_running_totals(
        positions, ["curve", "lat", "lon"], {"node": is_target}, within
    )
    indexed = with_counts.withColumn("node", F.expr("greatest(node - 1, 0)"))
    return with_cartesian(_with_parent(indexed))


def _z_order() -> Column:
    # Parsing binary digits as base 4 puts a zero between the bits, so the axes can be interleaved.
    spread_bits_sql = "bigint(conv(bin(floor(({} + 180) / 361 * 2147483648D)), 4, 10))"
    return F.expr(
        f"{spread_bits_sql.format('lat')} * 2 + {spread_bits_sql.format('lon')}"
    )


def _with_parent(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("parent", F.expr(f"node div {_FAN_OUT}"))


def _build_bounding_box_tree(
    target_points: DataFrame, within: Sequence[str], last_parent: int
) -> list[LookupTable]:
    """Build the tree levels bottom-up, storing one representative target with each bounding box."""
    bounds = [(agg, axis) for agg in ("min", "max") for axis in AXES]
    bbox_aggs = [F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}") for agg, axis in bounds]
    first_target_aggs = [
        F.expr(f"min_by(target_{axis}, node) AS target_{axis}") for axis in AXES
    ]
    children = target_points.withColumns(
        {f"{agg}_{axis}": F.col(f"target_{axis}") for agg, axis in bounds}
    )
    levels = []
    while last_parent:
        boxes = children.groupBy(*within, "parent").agg(*bbox_aggs, *first_target_aggs)
        level = LookupTable(
            _with_parent(boxes.withColumnRenamed("parent", "node")), [*within, "parent"]
        )
        levels.append(level)
        children = level.table
        last_parent = last_parent // _FAN_OUT
    return levels


def _expand_frontier(frontier: DataFrame, level: LookupTable) -> DataFrame:
    # If the level is too large to broadcast, the join scans the frontier twice, first to find hot keys.
    return level.join(frontier if level.small else checkpoint(frontier))
