"""Minimum distances between polygon boundaries, without comparing every pair of edges.

Each boundary is split into polylines, each of which lies within `width` of the chord between its
endpoints (Ballard, "Strip trees"). The distance between two chords therefore gives lower and upper
bounds on the distance between their polylines. Pairs that cannot contain the minimum are pruned and
the rest are subdivided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcensus.functions import plane
from netcensus.functions.columns import with_columns_once, sql_double, union_all
from netcensus.operators.joins import LookupTable
from netcensus.operators.partitions import repartition_to_cores
from netcensus.operators.segments import (
    CELL_COLUMNS,
    EDGE_CELL_SIZE,
    explode_multilevel_cells,
    segment_sql,
)
from netcensus.workspace import checkpoint_with_metrics

_PAIR_COLUMNS = ["shape_a", "shape_b"]

# Polylines are repeatedly split into up to this many parts until each has at most this many edges.
_SPLIT_FACTOR = 16

# Tolerance in degrees, so that floating-point error cannot prune the closest pair.
_TOLERANCE = 1e-13


def boundary_distances(shapes: DataFrame, max_distance: float) -> DataFrame:
    """Return the distance (`gap`) for each `shape_a < shape_b` with `rings` within `max_distance`."""
    gap = F.expr(f"min({plane.distance_between_segments('a', 'b')}) AS gap")
    return (
        closest_edge_candidates(shapes, max_distance)
        .groupBy(*_PAIR_COLUMNS)
        .agg(gap)
        .filter(F.col("gap") <= max_distance)
    )


def closest_edge_candidates(shapes: DataFrame, max_distance: float) -> DataFrame:
    """Return edge pairs (`a`, `b`) including the closest for any two shapes within `max_distance`."""
    is_long = F.greatest(F.size("points_a"), F.size("points_b")) > _SPLIT_FACTOR + 1
    candidates = _candidate_polyline_pairs(shapes, max_distance)
    # Most polylines are single edges, which are compared directly and never checkpointed.
    pairs = candidates.filter(is_long)
    short_pair_dfs = [candidates.filter(~is_long)]
    while True:
        pairs, metrics = checkpoint_with_metrics(
            _promising(pairs, max_distance), long=F.count_if(is_long)
        )
        short_pair_dfs.append(pairs.filter(~is_long))
        if not metrics["long"]:
            break
        long_pairs = repartition_to_cores(
            pairs.filter(is_long), "segment_a", "segment_b"
        )
        pairs = _subdivide_polylines(_subdivide_polylines(long_pairs, "_a"), "_b")
    edges = union_all(short_pair_dfs)
    for side in "ab":
        edge_sql = segment_sql(f"points_{side}[i - 1]", f"points_{side}[i]")
        edges = edges.withColumn(
            "i", F.expr(f"explode(sequence(1, size(points_{side}) - 1))")
        )
        edges = with_columns_once(edges, **{side: F.expr(edge_sql)})
    return edges.filter(
        plane.bounds_within_distance("a", "b", sql_double(max_distance))
    ).select(*_PAIR_COLUMNS, "a", "b")


def _candidate_polyline_pairs(shapes: DataFrame, max_distance: float) -> DataFrame:
    """Pair polylines of different shapes that share a cell. Multi-edge polylines lie in one cell."""

    def vertex_cell_sql(i: str) -> str:
        cell_size = sql_double(EDGE_CELL_SIZE)
        corner = ", ".join(
            f"ring[{i}].{c} - pmod(ring[{i}].{c}, {cell_size})" for c in "xy"
        )
        return f"array({corner})"

    split_indices_sql = f"""filter(sequence(0, size(ring) - 1), i -> i IN (0, size(ring) - 1)
        OR {vertex_cell_sql("i")} != {vertex_cell_sql("i - 1")} OR {vertex_cell_sql("i")} != {vertex_cell_sql("i + 1")})"""
    closed_rings_sql = (
        f"transform(filter(rings, r -> size(r) > 0), r -> {plane.close_ring('r')})"
    )
    rings = shapes.selectExpr("shape", f"explode({closed_rings_sql}) AS ring")
    polylines = (
        with_columns_once(rings, cuts=F.expr(split_indices_sql))
        .selectExpr("*", "explode(sequence(1, size(cuts) - 1)) AS i")
        .selectExpr(
            "shape", "slice(ring, cuts[i - 1] + 1, cuts[i] - cuts[i - 1] + 1) AS points"
        )
    )
    cells = explode_multilevel_cells(
        _with_chord(polylines, F.col("points")), max_distance / 2 + F.col("width")
    )
    join_keys = ["cell_size", *CELL_COLUMNS]
    polyline_cols = ["shape", "points", "segment", "width"]
    build_df = cells.filter("host").selectExpr(
        *join_keys, *[f"{name} AS {name}_a" for name in polyline_cols]
    )
    probe_df = cells.selectExpr(
        *join_keys, "host", *[f"{name} AS {name}_b" for name in polyline_cols]
    )
    max_chord_distance = f"{sql_double(max_distance)} + width_a + width_b"
    bbox_condition = plane.bounds_within_distance(
        "segment_a", "segment_b", max_chord_distance
    )
    dedup_condition = "(shape_a < shape_b OR NOT host AND shape_a > shape_b)"
    pairs = (
        LookupTable(build_df, join_keys)
        .join(probe_df, where=f"{dedup_condition} AND {bbox_condition}")
        .drop(*join_keys, "host")
    )
    return pairs.withColumns(
        {"shape_a": F.least(*_PAIR_COLUMNS), "shape_b": F.greatest(*_PAIR_COLUMNS)}
    )


def _with_chord(df: DataFrame, points: Column, suffix: str = "") -> DataFrame:
    """Set a polyline's `points`, its chord (`segment`) and its maximum distance from it (`width`)."""
    points_col = f"points{suffix}"
    chord_col = f"segment{suffix}"
    df = with_columns_once(df, **{points_col: points})
    chord_sql = segment_sql(f"{points_col}[0]", f"element_at({points_col}, -1)")
    distances_sql = f"transform({points_col}, p -> {plane.distance_to_segment(chord_col, 'p.x', 'p.y')})"
    width = F.expr(f"if(size({points_col}) > 2, array_max({distances_sql}), 0D)")
    return with_columns_once(
        with_columns_once(df, **{chord_col: F.expr(chord_sql)}),
        **{f"width{suffix}": width},
    )


def _promising(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Keep distinct polyline pairs that may be within `max_distance` and closest for their shapes."""
    with_distance = with_columns_once(
        pairs, between=F.expr(plane.distance_between_segments("segment_a", "segment_b"))
    )
    lower_bound = F.expr("between - width_a - width_b") - _TOLERANCE
    upper_bound = F.min(F.expr("between + width_a + width_b")).over(
        Window.partitionBy(*_PAIR_COLUMNS)
    )
    bounded = with_distance.filter(lower_bound <= max_distance).withColumn(
        "at_most", upper_bound
    )
    return (
        bounded.filter(lower_bound <= F.col("at_most"))
        .drop("between", "at_most")
        .distinct()
    )


def _subdivide_polylines(pairs: DataFrame, suffix: str) -> DataFrame:
    points_col = f"points{suffix}"
    step = f"greatest(int(ceil((size({points_col}) - 1) / {_SPLIT_FACTOR})), {_SPLIT_FACTOR // 2})"
    exploded = pairs.withColumn(
        "start", F.expr(f"explode(sequence(1, size({points_col}) - 1, {step}))")
    )
    return _with_chord(
        exploded, F.expr(f"slice({points_col}, start, {step} + 1)"), suffix
    ).drop("start")
