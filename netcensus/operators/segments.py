"""Explode polygon boundaries into segments and assign grid cells as spatial join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.config import Box
from netcensus.functions.columns import with_columns_once, sql_double, union_all
from netcensus.functions.plane import bounds_within_distance
from netcensus.operators.joins import LookupTable
from netcensus.workspace import checkpoint, checkpoint_with_metrics

CELL_COLUMNS = ["cell_x", "cell_y"]

# About 110 m, the length of a typical edge. The cell size does not affect the results.
EDGE_CELL_SIZE = 1 / 1024

# Cells with more segments than this are subdivided into a 16x16 grid, up to three levels deep.
MAX_SEGMENTS_PER_CELL = 500
_SUBDIVISION_FACTOR = 16
_MAX_SUBDIVISIONS = 3

# A segment is assigned to the finest grid in which it spans at most this many cells per axis.
_MAX_CELLS_PER_SEGMENT = 64

# The grid must also keep cell indices within this limit, so rounding errors stay far below _MARGIN.
_MAX_CELL_INDEX = 2**20

# Padding for cell ranges, in degrees, to absorb floating-point error in interpolated coordinates.
_MARGIN = 1e-11


def explode_boundary_segments(polygons: DataFrame) -> DataFrame:
    """Explode `rings` into one row per edge, closing any open rings.

    Each `segment` is oriented south to north, or west to east if horizontal. An edge shared by two
    polygons therefore has the same value in both, so they agree on which side of it a point lies.
    """
    attribute_cols = [name for name in polygons.columns if name != "rings"]
    return (
        polygons.selectExpr(*attribute_cols, "explode(rings) AS ring")
        .selectExpr("*", "posexplode(ring) AS (i, p)")
        .filter("i = 0 OR i < size(ring) - 1 OR p != ring[0]")
        .selectExpr(*attribute_cols, "p", "ring[(i + 1) % size(ring)] AS q")
        .selectExpr(
            *attribute_cols, f"explode(array({segment_sql('p', 'q')})) AS segment"
        )
    )


def segment_sql(p: str, q: str) -> str:
    """Return SQL for the segment between two points, oriented as in `explode_boundary_segments`."""
    template = "struct({0}.x AS x1, {0}.y AS y1, {1}.x AS x2, {1}.y AS y2)"
    is_ordered = f"{p}.y < {q}.y OR ({p}.y = {q}.y AND {p}.x <= {q}.x)"
    return f"if({is_ordered}, {template.format(p, q)}, {template.format(q, p)})"


def with_grid_cell(df: DataFrame, x: str, y: str, cell_size: float) -> DataFrame:
    """Add `cell_x` and `cell_y`, the indices of the grid cell containing each point."""
    size_sql = sql_double(cell_size)
    return df.selectExpr(
        "*", f"floor({x} / {size_sql}) AS cell_x", f"floor({y} / {size_sql}) AS cell_y"
    )


def row_extent_sql(
    row_height: float, pad: str = sql_double(_MARGIN), seg: str = "segment"
) -> tuple:
    """Return SQL for the min and max x of segment `seg` in grid row `cell_y`, padded by `pad`."""
    height = sql_double(row_height)

    def interpolate_x(y: str, horizontal_default: str) -> str:
        fraction = f"coalesce(try_divide({y} - {seg}.y1, {seg}.y2 - {seg}.y1), {horizontal_default})"
        return f"{seg}.x1 + least(1D, greatest(0D, {fraction})) * ({seg}.x2 - {seg}.x1)"

    entry_x = interpolate_x(f"cell_y * {height} - {pad}", "0D")
    exit_x = interpolate_x(f"(cell_y + 1) * {height} + {pad}", "1D")
    return (
        f"(least({entry_x}, {exit_x}) - {pad})",
        f"(greatest({entry_x}, {exit_x}) + {pad})",
    )


def explode_clipped_cells(
    low: str, high: str, size: float, clip_min: float, clip_max: float
) -> Column:
    """Explode the cell indices from `low` to `high` on one axis, clipped to constant bounds."""
    low, high = (f"{bound} / {sql_double(size)}" for bound in (low, high))
    return _explode_cell_range(
        low, high, math.floor(clip_min / size), math.floor(clip_max / size), "int"
    )


def explode_segment_cells(
    segments: DataFrame, cell_size: float, reach: float, clip: Box
) -> DataFrame:
    """Explode each segment into one row per grid cell in `clip` within distance `reach` of it.

    Segments are rasterised one grid row at a time, so the number of cells for a long diagonal
    scales with its length rather than the area of its bounding box.
    """
    pad = sql_double(reach + _MARGIN)
    y_bounds = f"(segment.y1 - {pad})", f"(segment.y2 + {pad})"
    cell_y = explode_clipped_cells(*y_bounds, cell_size, clip.south, clip.north)
    cell_x = explode_clipped_cells(
        *row_extent_sql(cell_size, pad), cell_size, clip.west, clip.east
    )
    return segments.withColumn("cell_y", cell_y).withColumn("cell_x", cell_x)


def adaptive_cell_size(max_cells: int = _MAX_CELLS_PER_SEGMENT) -> Column:
    """Return the smallest cell size that fits `segment`: `EDGE_CELL_SIZE` times a power of 16."""
    extents = [
        f"abs(segment.{axis}2 / {max_cells} - segment.{axis}1 / {max_cells})"
        for axis in "xy"
    ]
    offsets = [f"abs(segment.{axis}1) / {_MAX_CELL_INDEX}" for axis in "xy"]
    base_size = sql_double(EDGE_CELL_SIZE)
    required_size = f"greatest({', '.join([*extents, *offsets, base_size])})"
    level = f"ceil((log2({required_size}) - log2({base_size})) / log2({_SUBDIVISION_FACTOR}))"
    return F.expr(
        f"pow(2, rint(log2({base_size}) + {level} * log2({_SUBDIVISION_FACTOR})))"
    )


def explode_multilevel_cells(segments: DataFrame, reach: Column) -> DataFrame:
    """Explode each segment into the cells of a multilevel grid within distance `reach` of it.

    A segment is indexed at its own grid level, with `host` set to true, and at every coarser level
    used by another segment. Any two segments whose buffers overlap therefore share a `cell_size`
    and `CELL_COLUMNS` key for which at least one of them is the `host`.
    """
    sized_df = segments.withColumns({"own_size": adaptive_cell_size(), "reach": reach})
    sized_df, metrics = checkpoint_with_metrics(
        sized_df, sizes=F.collect_set("own_size")
    )
    cell_sizes = F.explode(F.lit(sorted(metrics["sizes"])).cast("array<double>"))
    levels_df = (
        sized_df.withColumn("cell_size", cell_sizes)
        .filter("cell_size >= own_size")
        .withColumn("host", F.expr("cell_size = own_size"))
        .withColumn(
            "pad", F.col("reach") + F.col("cell_size") * (_MARGIN / EDGE_CELL_SIZE)
        )
    )
    full_range = -(2**40), 2**40
    return _explode_cells(levels_df.drop("own_size", "reach"), full_range, full_range)


def find_intersection_candidates(
    segments: DataFrame,
    within: Sequence[str] = (),
    reach: float = 0.0,
    crowded: int = MAX_SEGMENTS_PER_CELL,
) -> DataFrame:
    """Return the segment pairs `a < b` in each `within` group that may cross or touch.

    Every pair of distinct segments within the small tolerance `reach` appears at least once.
    Segments are joined on grid cell, and cells with more than `crowded` host segments are
    subdivided, so a detailed boundary costs no more per edge than a rectangle. Cells that remain
    skewed, such as where many edges share one vertex, are salted to spread them across tasks.
    """
    join_keys = [*within, "cell_size", *CELL_COLUMNS]
    cells = explode_multilevel_cells(segments.select(*within, "segment"), F.lit(reach))
    unskewed_dfs = []
    for depth in range(_MAX_SUBDIVISIONS + 1):
        salt_counts = cells.groupBy(*join_keys).agg(
            F.ceil(F.count_if("host") / crowded).alias("shares")
        )
        skewed_cells = LookupTable(salt_counts.filter("shares > 1"), join_keys)
        if not skewed_cells.size or depth == _MAX_SUBDIVISIONS:
            break
        unskewed_dfs.append(skewed_cells.join(cells, "anti"))
        cells = checkpoint(_subdivide_cells(skewed_cells.join(cells, "semi")))

    all_cells = union_all([*unskewed_dfs, skewed_cells.join(cells, "left")]).fillna(
        {"shares": 1}
    )
    salted_hosts = all_cells.filter("host").selectExpr(
        *join_keys, "segment AS a", "pmod(xxhash64(segment), shares) AS share"
    )
    replicated_segments = all_cells.selectExpr(
        *join_keys, "segment AS b", "host", "explode(sequence(0L, shares - 1)) AS share"
    )
    return (
        replicated_segments.join(salted_hosts.hint("merge"), [*join_keys, "share"])
        .filter(
            f"{bounds_within_distance('a', 'b', sql_double(reach))} AND (a < b OR NOT host AND a > b)"
        )
        .selectExpr(*within, "least(a, b) AS a", "greatest(a, b) AS b")
    )


def _explode_cell_range(
    low: str, high: str, first: object, last: object, dtype: str = "bigint"
) -> Column:
    first = f"greatest(floor({low}), {first})"
    last = f"least(floor({high}), {last})"
    indices = f"sequence({dtype}({first}), {dtype}({last}))"
    return F.expr(f"explode(if({first} <= {last}, {indices}, NULL))")


def _explode_cells(df: DataFrame, x_range: tuple, y_range: tuple) -> DataFrame:
    """Explode the `cell_size` cells within `pad` of `segment`, clipped to inclusive index ranges."""
    endpoints = ", ".join(
        f"segment.{coord} / cell_size AS {coord}" for coord in ("x1", "y1", "x2", "y2")
    )
    # Scale to cell units so that differences between finite coordinates cannot overflow.
    scaled_df = with_columns_once(
        df, unit=F.expr(f"struct({endpoints}, pad / cell_size AS pad)")
    )
    return (
        scaled_df.withColumn(
            "cell_y",
            _explode_cell_range("unit.y1 - unit.pad", "unit.y2 + unit.pad", *y_range),
        )
        .withColumn(
            "cell_x",
            _explode_cell_range(*row_extent_sql(1, "unit.pad", "unit"), *x_range),
        )
        .drop("unit")
    )


def _subdivide_cells(cells: DataFrame) -> DataFrame:
    """Subdivide each cell and return one row per segment and child cell it passes through."""
    parent_df = cells.withColumnsRenamed(
        {name: f"outer_{name}" for name in CELL_COLUMNS}
    )
    child_ranges = [
        (
            f"outer_{c} * {_SUBDIVISION_FACTOR}",
            f"(outer_{c} + 1) * {_SUBDIVISION_FACTOR} - 1",
        )
        for c in CELL_COLUMNS
    ]
    resized_df = parent_df.withColumn(
        "cell_size", F.col("cell_size") / _SUBDIVISION_FACTOR
    )
    return _explode_cells(resized_df, *child_ranges).select(*cells.columns)
