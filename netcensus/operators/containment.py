"""Point-in-polygon join, implemented as an equi-join on grid cells with an exact containment test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.config import WORLD, Box
from netcensus.functions.columns import sql_double
from netcensus.functions.plane import make_point, side_of_segment
from netcensus.operators.joins import LookupTable
from netcensus.operators.partitions import repartition_to_cores
from netcensus.operators.segments import (
    CELL_COLUMNS,
    explode_clipped_cells,
    row_extent_sql,
    explode_boundary_segments,
)

# About 110 m, a fraction of a typical city block. Affects performance only, not the result.
STRIP_HEIGHT = 1 / 1024

# Thin strips reduce the edges tested per point; wide cells reduce the replication of each strip.
_CELL_ASPECT_RATIO = 8

# Ray casting to the east: each edge crossing flips the sign, and a point on an edge sets it to zero.
_CONTAINS_SQL = f"""
    _x > _west AND _x < _east AND _y > _south AND _y < _north
    AND -1 = aggregate(_segments, 1, (state, s) -> CASE
        WHEN _y < s.y1 OR _y > s.y2 OR _x > greatest(s.x1, s.x2) THEN state
        WHEN _x < least(s.x1, s.x2) OR {side_of_segment("s", "_x", "_y")} > 0 THEN if(_y < s.y2, -state, state)
        WHEN {side_of_segment("s", "_x", "_y")} = 0 THEN 0
        ELSE state END)
"""
_TEMP_COLUMNS = [
    "_x",
    "_y",
    *CELL_COLUMNS,
    "_segments",
    "_west",
    "_east",
    "_south",
    "_north",
]


class PolygonIndex:
    """Spatial index of polygons for large point-in-polygon joins.

    A polygon contains a point if it is inside an odd number of the polygon's `rings` and on none of
    their edges. This even-odd rule handles holes and multipolygons. Polygons are split into
    horizontal strips, indexed by the grid cells they span. Each point maps to one cell, so it is
    paired with each polygon at most once and tested against only one strip's edges, regardless of
    polygon size.

    Args:
        polygons: A `rings` column, or the output of `explode_boundary_segments`, plus the attribute
            columns to add to matching points. The attributes must uniquely identify a polygon.
        clip: Bounding box of the points to be joined. No cells are generated outside it.
        strip_height: Strip height in degrees, ideally about a quarter of a typical polygon's height.
    """

    def __init__(
        self, polygons: DataFrame, clip: Box = WORLD, strip_height: float = STRIP_HEIGHT
    ) -> None:
        self._height = strip_height
        self._width = strip_height * _CELL_ASPECT_RATIO
        attribute_cols = [
            name for name in polygons.columns if name not in ("rings", "segment")
        ]
        self.crs, segments = None, polygons
        if "rings" in polygons.columns:
            self.crs = polygons.schema["rings"].metadata.get("crs")
            # Shuffling whole polygons is cheaper than shuffling their edges to build the strips.
            segments = explode_boundary_segments(
                repartition_to_cores(polygons, *attribute_cols)
            )

        cell_y = explode_clipped_cells(
            "segment.y1", "segment.y2", self._height, clip.south, clip.north
        )
        west_sql, east_sql = row_extent_sql(self._height)
        strips = (
            segments.withColumn("cell_y", cell_y)
            .groupBy(*attribute_cols, "cell_y")
            .agg(
                F.expr("collect_list(segment) AS _segments"),
                F.expr(f"min({west_sql}) AS _west"),
                F.expr(f"max({east_sql}) AS _east"),
                F.expr("min(segment.y1) AS _south"),
                F.expr("max(segment.y2) AS _north"),
            )
        )
        cell_x = explode_clipped_cells(
            "_west", "_east", self._width, clip.west, clip.east
        )
        self._strips = LookupTable(strips.withColumn("cell_x", cell_x), CELL_COLUMNS)

    def join(
        self, df: DataFrame, how: str = "inner", point: Column | None = None
    ) -> DataFrame:
        """Join each row to every polygon that contains its point, adding the polygon's attributes.

        Args:
            df: The rows to join. Rows without coordinates match no polygon.
            how: Join type. 'left' also keeps unmatched rows, and 'anti' keeps only unmatched rows.
            point: A column from `make_point`. Defaults to the `lon` and `lat` columns.
        """
        points = df.select("*", make_point() if point is None else point)
        crs = points.schema["point"].metadata.get("crs")
        if crs and self.crs and crs != self.crs:
            raise ValueError(
                f"the points are in {crs} but the polygons are in {self.crs}"
            )
        probe_df = points.selectExpr(
            "* EXCEPT (point)",
            "point.x AS _x",
            "point.y AS _y",
            f"try_cast(floor(point.x / {sql_double(self._width)}) AS int) AS cell_x",
            f"try_cast(floor(point.y / {sql_double(self._height)}) AS int) AS cell_y",
        )
        return self._strips.join(probe_df, how, _CONTAINS_SQL).drop(*_TEMP_COLUMNS)
