"""Geometry metrics, validation and tolerant point matching for census polygons.

`polygons` has the columns `fid`, `commune`, `zone`, `block` and `rings`. Distances are planar, in
degrees. Edges are compared only with other edges that pass through the same small grid cell.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcensus.analytics.networks import AREA_PATH, filter_to_box
from netcensus.config import Box
from netcensus.functions import plane
from netcensus.functions.columns import with_columns_once, sql_double
from netcensus.functions.text import with_parsed_coordinates
from netcensus.operators.containment import PolygonIndex
from netcensus.operators.gaps import boundary_distances
from netcensus.operators.joins import LookupTable
from netcensus.operators.partitions import repartition_to_cores
from netcensus.operators.segments import (
    CELL_COLUMNS,
    EDGE_CELL_SIZE,
    explode_boundary_segments,
    with_grid_cell,
    explode_segment_cells,
    find_intersection_candidates,
)
from netcensus.workspace import checkpoint, run_concurrently

# About 30 m, enough to span a street.
STREET_WIDTH = 0.0003
KM_PER_DEGREE = 111.195

# Point-to-edge joins use a coarser grid than edge-to-edge joins to keep the edge table small.
_SNAP_CELL_SIZE = 4 * EDGE_CELL_SIZE

# Distances and areas that differ by less than this are treated as equal.
_TOLERANCE = 1e-12


def summarize_outlines(polygons: DataFrame) -> DataFrame:
    """Replace `rings` with the ring count, vertex count, bounding box and perimeter."""
    edge_length = "if(i = 0, 0D, hypot(p.x - ring[i - 1].x, p.y - ring[i - 1].y))"
    edge_lengths = (
        f"flatten(transform(rings, ring -> transform(ring, (p, i) -> {edge_length})))"
    )
    return polygons.withColumn("vertices", F.flatten("rings")).selectExpr(
        *[name for name in polygons.columns if name != "rings"],
        "coalesce(array_size(rings), 0) AS ring_count",
        "coalesce(array_size(vertices), 0) AS vertex_count",
        "array_min(vertices.x) AS min_lon",
        "array_min(vertices.y) AS min_lat",
        "array_max(vertices.x) AS max_lon",
        "array_max(vertices.y) AS max_lat",
        f"aggregate({edge_lengths}, 0D, (total, step) -> total + step) AS perimeter",
    )


def with_area(polygons: DataFrame) -> DataFrame:
    """Add `area_km2`, excluding holes. The area is null for a polygon without vertices."""
    with_planar_area = with_columns_once(
        polygons,
        square_degrees=F.expr(f"abs({plane.signed_area('rings')})"),
        latitudes=F.expr("flatten(rings).y"),
    )
    mid_lat_radians = F.expr(
        "radians((array_min(latitudes) + array_max(latitudes)) / 2)"
    )
    area = _zero_if_tiny("square_degrees") * KM_PER_DEGREE**2 * F.cos(mid_lat_radians)
    return with_planar_area.select(*polygons.columns, area.alias("area_km2"))


def compute_network_density(polygons: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute each polygon's area, network count and density from one year of `networks`."""
    counts = networks.groupBy("fid").agg(F.count("*").alias("networks"))
    areas = with_area(polygons).select("fid", "area_km2")
    joined = areas.join(counts, "fid", "left").fillna({"networks": 0})
    return joined.withColumn("networks_per_km2", F.try_divide("networks", "area_km2"))


def with_vendor_shares(
    polygons: DataFrame, networks: DataFrame, vendors: Mapping[str, str]
) -> DataFrame:
    """Add each polygon's `networks` count and vendor shares (null if no networks) for one year."""
    shares = [
        (F.count_if(F.col("vendor") == name) / F.count("*")).alias(f"share_{alias}")
        for alias, name in vendors.items()
    ]
    counts = networks.groupBy("fid").agg(F.count("*").alias("networks"), *shares)
    return polygons.join(counts, "fid", "left").fillna({"networks": 0})


def flag_geometry_errors(polygons: DataFrame) -> DataFrame:
    """Flag errors in each polygon that would distort the point-in-polygon join.

    Detects `missing`, unclosed, degenerate or self-intersecting (`crossing`) rings, area codes
    shared with another polygon, and geometry that is an exact `duplicate_of` a lower `fid`.
    """
    self_intersecting = (
        find_intersection_candidates(
            explode_boundary_segments(polygons.select("fid", "rings")), within=["fid"]
        )
        .filter(plane.segments_cross("a", "b"))
        .groupBy("fid")
        .agg(F.lit(True).alias("crossing"))
    )
    area_paths = polygons.groupBy(*AREA_PATH).agg(F.expr("count(*) > 1 AS shared_path"))
    duplicates = _assign_shape_ids(polygons).filter("shape < fid")

    def any_ring(predicate: str) -> str:
        return f"coalesce(exists(rings, ring -> {predicate}), false)"

    flags = polygons.selectExpr(
        "fid",
        *AREA_PATH,
        "coalesce(array_size(rings), 0) = 0 AS missing",
        f"{any_ring('NOT (get(ring, 0) <=> try_element_at(ring, -1))')} AS open_ring",
        f"{any_ring(plane.is_degenerate_ring('ring'))} AS short_ring",
    )
    return (
        LookupTable(area_paths.filter("shared_path"), AREA_PATH)
        .join(flags, "left")
        .join(self_intersecting, "fid", "left")
        .join(duplicates, "fid", "left")
        .fillna({"crossing": False, "shared_path": False})
        .selectExpr(
            "fid",
            "missing",
            "open_ring",
            "short_ring",
            "crossing",
            "shared_path",
            "shape AS duplicate_of",
        )
    )


def find_overlapping_matches(
    dumps: DataFrame, polygons: DataFrame, box: Box
) -> DataFrame:
    """Find polygon pairs that both contain a dump row's point and would double-count it.

    Positions are first grouped by the set of shapes that contain them, and identical polygons stay
    deduplicated until the last step, so pairs are generated once per overlap instead of per row.
    """
    shape_ids = checkpoint(_assign_shape_ids(polygons, *AREA_PATH))
    index = PolygonIndex(_deduplicate_shapes(polygons, shape_ids), clip=box)
    totals = [F.sum(name).alias(name) for name in ("row_count", "position_count")]
    shape_pairs = (
        index.join(_count_rows_by_position(dumps, box))
        .groupBy("lat", "lon", "row_count")
        .agg(F.sort_array(F.collect_list("shape")).alias("shapes"))
        .groupBy("shapes")
        .agg(totals[0], F.count("*").alias("position_count"))
        .selectExpr("*", "posexplode(shapes) AS (i, shape_a)")
        .selectExpr("*", "explode(slice(shapes, i + 1, size(shapes))) AS shape_b")
        .groupBy("shape_a", "shape_b")
        .agg(*totals)
    )
    return _expand_to_record_pairs(shape_pairs, shape_ids).selectExpr(
        "least(fid_a, fid_b) AS fid_a",
        "greatest(fid_a, fid_b) AS fid_b",
        "row_count",
        "position_count",
        f"{' AND '.join(f'{name}_a = {name}_b' for name in AREA_PATH)} AS same_path",
    )


def count_rows_per_polygon(dump: DataFrame, polygons: DataFrame) -> DataFrame:
    """Replace `rings` with the bounding box and the `row_count` of dump rows inside the polygon.

    `polygons` must be materialized, and its other columns must uniquely identify a polygon.
    """
    key_cols = [name for name in polygons.columns if name != "rings"]
    matches = PolygonIndex(polygons).join(
        with_parsed_coordinates(dump.select("lat", "lon"))
    )
    bounds = summarize_outlines(polygons).select(
        *key_cols, "min_lon", "min_lat", "max_lon", "max_lat"
    )
    joined = bounds.join(matches.groupBy(*key_cols).count(), key_cols, "left")
    return joined.withColumnRenamed("count", "row_count").fillna({"row_count": 0})


def snap_outside_points(
    dump: DataFrame, polygons: DataFrame, box: Box, max_distance: float = STREET_WIDTH
) -> DataFrame:
    """Snap each position outside all polygons to the nearest one within `max_distance`, if any."""
    geometries = polygons.select("fid", "rings")
    search_radius = max_distance + _TOLERANCE
    edge_cells = explode_segment_cells(
        explode_boundary_segments(geometries), _SNAP_CELL_SIZE, search_radius, box
    )
    index, edge_lookup = run_concurrently(
        dump.sparkSession,
        lambda: PolygonIndex(geometries, clip=box),
        lambda: LookupTable(edge_cells, CELL_COLUMNS),
    )
    distance = plane.distance_to_segment("segment", "lon", "lat")
    unmatched = with_grid_cell(
        index.join(_count_rows_by_position(dump, box), "anti"),
        "lon",
        "lat",
        _SNAP_CELL_SIZE,
    )
    position_cols = ["lat", "lon", "row_count"]
    min_distance = F.min("distance_deg").over(Window.partitionBy(*position_cols))
    return (
        edge_lookup.join(
            unmatched, "left", f"{distance} <= {sql_double(search_radius)}"
        )
        .withColumn("distance_deg", F.expr(distance))
        .withColumn("distance_deg", _zero_if_tiny("distance_deg"))
        .withColumn("tied", F.col("distance_deg") <= min_distance + _TOLERANCE)
        .groupBy(*position_cols)
        .agg(F.expr("min(if(tied, struct(fid, distance_deg), NULL)) AS best"))
        .select(*position_cols, "best.*")
    )


def find_neighbours(
    polygons: DataFrame, max_distance: float = STREET_WIDTH
) -> DataFrame:
    """Return symmetric (`fid`, `neighbour_fid`) pairs with boundaries within `max_distance`."""
    shape_ids = checkpoint(_assign_shape_ids(polygons))
    distances = boundary_distances(
        repartition_to_cores(_deduplicate_shapes(polygons, shape_ids), "shape"),
        max_distance,
    )
    non_empty = polygons.filter("array_size(flatten(rings)) > 0").select("fid")
    duplicate_shapes = (
        shape_ids.filter("shape < fid")
        .join(non_empty, "fid")
        .select("shape")
        .distinct()
    )
    pairs = _expand_to_record_pairs(
        distances.union(duplicate_shapes.select("shape", "shape", F.lit(0.0))),
        shape_ids,
    )
    return pairs.select(
        F.expr("stack(2, fid_a, fid_b, fid_b, fid_a) AS (fid, neighbour_fid)"),
        _zero_if_tiny("gap").alias("gap_deg"),
    )


def build_edition_crosswalk(
    networks: DataFrame, revised_index: PolygonIndex
) -> DataFrame:
    """Build a crosswalk from each `fid` to a revised map, weighted by one year of `networks`.

    Revised polygons are keyed by `layer` and `record_no`. Both are null for networks outside every
    revised polygon, so the `weight` values of a `fid` always sum to 1.
    """
    positions = networks.groupBy("fid", "lat", "lon").count()
    overlap_counts = (
        revised_index.join(positions, "left")
        .groupBy(*positions.columns)
        .agg(F.min(F.struct("layer", "record_no")).alias("record"))
        .groupBy("fid", "record.layer", "record.record_no")
        .agg(F.sum("count").alias("networks"))
    )
    total = F.sum("networks").over(Window.partitionBy("fid"))
    return overlap_counts.withColumn("weight", F.col("networks") / total)


def _zero_if_tiny(col_name: str) -> Column:
    return F.expr(f"if({col_name} < {sql_double(_TOLERANCE)}, 0D, {col_name})")


def _count_rows_by_position(dumps: DataFrame, box: Box) -> DataFrame:
    return (
        filter_to_box(dumps, box)
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("row_count"))
    )


def _assign_shape_ids(polygons: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign each polygon with rings a `shape` id: the lowest `fid` with identical rings."""
    non_empty = polygons.filter("array_size(rings) > 0")
    shapes = non_empty.groupBy("rings").agg(
        F.min("fid").alias("first"), F.max("fid").alias("last")
    )
    joined = LookupTable(shapes.filter("first < last"), ["rings"]).join(
        non_empty, "left"
    )
    return joined.select(F.coalesce("first", "fid").alias("shape"), "fid", *extra_cols)


def _deduplicate_shapes(polygons: DataFrame, shape_ids: DataFrame) -> DataFrame:
    return polygons.join(shape_ids.filter("shape = fid"), "fid").select(
        "shape", "rings"
    )


def _expand_to_record_pairs(shape_pairs: DataFrame, shape_ids: DataFrame) -> DataFrame:
    """Expand shape pairs with `shape_a <= shape_b` into unique pairs of distinct polygons."""
    pairs = shape_pairs
    for suffix in "ab":
        suffixed = shape_ids.toDF(*[f"{name}_{suffix}" for name in shape_ids.columns])
        pairs = pairs.join(suffixed, f"shape_{suffix}")
    return pairs.filter("shape_a < shape_b OR fid_a < fid_b")
