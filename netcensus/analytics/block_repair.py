"""Repair invalid census polygons so that every point lies in at most one polygon.

Most polygons are valid and pass through unchanged. The rest are rebuilt with an edge overlay:

1. Split edges wherever another edge touches or crosses them, so segments meet only at endpoints.
2. Test a probe point just left and right of each segment to find the polygon that owns that side.
3. Assign each segment with different owners on its two sides to the boundary of both.
4. Assemble each polygon's segments into closed rings.

Steps 1 to 3 are joins and aggregations over edges. Step 4 processes one polygon at a time.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netcensus.config import Box
from netcensus.functions import plane
from netcensus.functions.columns import sql_double, union_all
from netcensus.operators.containment import STRIP_HEIGHT, PolygonIndex
from netcensus.operators.joins import LookupTable
from netcensus.operators.partitions import repartition_to_cores
from netcensus.operators.segments import (
    adaptive_cell_size,
    explode_boundary_segments,
    segment_sql,
    find_intersection_candidates,
)
from netcensus.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

# In degrees. A vertex within 0.1 mm of an edge is treated as lying on it. The probe offset is much
# smaller than that tolerance, but still well above floating-point error.
_SNAP_TOLERANCE = 1e-9
_PROBE_OFFSET = 1e-12

# A polygon whose edges would span more strips than this is indexed with a larger strip height.
_MAX_STRIPS = 256


def repair_polygons(polygons: DataFrame) -> DataFrame:
    """Replace `rings` with closed, non-self-intersecting rings that overlap no other polygon.

    Overlapping area goes to the lowest `fid`, the same tie-break used to locate networks. Exterior
    rings are clockwise and holes anticlockwise. The added `outcome` is 'whole', 'trimmed' (some
    area lost), 'covered' (all area lost) or 'no_area' (no area to begin with); the last two have
    null rings. `open_chains` counts boundary chains that failed to close due to rounding error.
    Each is closed with a straight edge, so affected polygons should be reviewed.
    """
    segments = explode_boundary_segments(
        repartition_to_cores(polygons.select("fid", "rings"), "fid")
    )
    edges = checkpoint(segments.where(f"{plane.length('segment')} > 0"))
    contacts, side_claims = run_concurrently(
        polygons.sparkSession,
        lambda: checkpoint(_find_edge_contacts(edges)),
        lambda: _find_side_claims(edges),
    )
    candidates = checkpoint(
        _find_repair_candidates(polygons, edges, contacts, side_claims)
    )

    split_edges = checkpoint(
        _split_segments(edges.join(candidates, "fid"), contacts.where("x IS NOT NULL"))
    )
    split_edges = checkpoint(
        _split_segments(
            split_edges, _find_intersections(split_edges.select("segment").distinct())
        )
    )
    rebuilt = _rebuild_polygons(
        polygons.drop("rings").join(candidates, "fid"), split_edges
    )
    valid_polygons = polygons.join(candidates, "fid", "anti").withColumn(
        "outcome", F.lit("whole")
    )
    repaired = union_all([rebuilt, valid_polygons]).fillna({"open_chains": 0})
    return repaired.withMetadata("rings", polygons.schema["rings"].metadata)


def _find_repair_candidates(
    polygons: DataFrame, edges: DataFrame, contacts: DataFrame, side_claims: DataFrame
) -> DataFrame:
    """Return the `fid` of every polygon that is not one simple clockwise ring without overlaps."""
    is_single_clockwise_ring = f"""array_size(rings) = 1 AND get(get(rings, 0), 0) = try_element_at(get(rings, 0), -1)
                AND {plane.signed_area("rings")} < 0"""
    segment_refs = union_all(
        [edges.withColumn("side", F.lit(0)), side_claims, contacts.select("segment")]
    )
    segment_refs = checkpoint(segment_refs)
    conflicting_segments = (
        segment_refs.groupBy("segment")
        .agg(
            F.expr(
                "any(side IS NULL) OR count_if(side > 0) > 1 OR count_if(side < 0) > 1 AS bad"
            )
        )
        .where("bad")
    )
    # A valid polygon uses each of its edges once and lies on exactly one side of it.
    usage_counts = segment_refs.groupBy("segment", "fid").agg(
        F.expr("count_if(side = 0) AS drawn"), F.expr("count_if(side != 0) AS sides")
    )
    violations = [
        polygons.where(f"NOT coalesce({is_single_clockwise_ring}, false)"),
        LookupTable(conflicting_segments, ["segment"]).join(segment_refs, "semi"),
        usage_counts.where("drawn != 1 OR sides != 1"),
    ]
    return union_all(df.select("fid") for df in violations).dropna().distinct()


def _rebuild_polygons(attributes: DataFrame, segments: DataFrame) -> DataFrame:
    side_claims = checkpoint(_find_side_claims(segments))
    join_keys = ["segment", "side"]
    owners = LookupTable(
        side_claims.groupBy(*join_keys).agg(F.min("fid").alias("owner")), join_keys
    )
    outcomes = (
        owners.join(side_claims)
        .groupBy("fid")
        .agg(
            F.expr(
                """CASE WHEN every(fid = owner) THEN 'whole'
                           WHEN any(fid = owner) THEN 'trimmed' ELSE 'covered' END AS outcome"""
            )
        )
    )
    with_outcome = attributes.join(outcomes, "fid", "left").fillna(
        {"outcome": "no_area"}
    )
    return with_outcome.join(_assemble_rings(owners.table), "fid", "left")


def _find_edge_contacts(edges: DataFrame) -> DataFrame:
    """Return a row per vertex (`x`, `y`) lying on a `segment`, and null coordinates per crossing."""
    endpoints = ", ".join(
        f"{s}, {other}.x{i}, {other}.y{i}" for s, other in ("ab", "ba") for i in "12"
    )
    is_on_segment = f"""{plane.distance_to_segment("segment", "x", "y")} <= {sql_double(_SNAP_TOLERANCE)}
        AND NOT (x = segment.x1 AND y = segment.y1 OR x = segment.x2 AND y = segment.y2)"""
    return (
        find_intersection_candidates(
            edges.select("segment").distinct(), reach=_SNAP_TOLERANCE
        )
        .selectExpr(
            f"{plane.segments_cross('a', 'b')} AS crossed",
            f"stack(6, {endpoints}, a, NULL, NULL, b, NULL, NULL) AS (segment, x, y)",
        )
        .where(f"if(x IS NULL, crossed, {is_on_segment})")
    )


def _find_intersections(segments: DataFrame) -> DataFrame:
    """Return the crossing points (`x`, `y`) of each `segment`, identical for both segments."""
    start_side, end_side = (
        plane.side_of_segment("b", f"a.x{i}", f"a.y{i}") for i in (1, 2)
    )
    fraction = f"({start_side} / ({start_side} - {end_side}))"
    return (
        find_intersection_candidates(segments)
        .where(plane.segments_cross("a", "b"))
        .selectExpr(
            "explode(array(a, b)) AS segment",
            f"a.x1 + {fraction} * (a.x2 - a.x1) AS x",
            f"a.y1 + {fraction} * (a.y2 - a.y1) AS y",
        )
    )


def _split_segments(segments: DataFrame, split_points: DataFrame) -> DataFrame:
    """Split each segment at its points in `split_points`."""
    sorted_points = (
        split_points.withColumn(
            "along", F.expr(plane.projection_fraction("segment", "x", "y"))
        )
        .where("along > 0 AND along < 1")
        .groupBy("segment")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(along, struct(x, y) AS at))).at AS cuts"
            )
        )
    )
    start, end = (
        f"array(struct(segment.x{i} AS x, segment.y{i} AS y))" for i in (1, 2)
    )
    return (
        LookupTable(sorted_points, ["segment"])
        .join(segments, "left")
        .selectExpr("fid", f"concat({start}, coalesce(cuts, array()), {end}) AS path")
        .selectExpr("*", "explode(sequence(1, size(path) - 1)) AS i")
        .selectExpr("fid", f"{segment_sql('path[i - 1]', 'path[i]')} AS segment")
    )


def _find_side_claims(segments: DataFrame) -> DataFrame:
    """Find the polygons (`fid`) on each `side` of every distinct segment: 1 is left, -1 right."""
    # Rounding error grows with magnitude, so scale the probe offset for coordinates beyond 180.
    scale_factors = ", ".join(
        f"abs(segment.{coord}) / 180" for coord in ("x1", "y1", "x2", "y2")
    )
    offset = f"side * {sql_double(_PROBE_OFFSET)} / {plane.length('segment')} * greatest(1D, {scale_factors})"
    probes = (
        repartition_to_cores(segments.select("segment").distinct(), "segment")
        .selectExpr("segment AS piece", "segment", "explode(array(1, -1)) AS side")
        .selectExpr(
            "piece",
            "side",
            f"(segment.x1 + segment.x2) / 2 - (segment.y2 - segment.y1) * {offset} AS lon",
            f"(segment.y1 + segment.y2) / 2 + (segment.x2 - segment.x1) * {offset} AS lat",
        )
    )
    strip_heights, metrics = checkpoint_with_metrics(
        segments.groupBy("fid").agg(
            F.max(adaptive_cell_size(_MAX_STRIPS)).alias("height")
        ),
        heights=F.collect_set("height"),
    )

    def match_probes(height: float) -> DataFrame:
        height_segments = segments.join(
            strip_heights.where(F.col("height") == height), "fid", "semi"
        )
        limit = min(height * 2**30, sys.float_info.max)
        return PolygonIndex(
            height_segments, Box(-limit, limit, -limit, limit), height
        ).join(probes)

    side_claims = union_all(map(match_probes, metrics["heights"] or [STRIP_HEIGHT]))
    return side_claims.selectExpr("piece AS segment", "side", "fid")


def _assemble_rings(owners: DataFrame) -> DataFrame:
    """Build the `rings` and `open_chains` count for each `fid` that owns any area."""
    schema = StructType.fromDDL(
        f"fid bigint, open_chains int, rings {plane.RINGS_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)

    def trace_rings(fid: int, steps: list[list[float]]) -> dict:
        adjacency = defaultdict(list)
        for x1, y1, x2, y2 in steps:
            adjacency[x1, y1].append((x2, y2))
        rings, open_chains = [], 0
        for start in list(adjacency):
            path, path_index = [start], {start: 0}
            while adjacency[path[-1]]:
                vertex = adjacency[path[-1]].pop()
                if vertex in path_index:
                    # Close the ring at the first repeated vertex so it cannot touch itself.
                    rings.append([*path[path_index[vertex] :], vertex])
                    while path[-1] != vertex:
                        del path_index[path.pop()]
                else:
                    path_index[vertex] = len(path)
                    path.append(vertex)
            open_chains += len(path) > 1
            if len(path) > 2:
                rings.append([*path, start])
        return {"fid": fid, "open_chains": open_chains, "rings": rings}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [trace_rings(**record) for record in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Orient each edge with its owner on the right, which makes exterior rings clockwise.
    directed_edges = (
        owners.groupBy("segment")
        .agg(
            F.expr("max(if(side = 1, owner, NULL)) AS on_left"),
            F.expr("max(if(side = -1, owner, NULL)) AS on_right"),
        )
        .where("NOT (on_left <=> on_right)")
        .select("on_left", "on_right", "segment.*")
        .selectExpr(
            "stack(2, on_right, array(x1, y1, x2, y2), on_left, array(x2, y2, x1, y1))"
            " AS (fid, step)"
        )
        .where("fid IS NOT NULL")
    )
    sorted_edges = F.sort_array(F.collect_list("step")).alias("steps")
    return (
        directed_edges.groupBy("fid")
        .agg(sorted_edges)
        .mapInArrow(process_batches, schema)
    )
