"""Test candidate pair generation on a grid that adapts to segment density."""

from __future__ import annotations

import math
import random

import pytest

from netcensus.analytics.block_geometry import (
    flag_geometry_errors,
    find_neighbours,
    snap_outside_points,
)
from netcensus.analytics.block_repair import repair_polygons
from netcensus.config import SANTIAGO
from netcensus.functions import plane
from netcensus.functions.columns import create_small_dataframe
from netcensus.operators.gaps import closest_edge_candidates, boundary_distances
from netcensus.operators.segments import (
    explode_boundary_segments,
    find_intersection_candidates,
)
from tests.support.brute_force import contains
from tests.support.odd_town import grid_to_lon_lat, make_rectangle
from tests.support.tables import collect_sorted_rows

MAP_SCHEMA = (
    f"fid bigint, commune string, zone bigint, block bigint, rings {plane.RINGS_TYPE}"
)


def make_circle(
    num_vertices: int, center_x: float, radius: float
) -> list[tuple[float, float]]:
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    return [
        (center_x + radius * math.cos(angle), radius * math.sin(angle))
        for angle in angles
    ]


@pytest.mark.parametrize("crowded", [3, 1000])
def test_finds_all_intersections_at_any_subdivision_depth(spark, crowded):
    rng = random.Random(9)
    random_rings = [
        [(rng.uniform(-scale, scale), rng.uniform(-scale, scale)) for _ in range(40)]
        for scale in (1e6, 1.0, 1e-2, 1e-3, 1e-5, 1e-7)
    ]
    segments_df = explode_boundary_segments(
        create_small_dataframe(spark, [(1, "", 1, 1, random_rings)], MAP_SCHEMA).select(
            "rings"
        )
    )
    all_pairs_df = segments_df.toDF("a").join(segments_df.toDF("b")).filter("a < b")
    candidates_df = find_intersection_candidates(
        segments_df, crowded=crowded
    ).distinct()
    crosses = plane.segments_cross("a", "b")
    assert collect_sorted_rows(candidates_df.filter(crosses)) == collect_sorted_rows(
        all_pairs_df.filter(crosses)
    )


def test_handles_boundary_with_many_vertices_in_one_cell(spark):
    simple_ring = make_circle(100_000, 0.0005, 0.0004)
    self_intersecting_ring = make_circle(100_000, 0.01, 0.0004)
    self_intersecting_ring[0], self_intersecting_ring[2000] = (
        self_intersecting_ring[2000],
        self_intersecting_ring[0],
    )
    rings = [simple_ring, make_circle(4, 0.0015, 0.0004), self_intersecting_ring]
    polygons_df = create_small_dataframe(
        spark, [(i, "", 1, i, [ring]) for i, ring in enumerate(rings)], MAP_SCHEMA
    )
    assert collect_sorted_rows(
        flag_geometry_errors(polygons_df).filter("crossing").select("fid")
    ) == [(2,)]
    assert collect_sorted_rows(find_neighbours(polygons_df)) == [
        (0, 1, pytest.approx(2e-4)),
        (1, 0, pytest.approx(2e-4)),
    ]


@pytest.mark.parametrize(
    ("other", "gap"), [((0.00075, 0.0002), 1e-4), ((0.00025, 0.00015), 5e-5)]
)
def test_candidate_pairs_per_edge_are_bounded_for_dense_boundaries(spark, other, gap):
    num_vertices = 16_000
    rows = [
        (0, [make_circle(num_vertices, 0.00025, 0.0002)]),
        (1, [make_circle(num_vertices, *other)]),
    ]
    shapes_df = create_small_dataframe(
        spark, rows, f"shape bigint, rings {plane.RINGS_TYPE}"
    )
    assert closest_edge_candidates(shapes_df, 0.0003).count() < 50 * num_vertices
    assert collect_sorted_rows(boundary_distances(shapes_df, 0.0003)) == [
        (0, 1, pytest.approx(gap))
    ]


@pytest.mark.parametrize("stray", [(350_000.0, 6_300_000.0), (1e307, 1.7e308)])
def test_handles_vertex_far_outside_lon_lat_range(spark, stray):
    # Synthetic geometry error: a square with a northward spike that crosses the square above it.
    spiked_ring = [
        grid_to_lon_lat(0, 0),
        grid_to_lon_lat(0, 4),
        stray,
        grid_to_lon_lat(4, 4),
        grid_to_lon_lat(4, 0),
        grid_to_lon_lat(0, 0),
    ]
    rings = [spiked_ring, make_rectangle(5, -4, 9, 3), make_rectangle(-8, 20, 12, 24)]
    polygons_df = create_small_dataframe(
        spark, [(i, "", 1, i, [ring]) for i, ring in enumerate(rings)], MAP_SCHEMA
    )
    dump_df = create_small_dataframe(
        spark, [tuple(map(repr, grid_to_lon_lat(-1, 2)))], "lon string, lat string"
    )

    error_rows = collect_sorted_rows(flag_geometry_errors(polygons_df))
    neighbour_rows = collect_sorted_rows(find_neighbours(polygons_df).filter("fid = 0"))
    repaired_by_fid = {row.fid: row for row in repair_polygons(polygons_df).collect()}
    snapped_rows = collect_sorted_rows(
        snap_outside_points(dump_df, polygons_df, SANTIAGO).select(
            "fid", "distance_deg"
        )
    )
    assert (
        [error_row[0] for error_row in error_rows]
        == sorted(repaired_by_fid)
        == [0, 1, 2]
    )
    assert (neighbour_rows[0], snapped_rows) == ((0, 1, 1 / 4096), [(0, 1 / 4096)])
    assert repaired_by_fid[1].outcome == "whole"
    if stray[1] < 1e9:
        assert not any(flag for error_row in error_rows for flag in error_row[1:])
        assert neighbour_rows[1:] == [(0, 2, 0)]
        assert [
            (repaired_by_fid[fid].outcome, repaired_by_fid[fid].open_chains)
            for fid in (0, 2)
        ] == [
            ("whole", 0),
            ("trimmed", 0),
        ]
        for point, expected_fid in (
            (grid_to_lon_lat(2, 2), 0),
            (grid_to_lon_lat(3, 22), 0),
            (grid_to_lon_lat(-4, 22), 2),
            (grid_to_lon_lat(10, 22), 2),
        ):
            assert [
                fid
                for fid, row in repaired_by_fid.items()
                if contains(row.rings, *point)
            ] == [expected_fid]
