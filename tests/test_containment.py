"""Tests for the point-in-polygon join against hand-computed cases and exact arithmetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from netcensus.config import Box
from netcensus.functions.columns import create_small_dataframe
from netcensus.functions.plane import RINGS_TYPE, make_point
from netcensus.operators.containment import PolygonIndex
from tests.support.brute_force import contains
from tests.support.tables import collect_sorted_rows

POINTS_SCHEMA = "lon double, lat double"


def make_rectangle(west, south, east, north):
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [
        ("holed", [make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 2, 2)]),
        ("notched", [[(4, 0), (4, 4), (6, 2), (8, 4), (8, 0)]]),
        ("two parts", [make_rectangle(10, 0, 11, 1), make_rectangle(12, 0, 13, 1)]),
        ("overlapping", [make_rectangle(2, 3, 3, 5)]),
        ("missing", None),
    ]
    return create_small_dataframe(spark, rows, f"name string, rings {RINGS_TYPE}")


def test_join_matches_only_interior_points(spark, shapes):
    inside = [
        (0.5, 0.5, "holed"),
        (0.5, 1, "holed"),
        (2.5, 3.5, "holed"),
        (2.5, 3.5, "overlapping"),
        (5, 2, "notched"),
        (12.5, 0.5, "two parts"),
    ]
    outside = [(1.5, 1.5), (6, 3), (11.5, 0.5), (None, 1), (1e300, -1e300)]
    on_boundary = [(1, 1.5), (1.5, 2), (4, 1), (0, 0), (5, 3), (6, 2)]
    points_df = create_small_dataframe(
        spark, [*{point[:2] for point in inside}, *outside, *on_boundary], POINTS_SCHEMA
    )
    index = PolygonIndex(shapes, strip_height=1)
    assert collect_sorted_rows(index.join(points_df)) == inside
    assert set(collect_sorted_rows(index.join(points_df, "anti"))) == {
        *outside,
        *on_boundary,
    }
    assert index.join(points_df, "left").count() == len(inside + outside + on_boundary)


@pytest.mark.parametrize("strip_height", [0.3, 1, 100])
@pytest.mark.parametrize("broadcast", [True, False])
def test_self_intersecting_polygons_at_any_cell_size(
    request, spark, strip_height, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    grid_points = list(product(range(-4, 5), repeat=2))
    polygons = [
        (
            fid,
            [rng.choices(grid_points, k=rng.randint(1, 9)) for _ in range(fid % 3 + 1)],
        )
        for fid in range(25)
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-9, 10), repeat=2)]
    polygons_df = create_small_dataframe(
        spark, polygons, f"fid int, rings {RINGS_TYPE}"
    )
    joined_df = PolygonIndex(polygons_df, strip_height=strip_height).join(
        create_small_dataframe(spark, points, POINTS_SCHEMA)
    )
    assert collect_sorted_rows(joined_df) == [
        (*p, fid) for p in points for fid, r in polygons if contains(r, *p)
    ]


def test_oversized_polygon_is_clipped_to_bounding_box(spark):
    rings = [make_rectangle(-1e12, -1e12, 1e12, 1e12)]
    oversized_df = create_small_dataframe(
        spark, [(1, rings)], f"n int, rings {RINGS_TYPE}"
    )
    index = PolygonIndex(oversized_df, clip=Box(south=0, north=0.01, west=0, east=0.01))
    assert (
        index.join(
            create_small_dataframe(spark, [(0, 0), (0.01, 0.01)], POINTS_SCHEMA)
        ).count()
        == 2
    )


def test_outlier_vertex_yields_sliver_without_grid_explosion(spark):
    sliver = [[(-70.5, -33.5), (-70.5, -33.49), (0, 0)]]
    index = PolygonIndex(
        create_small_dataframe(spark, [(1, sliver)], f"n int, rings {RINGS_TYPE}")
    )
    points_df = create_small_dataframe(
        spark, [(-35.25, -16.748), (-35.25, -16.7)], POINTS_SCHEMA
    )
    assert collect_sorted_rows(index.join(points_df)) == [(-35.25, -16.748, 1)]


def test_join_rejects_points_with_mismatched_crs(spark, shapes):
    index = PolygonIndex(
        shapes.withMetadata("rings", {"crs": "EPSG:4674"}), strip_height=1
    )
    with pytest.raises(ValueError, match="EPSG:3857"):
        index.join(
            create_small_dataframe(spark, [], POINTS_SCHEMA),
            point=make_point(crs="EPSG:3857"),
        )
