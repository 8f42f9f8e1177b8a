"""Test nearest-neighbour search and density clustering against brute-force pairwise distances."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from netcensus.functions.columns import create_small_dataframe
from netcensus.operators.density import density_clusters
from netcensus.operators.nearest import find_nearest
from netcensus.plans import market
from tests.support import brute_force
from tests.support.plans import shuffled_rows
from tests.support.tables import run_query, collect_sorted_rows

DATA_DIR_FIXTURES = ["town_dir", "sample_dir"]
LATEST_NETWORKS_SQL = (
    "SELECT bssid, lat, lon, vendor FROM located_networks WHERE year = 2019"
)
DEGREES_PER_METRE = 1 / 111_195


def generate_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate random (lat, lon) positions, with some duplicates appended.

    Samples a dense cluster, a town, the antimeridian, the North Pole and the whole globe.
    """
    regions = [
        (-33.4, -70.6, 1e-5),
        (-33.4, -70.6, 2e-3),
        (0, 180, 4e-4),
        (89.999, 0, 9e-4),
    ]
    points = []
    for lat, lon, spread in rng.choices([*regions, (0, 0, 89)], k=count):
        unwrapped_lon = lon + rng.uniform(-spread, spread)
        points.append(
            (lat + rng.uniform(-spread, spread), (unwrapped_lon + 180) % 360 - 180)
        )
    return points + points[:9] * 3


@pytest.mark.parametrize(
    ("count", "max_m"), [(1, math.inf), (1500, math.inf), (1500, 20.0)]
)
@pytest.mark.parametrize("broadcast", [True, False])
def test_find_nearest_matches_brute_force(request, spark, count, max_m, broadcast):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    rng = random.Random(count)
    targets = generate_positions(rng, count)
    query_points = sorted({*generate_positions(rng, 600), targets[0]})
    labelled_targets = [(label, *position) for label, position in enumerate(targets)]
    nearest_df = find_nearest(
        create_small_dataframe(spark, query_points * 2, "lat double, lon double"),
        create_small_dataframe(
            spark, labelled_targets, "label int, lat double, lon double"
        ),
        max_m=max_m,
    )
    distance_matrix = brute_force.pairwise_distances_m(
        *zip(*query_points), *zip(*targets)
    )
    assert collect_sorted_rows(nearest_df) == [
        (*query_point, distances_m.argmin(), pytest.approx(distances_m.min()))
        for query_point, distances_m in zip(query_points, distance_matrix)
        if distances_m.min() <= max_m
    ]


def test_find_nearest_omits_groups_without_targets(spark):
    schema = "g string, lat double, lon double"
    queries_df = create_small_dataframe(
        spark, [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)], schema
    )
    targets_df = create_small_dataframe(spark, [("b", 1, 1, 7)], f"{schema}, label int")
    assert collect_sorted_rows(find_nearest(queries_df, targets_df, within=["g"])) == [
        ("b", 1, 1, 7, 0)
    ]


@pytest.mark.parametrize("min_points", [1, 5, 40])
def test_density_clusters_match_brute_force(spark, as_if_large, min_points):
    points = [
        (key, *point)
        for key, point in enumerate(generate_positions(random.Random(5), 1500))
    ]
    points_df = create_small_dataframe(spark, points, "key int, lat double, lon double")
    expected = brute_force.density_clusters(points, 25.0, min_points)
    assert (
        collect_sorted_rows(density_clusters(points_df, "key", 25.0, min_points))
        == expected
    )


def test_clusters_groups_separated_by_about_the_radius(spark, as_if_large):
    rng, points = random.Random(6), []
    for group_index in range(80):
        north = group_index // 2 * 300
        east = group_index % 2 * rng.uniform(26, 32)
        for _ in range(12):
            offset_m = north + rng.uniform(-3, 3), east + rng.uniform(-3, 3)
            points.append(
                (len(points), *(DEGREES_PER_METRE * value for value in offset_m))
            )
    points_df = create_small_dataframe(spark, points, "key int, lat double, lon double")
    expected = brute_force.density_clusters(points, 25.0, 3)
    assert 40 < len({cluster for _, _, cluster in expected}) < 80
    assert collect_sorted_rows(density_clusters(points_df, "key", 25.0, 3)) == expected


def test_clusters_dense_area_without_shuffling_point_pairs(spark):
    rng = random.Random(7)
    points = [
        (key, *(DEGREES_PER_METRE * rng.uniform(-250, 250) for _ in "ne"))
        for key in range(3000)
    ]
    points_df = create_small_dataframe(spark, points, "key int, lat double, lon double")
    with shuffled_rows(spark) as row_counts:
        actual = collect_sorted_rows(density_clusters(points_df, "key", 25.0, 5))
    assert actual == brute_force.density_clusters(points, 25.0, 5)
    assert 0 < sum(row_counts) < 5 * len(points)


def test_clusters_dense_hotspots_with_surrounding_points(spark):
    rng = random.Random(8)
    offsets_m = [(rng.uniform(-200, 200), rng.uniform(-200, 200)) for _ in range(300)]
    for north, east in [(7, 7), (7, 35), (-94, 7), (-94, 37), (108, -108)]:
        hotspot = [
            (north + rng.uniform(-2, 2), east + rng.uniform(-2, 2)) for _ in range(400)
        ]
        offsets_m += hotspot + hotspot[:5]
    points = [
        (key, DEGREES_PER_METRE * north, DEGREES_PER_METRE * east)
        for key, (north, east) in enumerate(offsets_m)
    ]
    points_df = create_small_dataframe(
        spark, [*points, (9999, None, 0.0)], "key int, lat double, lon double"
    )
    expected = [*brute_force.density_clusters(points, 25.0, 5), (9999, "noise", None)]
    assert collect_sorted_rows(density_clusters(points_df, "key", 25.0, 5)) == expected


@pytest.mark.parametrize("min_points", [3, 12])
def test_mixed_tile_and_join_strategies_match_brute_force(
    spark, as_if_large, monkeypatch, min_points
):
    monkeypatch.setattr("netcensus.operators.density._PACKED_SITES", 3)
    rng = random.Random(min_points)
    points = [
        (key, *(DEGREES_PER_METRE * rng.gauss(0, 220) for _ in "ne"))
        for key in range(1500)
    ]
    points_df = create_small_dataframe(spark, points, "key int, lat double, lon double")
    expected = brute_force.density_clusters(points, 25.0, min_points)
    assert (
        collect_sorted_rows(density_clusters(points_df, "key", 25.0, min_points))
        == expected
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_network_density_clusters_match_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    points = [
        tuple(row.values())[:3]
        for row in run_query(data_dir, LATEST_NETWORKS_SQL).to_pylist()
    ]
    expected = brute_force.density_clusters(points, 25.0, 5)
    assert (
        collect_sorted_rows(market.network_density_clusters(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_nearest_rival_network_matches_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    tracked_networks_sql = (
        f"{LATEST_NETWORKS_SQL} AND vendor IN (FROM tracked_vendors) ORDER BY bssid"
    )
    bssid, lat, lon, vendor = (
        column.to_numpy() for column in run_query(data_dir, tracked_networks_sql)
    )
    distance_matrix = brute_force.pairwise_distances_m(lat, lon, lat, lon)
    distance_matrix[vendor[:, None] == vendor] = np.inf
    assert collect_sorted_rows(market.nearest_rival_network(spark, data_dir)) == [
        (
            bssid[i],
            vendor[i],
            pytest.approx(distances_m.min()),
            bssid[distances_m.argmin()],
        )
        for i, distances_m in enumerate(distance_matrix)
    ]


def test_results_are_empty_without_networks(spark, deserted_dir):
    assert market.nearest_rival_network(spark, deserted_dir).isEmpty()
    assert market.network_density_clusters(spark, deserted_dir).isEmpty()
