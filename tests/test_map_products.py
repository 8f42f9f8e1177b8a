"""Tests for the published GeoJSON map and the signal coverage of census polygons."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest

from netcensus import DEFAULT_STUDY
from netcensus.analytics.coverage import compute_signal_coverage, with_signal_range
from netcensus.functions.columns import create_small_dataframe
from netcensus.functions.plane import RINGS_TYPE
from netcensus.plans.geography import publish_block_map
from netcensus.sources.geojson import read_features, write_feature_collections
from tests.support import odd_town
from tests.support.odd_town import ARRIS, CISCO, TECHNICOLOR, make_rectangle, make_ring
from tests.support.tables import assert_tables_equal, run_query, collect_sorted_rows

MAP_SCHEMA = f"fid bigint, commune string, rings {RINGS_TYPE}"
DISCS_SCHEMA = "vendor string, lon double, lat double, reach double"


def test_published_geojson_contains_every_block_with_vendor_shares(
    spark, town_dir, tmp_path
):
    published_df = publish_block_map(spark, town_dir, output_dir=str(tmp_path))
    shares_sql = ", ".join(
        f"avg((vendor = '{vendor}')::INT) AS share_{alias}"
        for alias, vendor in DEFAULT_STUDY.vendors.items()
    )
    expected_sql = f"""
        SELECT fid, des_comu AS commune, cod_zon AS zone, cod_ent AS block,
            count(vendor) AS networks, {shares_sql}
        FROM census_blocks
        LEFT JOIN (SELECT fid, vendor FROM located_networks WHERE year = 2019) USING (fid)
        GROUP BY ALL
    """
    properties_df = published_df.drop("polygon_count", "hole_count", "geometry")
    assert_tables_equal(properties_df, run_query(town_dir, expected_sql))

    collections = [
        json.loads(path.read_text("utf-8")) for path in tmp_path.rglob("*.geojson")
    ]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    communes = [
        sorted({f["properties"]["commune"] for f in c["features"]}) for c in collections
    ]
    assert sorted(communes) == [
        [name] for name in sorted({block[1] for block in odd_town.BLOCKS})
    ]


def test_geojson_rings_are_nested_closed_and_oriented(spark, tmp_path):
    outer_shell, outer_hole, inner_shell, inner_hole = (
        make_rectangle(n, n, 20 - n, 20 - n) for n in (0, 2, 4, 6)
    )
    disjoint_shell = make_rectangle(30, 0, 34, 4)
    touching_hole = make_ring((30, 1), (30, 3), (32, 2), (30, 1))
    records = [
        (
            1,
            "a/b",
            [
                inner_hole,
                disjoint_shell[:-1],
                inner_shell,
                make_ring((0, 0), (1, 1)),
                outer_shell,
                touching_hole[::-1],
                outer_hole,
                [],
            ],
        ),
        (2, "", [make_ring((0, 0), (1, 1), (0, 0))]),
        (3, "", None),
    ]
    polygons_df = create_small_dataframe(spark, records, MAP_SCHEMA)
    write_feature_collections(polygons_df, f"{tmp_path}/map", "commune")
    actual = collect_sorted_rows(
        read_features(spark, f"{tmp_path}/map", polygons_df.drop("rings").schema)
    )
    assert [row[:4] for row in actual] == [
        (1, "a/b", 3, 3),
        (2, "", 0, 0),
        (3, "", 0, 0),
    ]
    assert [row[4] for row in actual[1:]] == [None, None]
    coordinates = [
        [disjoint_shell[::-1], touching_hole],
        [inner_shell[::-1], inner_hole],
        [outer_shell[::-1], outer_hole],
    ]
    expected = {"type": "MultiPolygon", "coordinates": coordinates}
    assert json.loads(actual[0][4]) == json.loads(json.dumps(expected))


def position(east_m: float, north_m: float) -> tuple[float, float]:
    return -70.7 + east_m / 92_760, -33.5 + north_m / 111_195


def outline(*points: tuple[float, float]) -> list[tuple[float, float]]:
    return [position(*point) for point in points]


def make_square(west: float, south: float, side: float) -> list[tuple[float, float]]:
    east, north = west + side, south + side
    return outline((west, south), (west, north), (east, north), (east, south))


def test_signal_coverage_matches_known_areas(spark):
    polygons = [
        [make_square(0, 0, 100)],
        [make_square(1000, 0, 100), make_square(1040, 40, 20)],
        [make_square(2000, 0, 10), make_square(9000, 9000, 20)],
        [outline((3000, 0), (4000, 1000), (4000, 1000.5), (3000, 0.5))],
        [outline((0, 0), (50, 0))],
        None,
    ]
    discs = [
        (ARRIS, 0, 0, 80),
        (CISCO, 0, 0, 40),
        (ARRIS, 1050, 50, 30),
        (ARRIS, 2005, 5, 99),
    ]
    discs += [(ARRIS, 3000, 0, 250 * 2**0.5), (TECHNICOLOR, 50, 50, 0)]
    coverage_df = compute_signal_coverage(
        create_small_dataframe(
            spark, [(fid, "", rings) for fid, rings in enumerate(polygons)], MAP_SCHEMA
        ),
        create_small_dataframe(
            spark,
            [(vendor, *position(x, y), radius) for vendor, x, y, radius in discs],
            DISCS_SCHEMA,
        ),
        DEFAULT_STUDY,
    )
    quarter_disc_share = math.pi * 0.8**2 / 4
    annulus_share = (math.pi * 900 - 400) / 9600
    expected = {
        (0, ARRIS): (quarter_disc_share, 0.75 * quarter_disc_share),
        (0, CISCO): (quarter_disc_share / 4, 0),
        (1, ARRIS): (annulus_share, annulus_share),
        (2, ARRIS): (0.2, 0.2),
        (3, ARRIS): (0.25, 0.25),
    }
    actual = collect_sorted_rows(coverage_df)
    assert len(actual) == 3 * len(polygons)
    for fid, vendor, *shares in actual:
        expected_shares = expected.get(
            (fid, vendor), (0, 0) if fid < 4 else (None, None)
        )
        assert shares == pytest.approx(expected_shares, abs=0.01)


def test_partitioned_signal_coverage_matches_raster_reference(spark, as_if_large):
    rng = random.Random(3)
    centres = [(rng.uniform(-20, 320), rng.uniform(-20, 320)) for _ in range(300)]
    discs = [(ARRIS, *centre, rng.randint(1, 15)) for centre in centres]
    discs += [(CISCO, 9000, 150, 8850), (TECHNICOLOR, 0, 0, 999_999_999)]
    coverage_df = compute_signal_coverage(
        create_small_dataframe(spark, [(1, "", [make_square(0, 0, 300)])], MAP_SCHEMA),
        create_small_dataframe(
            spark,
            [(vendor, *position(x, y), radius) for vendor, x, y, radius in discs],
            DISCS_SCHEMA,
        ),
        DEFAULT_STUDY,
        discs_per_lane=40,
    )
    east, north = np.meshgrid(*[np.arange(0.25, 300, 0.5)] * 2)
    arris_mask, cisco_mask = (
        np.any(
            [np.hypot(east - x, north - y) <= r for v, x, y, r in discs if v == vendor],
            axis=0,
        )
        for vendor in (ARRIS, CISCO)
    )
    expected = [
        (arris_mask.mean(), 0),
        (cisco_mask.mean(), 0),
        (1, 1 - (arris_mask | cisco_mask).mean()),
    ]
    np.testing.assert_allclose(
        [row[2:] for row in collect_sorted_rows(coverage_df)], expected, atol=0.01
    )


def test_signal_range_is_max_valid_integer(spark):
    networks_df = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (3, "c")], "id bigint, bssid string"
    )
    ranges_by_id = {
        1: ["90", "100", "-500", "1e3", "1234567890", " 200"],
        2: [None, "", "-1"],
        4: ["5"],
    }
    rows = [
        (network_id, "abcc"[network_id - 1], value)
        for network_id in ranges_by_id
        for value in ranges_by_id[network_id]
    ]
    ranges_df = create_small_dataframe(
        spark, rows, "id bigint, bssid string, range string"
    )
    assert collect_sorted_rows(with_signal_range(networks_df, ranges_df)) == [
        (1, "a", 100)
    ]
