"""Tests that compare sketch-based counts and percentiles with exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from netcensus.analytics import sketches
from netcensus.plans import market, world
from tests.support.brute_force import pairwise_distances_m
from tests.support.tables import run_query, collect_sorted_rows


@pytest.fixture(params=["town_dir", "deserted_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_addresses_per_vendor_within_tolerance(spark, data_dir):
    exact_counts_sql = """
        SELECT coalesce(year::VARCHAR, 'all'), coalesce(vendor, '') AS name, count(DISTINCT bssid)
        FROM parsed_rows JOIN vendor_registry USING (oui) GROUP BY name, ROLLUP (year) ORDER BY ALL
    """
    counts = [
        tuple(row.values()) for row in run_query(data_dir, exact_counts_sql).to_pylist()
    ]
    expected = [
        (period, vendor, pytest.approx(n, rel=0.03)) for period, vendor, n in counts
    ]
    assert (
        collect_sorted_rows(world.approx_distinct_addresses(spark, data_dir))
        == expected
    )


def test_approx_dump_overlap_within_tolerance(spark, data_dir):
    bssids_by_year = defaultdict(set)
    for row in run_query(
        data_dir, "SELECT year, bssid FROM dump_rows WHERE bssid NOTNULL"
    ).to_pylist():
        bssids_by_year[row["year"]].add(row["bssid"])
    actual = collect_sorted_rows(world.approx_dump_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [(2017, 2018), (2017, 2019), (2018, 2019)]
    for year_before, year_after, approx_union, approx_intersection, jaccard in actual:
        exact_union = len(bssids_by_year[year_before] | bssids_by_year[year_after])
        exact_intersection = len(
            bssids_by_year[year_before] & bssids_by_year[year_after]
        )
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, exact_intersection), abs=0.03 * exact_union
        )
        assert jaccard == (approx_intersection / approx_union if approx_union else None)


def test_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    ids_df = spark.range(300_000)
    dump_df = ids_df.selectExpr(
        "int(2018 + id % 2) AS year", "hex(id % 199999) AS bssid"
    )
    shuffled_df = dump_df.union(dump_df.filter("bssid < '5'")).repartition(7)
    expected_df, actual_df = (
        sketches.estimate_dump_overlap(df, [(2018, 2019)])
        for df in (dump_df, shuffled_df)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)
    assert all(
        len(row.sketch) < 132_000
        for row in sketches.build_address_sketches(dump_df, []).collect()
    )


def test_approx_move_quantiles_within_rank_tolerance(spark, data_dir):
    moves_sql = """
        SELECT b.commune, a.lat AS y1, a.lon AS x1, b.lat AS y2, b.lon AS x2
        FROM located_networks a JOIN located_networks b USING (bssid)
        WHERE a.year = 2018 AND b.year = 2019 AND (a.lat != b.lat OR a.lon != b.lon)
    """
    distances_by_commune = defaultdict(list)
    for commune, *coordinates in map(
        dict.values, run_query(data_dir, moves_sql).to_pylist()
    ):
        distances_by_commune[commune].append(
            pairwise_distances_m(*([value] for value in coordinates)).item()
        )
    actual = collect_sorted_rows(market.approx_move_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (c, p) for c in sorted(distances_by_commune) for p in (50, 90, 99)
    ]
    for commune, percentile, move_count, distance in actual:
        sorted_distances = sorted(distances_by_commune[commune])
        min_rank = max((percentile - 1) * move_count // 100, 1)
        max_rank = math.ceil((percentile + 1) * move_count / 100)
        assert move_count == len(sorted_distances)
        assert (
            sorted_distances[min_rank - 1] - 1e-6
            <= distance
            <= sorted_distances[max_rank - 1] + 1e-6
        )
