"""Tests against hand-computed results on synthetic networks, independent of the SQL definitions."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import combinations
from math import log, sqrt

import pytest
from pytest import approx

from netcensus.analytics import areas, neighbourhoods, quality, turnover
from netcensus.analytics.consensus import compute_consensus_positions
from netcensus.analytics.dated_dumps import DatedDumps
from netcensus.analytics.networks import build_network_tracks
from netcensus.config import Box, Study
from netcensus.functions.columns import create_small_dataframe
from netcensus.models import blocks, removal
from netcensus.plans.inputs import InputTables
from tests.support.odd_town import ARRIS, CISCO, grid_to_lon_lat
from tests.support.tables import collect_sorted_rows

STUDY = Study(vendors={"a": "A"}, target="a", years=(2018, 2019), box=Box(0, 9, 0, 9))
STEPS = STUDY.steps
NETWORKS_SCHEMA = "year int, bssid string, zone bigint, lat double, lon double"

# The first character of a BSSID is its vendor, and each zone has one block.
# In 2019, A2 moves, B1 is removed, and A3 and A4 are added.
NETWORK_ROWS = [
    (2018, "A1", 1, 0, 0),
    (2018, "A2", 1, 0, 0),
    (2018, "B1", 1, 3, 6),
    (2018, "B2", 2, 9, 9),
    (2019, "A1", 1, 0, 0),
    (2019, "A2", 2, 8, 8),
    (2019, "A3", 2, 8, 8),
    (2019, "A4", 2, 8, 8),
    (2019, "B2", 2, 9, 9),
]


@pytest.fixture(scope="module")
def networks(spark):
    derived_columns = [
        "left(bssid, 1) AS vendor",
        "bssid AS oui",
        "1L AS id",
        "zone AS fid",
    ]
    return create_small_dataframe(spark, NETWORK_ROWS, NETWORKS_SCHEMA).selectExpr(
        "*", *derived_columns, "'c' commune", "1L block"
    )


@pytest.fixture(scope="module")
def atlas(spark, town_dir):
    return InputTables(spark, town_dir).atlas()


def collect_zone_rows(df, *columns: str) -> list[tuple]:
    return collect_sorted_rows(df.filter("level = 'zone'").select("zone", *columns))


def test_count_and_share_changes(networks):
    shares_df = areas.with_vendor_share(areas.count_networks_by_vendor(networks))
    count_changes = collect_zone_rows(
        areas.count_change(shares_df, STEPS), "vendor", "count_before", "count_change"
    )
    assert count_changes == [
        (1, "A", 2, -1),
        (1, "B", 1, -1),
        (2, "A", 0, 3),
        (2, "B", 1, 0),
    ]
    share_changes = collect_zone_rows(
        areas.share_change(shares_df, STEPS), "vendor", "share_change"
    )
    assert [row[2] for row in share_changes] == approx([1 / 3, -1 / 3, 3 / 4, -3 / 4])


def test_profile_features(networks):
    profiles_df = areas.build_profile_features(networks.filter("year = 2018"), STUDY)
    entropy = -(2 / 3) * log(2 / 3) - (1 / 3) * log(1 / 3)
    assert collect_zone_rows(profiles_df, *areas.PROFILE_FEATURES) == [
        approx((1, 3, 2, 3, 2, 5 / 9, entropy, 2 / 3, 2 / 3, 3 / 4, 1, 2, sqrt(10))),
        approx((2, 1, 1, 1, 1, 1, 0, 1, 0, 1 / 4, 9, 9, 0)),
    ]


def test_turnover_features(networks):
    features_df = turnover.build_change_features(
        build_network_tracks(networks, STUDY.years), STEPS
    )
    feature_columns = features_df.columns[-8:]
    assert collect_zone_rows(features_df, *feature_columns) == [
        approx((1, 0, 2, 1, -2, -2 / 3, 2 / 3, -1, 1 - 5 / 9)),
        approx((2, 3, 0, 1, 3, 3, 3 / 4, 1, 10 / 16 - 1)),
    ]
    city_rows = collect_sorted_rows(
        features_df.filter("level = 'city'").select(*feature_columns)
    )
    assert city_rows == [approx((2, 1, 3, 1, 1 / 4, 3 / 6, 0, 17 / 25 - 1 / 2))]


def test_change_labels(networks):
    labels_df = blocks.build_change_labels(networks, STEPS, ["A", "B"])
    assert collect_sorted_rows(
        labels_df.select("zone", "vendor", "count_before", "changed", "grew", "fell")
    ) == [
        (1, "A", 2, 1, 0, 1),
        (1, "B", 1, 1, 0, 1),
        (2, "A", 0, 1, 1, 0),
        (2, "B", 1, 0, 0, 0),
    ]


def test_share_decomposition(networks):
    # Zone weights go from (3/4, 1/4) to (1/5, 4/5); vendor A's shares from (2/3, 0) to (1, 3/4).
    within = (3 / 4 + 1 / 5) / 2 * (1 / 3) + (1 / 4 + 4 / 5) / 2 * (3 / 4)
    between = (1 / 5 - 3 / 4) * (5 / 6) + (4 / 5 - 1 / 4) * (3 / 8)
    actual = collect_sorted_rows(areas.decompose_share_change(networks, STEPS, ["A"]))
    assert actual == [approx((2018, "A", 1 / 2, 4 / 5, within, between))]


def test_morans_i_and_hot_spots_on_a_line_of_blocks(spark):
    network_rows = [(2019, fid, vendor) for fid, vendor in enumerate("AAABBB")]
    networks_df = create_small_dataframe(
        spark, network_rows, "year int, fid bigint, vendor string"
    )
    neighbour_pairs = [
        pair for fid in range(5) for pair in ((fid, fid + 1), (fid + 1, fid))
    ]
    adjacency_df = create_small_dataframe(
        spark, neighbour_pairs, "fid bigint, neighbour_fid bigint"
    )
    # Four of the five neighbouring pairs have the same vendor and one differs.
    actual = collect_sorted_rows(
        neighbourhoods.compute_share_autocorrelation(
            networks_df, adjacency_df, [2019], ["A"]
        )
    )
    assert actual == [approx((2019, "A", 6, 10, (4 - 1) / 5))]

    hot_spot_rows = collect_sorted_rows(
        neighbourhoods.find_hot_spots(networks_df, adjacency_df, ["A"]).select(
            "fid", "z_score", "spot"
        )
    )
    positive_z_scores = [sqrt(5 / 2), sqrt(5), sqrt(5) / 3]
    assert [row[1] for row in hot_spot_rows] == approx(
        [*positive_z_scores, *[-z for z in reversed(positive_z_scores)]]
    )
    assert [row[2] for row in hot_spot_rows] == [None, "hot", None, None, "cold", None]


def test_loss_rate_by_observation_age(spark):
    def month_to_epoch(month: int) -> str:
        return str(int(datetime(2018, month, 1, tzinfo=UTC).timestamp()))

    observations = [
        ("a", month_to_epoch(12)),
        ("a", month_to_epoch(1)),
        ("b", month_to_epoch(11)),
        ("c", month_to_epoch(8)),
        ("d", "0"),
    ]
    dump_rows = [(2018, *row) for row in observations] + [
        (2019, "a", None),
        (2019, "d", None),
    ]
    schema = "year int, bssid string, updated string"
    loss_labels_df = removal.label_address_losses(
        create_small_dataframe(spark, dump_rows, schema), STUDY
    )
    actual = [
        (row[1], row[2], row[-1])
        for row in collect_sorted_rows(removal.loss_rate_by_age(loss_labels_df))
    ]
    assert actual == [(None, 1, 0), (0, 2, 1 / 2), (90, 1, 1)]


def test_recovered_networks(spark, atlas):
    lon, lat = map(repr, grid_to_lon_lat(1, 1))
    dump_rows = [
        (1, "020000000001", lat, lon),
        (2, "02:00:00:00:00:01", lon, lat),
        (3, "02-00-02-00-00-0a", lat, lon),
        (4, "020000000004", lon, lat),
        (5, "0200.0000.0005", lon, lat),
        (6, "ff:ff:ff:00:00:06", lat, lon),
    ]
    dump_df = create_small_dataframe(
        spark, dump_rows, "id bigint, bssid string, lat string, lon string"
    )
    recovered_df = quality.recover_networks(
        dump_df.selectExpr("2019 AS year", "*"), atlas
    )
    assert collect_sorted_rows(
        recovered_df.select("id", "bssid", "vendor", "fid", "repair")
    ) == [
        (3, "02000200000A", CISCO, 1, "address"),
        (4, "020000000004", ARRIS, 1, "position"),
        (5, "020000000005", ARRIS, 1, "address+position"),
    ]


def test_changes_between_dated_dumps(spark, atlas):
    west, east = (",".join(map(repr, grid_to_lon_lat(x, 1)[::-1])) for x in (1, 9))
    records_by_file = {
        "a_2020-01-31.csv": [f"020000000001,{west}", f"020002000002,{west}"],
        "a_2020-02-29.csv": ["020000000001,0,0"],
        "a_2020-03-31.csv": [f"020000000001,{west}", f"020000000003,{east}"],
        "b_2020-03-31.csv": [f"020000000004,{east}", f"020002000002,{east}"],
        "a_2020-04-30.csv": [f"020000000001,{west}"],
    }
    numbered_lines = [
        (file_name, line_no, line)
        for file_name, records in records_by_file.items()
        for line_no, line in enumerate(
            ["id,bssid,lat,lon,updated,data", *[f"1,{r},," for r in records]]
        )
    ]
    dated_dumps = DatedDumps(
        create_small_dataframe(
            spark, numbered_lines, "file_name string, line_no long, line string"
        )
    )
    changes_df = dated_dumps.area_changes(atlas, ["2020-03-31", "2020-01-31"])
    rollup_rows = [(None, ARRIS, 1, 2, 1 / 4), (None, CISCO, 1, 0, -1 / 4)]
    block_rows = [(1, ARRIS, 1, 0, 1 / 2), (1, CISCO, 1, -1, -1 / 2)]
    block_rows += [(2, ARRIS, 0, 2, 2 / 3), (2, CISCO, 0, 1, 1 / 3)]
    columns = [
        "level",
        "block",
        "vendor",
        "count_before",
        "count_change",
        "share_change",
    ]
    assert collect_sorted_rows(changes_df.select(*columns)) == [
        *[("block", *row) for row in block_rows],
        *[
            (level, *row)
            for level in ("city", "commune", "zone")
            for row in rollup_rows
        ],
    ]

    date_pairs = collect_sorted_rows(
        dated_dumps.area_changes(atlas).select("date_before", "date_after").distinct()
    )
    assert date_pairs == list(
        combinations(["2020-01-31", "2020-03-31", "2020-04-30"], 2)
    )
    with pytest.raises(ValueError, match=r"no dump dated \['2021-01-01'\]"):
        dated_dumps.area_changes(atlas, ["2020-01-31", "2021-01-01"])


@pytest.mark.parametrize("few", [1000, 2])
def test_consensus_positions(spark, few):
    stationary_bssid = "020000000001"
    mobile_bssid = "020000000002"
    dump_rows = [
        (stationary_bssid, "10", "20", "1"),
        (stationary_bssid, "10.0", "20", "1"),
        (stationary_bssid, "10", "20.0005", None),
    ]
    dump_rows += [
        (stationary_bssid, "0", "0", "2"),
        (stationary_bssid, "91", "20", "3"),
        ("junk", "10", "20", "1"),
    ]
    report_rows = [(stationary_bssid, "50", "-20", "4")]
    report_rows += [
        (mobile_bssid, str(lat), str(lon), "1")
        for lat, lon in ((1, 4), (2, 3), (3, 2), (4, 1))
    ]
    schema = "bssid string, lat string, lon string, updated string"
    input_dfs = [
        create_small_dataframe(spark, rows, schema) for rows in (dump_rows, report_rows)
    ]
    consensus_df = compute_consensus_positions(*input_dfs, few=few)
    assert collect_sorted_rows(consensus_df) == [
        (stationary_bssid, 3, 10, 20, 2, True),
        (mobile_bssid, 4, 2, 2, 0, False),
    ]


def test_stored_networks_table_is_validated_against_study(spark, town_dir, tmp_path):
    table_path = f"{tmp_path}/networks"
    stored_df = InputTables(spark, town_dir, Study(years=(2018, 2019))).store_networks(
        table_path
    )
    reloaded_df = InputTables(
        spark, town_dir, Study(networks_table=table_path)
    ).networks(2018, 2019)
    assert reloaded_df.count() == stored_df.count()
    for settings, message in (
        ({}, r"lacks the years \[2017\]"),
        ({"years": (2018, 2019), "box": STUDY.box}, "other settings"),
        ({"years": (2018, 2019), "normalise_addresses": True}, "other settings"),
    ):
        with pytest.raises(ValueError, match=message):
            InputTables(
                spark, town_dir, Study(networks_table=table_path, **settings)
            ).networks()
    with pytest.raises(ValueError, match="not a finished table"):
        InputTables(spark, town_dir, Study(networks_table=str(tmp_path))).networks()
