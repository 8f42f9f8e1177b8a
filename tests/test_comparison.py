"""Hand-computed tests of year-over-year comparison, by stacking rows and by tracking networks."""

from __future__ import annotations

import pytest

from netcensus.config import Box, Study
from netcensus.plans import areas, comparison, ingest, market, quality
from tests.support import odd_town
from tests.support.odd_town import ARRIS, CISCO
from tests.support.tables import (
    assert_tables_equal,
    query_definition,
    run_query,
    collect_sorted_rows,
)

_FIRST = ("-33.4997", "-70.7497")
_SECOND = ("-33.4997", "-70.7475")
NETWORKS = {
    1: ("020002", _FIRST),
    2: ("020000", _FIRST),
    3: ("020002", _SECOND),
    4: ("020008", _FIRST),
    5: ("020002", _FIRST),
    6: ("020004", _SECOND),
    7: ("020008", _SECOND),
}
CISCO_COLUMNS = [
    f"{name}_cisco" for name in ("q2018", "q2019", "p2018", "p2019", "difq", "difp")
]


@pytest.fixture
def town(tmp_path):
    """Return a factory that writes a dataset with networks 1-4 in 2018 and the given IDs in 2019."""

    def build_dump_rows(ids):
        return [
            (i, f"{NETWORKS[i][0]}00000{i}", *NETWORKS[i][1], "0", "0") for i in ids
        ]

    return lambda *ids: odd_town.write(
        tmp_path,
        wifi_2018=build_dump_rows([1, 2, 3, 4]),
        wifi_2019=build_dump_rows(ids),
    )


def test_unequal_totals_make_every_tracked_vendor_row_new(spark, town):
    stacked_df = comparison.stacked_year_changes(spark, town(1, 2, 4, 5, 6, 7))
    assert collect_sorted_rows(stacked_df.filter("year = 2019").select("id")) == [
        (1,),
        (2,),
        (5,),
        (6,),
        (7,),
    ]
    assert collect_sorted_rows(
        stacked_df.filter("id = 1").select("year", *CISCO_COLUMNS)
    ) == [
        (2018, 1, 1, 1 / 3, 1 / 4, 0, -3 / 4),
        (2019, 0, 1, 0, 1 / 4, 1, 1 / 4),
    ]


def test_unchanged_rows_match_when_totals_are_equal(spark, town):
    stacked_df = comparison.stacked_year_changes(spark, town(1, 2, 4, 5, 7))
    assert collect_sorted_rows(
        stacked_df.filter("year = 2019").select("id", "p2019_cisco")
    ) == [(5, 1), (7, 0)]


def test_classifier_rejects_single_class_labels(spark, town):
    with pytest.raises(ValueError, match="same difq_cisco"):
        comparison.change_classifier(spark, town(2, 6))


def test_duplicates_lower_weights_without_adding_rows(spark, town, tmp_path):
    output_dir = f"{tmp_path}/out"
    features_df = comparison.yearly_vendor_features(
        spark, town(1, 1, 1, 2), output_dir=output_dir
    )
    assert collect_sorted_rows(
        features_df.filter("year = 2019").select("id", "p_cisco")
    ) == [(1, 1 / 4), (2, 0)]
    stored_df = spark.read.parquet(f"{output_dir}/2019")
    assert collect_sorted_rows(
        stored_df.select("id", "q2019_cisco", "p2019_arris")
    ) == [(1, 1, 0), (2, 0, 1 / 4)]


def test_network_changes_include_removals(spark, town):
    changes_df = market.network_changes(spark, town(1, 2, 4, 5, 6, 7))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            changes_df.select("bssid", "status", "difq", "difp")
        )
    ] == [
        ("kept", 0, pytest.approx(-1 / 12)),
        ("kept", 0, pytest.approx(-1 / 12)),
        ("removed", -1, -1 / 3),
        ("added", 1, 1 / 4),
        ("added", 1, 1 / 4),
        ("kept", 0, 0),
        ("added", 0, 0),
    ]


def test_changes_per_block(spark, town):
    matrix_df = areas.block_vendor_matrix(spark, town(1, 2, 4, 5, 6, 7))
    metric_columns = [name for name in matrix_df.columns if name.endswith("cisco")]
    assert collect_sorted_rows(
        matrix_df.filter("commune = 'Ñuñoa' AND zone = 1").select(
            "block", *metric_columns
        )
    ) == [
        (1, 1, 2, 1, 1 / 3, 1 / 2, pytest.approx(1 / 6)),
        (2, 1, 0, -1, 1, 0, -1),
    ]


def test_study_with_custom_bounding_box_vendors_and_years(spark, town):
    study = Study(
        box=Box(south=-33.5, north=-33.4, west=-70.75, east=-70.749),
        vendors={"other": "NULL", "absent": "O'Neil \\ Sons"},
        target="other",
        years=(2017, 2018),
    )
    stacked_df = comparison.stacked_year_changes(spark, town(), study).filter(
        "year = 2018"
    )
    actual_df = stacked_df.select(
        "id", "vendor", "p2018_other", "q2017_other", "difq_absent"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, CISCO, 0, 0, 0),
        (2, ARRIS, 0, 0, 0),
        (4, "NULL", 1, 0, 0),
    ]


def test_normalised_addresses_match_vendor_registry(spark, town_dir):
    bssid_filter = "bssid = '0200040A0B0C'"
    assert ingest.located_networks(spark, town_dir).filter(bssid_filter).count() == 0
    normalised_df = ingest.located_networks(
        spark, town_dir, Study(normalise_addresses=True)
    )
    assert normalised_df.filter(bssid_filter).count() == 3


def test_jobs_can_read_from_stored_networks_table(
    spark, town_dir, deserted_dir, tmp_path
):
    ingest.located_networks(spark, town_dir, output_dir=str(tmp_path))
    assert len(list(tmp_path.glob("networks/year=*"))) == 3
    study = Study(networks_table=f"{tmp_path}/networks")
    for job in (
        areas.area_profile_features,
        areas.area_change_features,
        market.network_changes,
    ):
        assert_tables_equal(
            job(spark, deserted_dir, study), query_definition(town_dir, job.__name__)
        )


def test_rejected_rows_are_quarantined_unchanged(spark, town_dir, tmp_path):
    quality.dump_loss_funnel(spark, town_dir, output_dir=str(tmp_path))
    columns = ["year", "id", "bssid", "lat", "lon", "updated", "data"]
    rejected_query = f"""
        FROM dump_rows EXCEPT ALL SELECT {", ".join(columns)} FROM parsed_rows
        SEMI JOIN vendor_registry USING (oui) SEMI JOIN contained_positions USING (x, y)
    """
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select(columns),
        run_query(town_dir, rejected_query),
    )
