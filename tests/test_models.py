"""Tests for model labels, data leakage, reproducibility and performance on held-out data."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from netcensus.analytics.areas import PROFILE_FEATURES
from netcensus.analytics.networks import AREA_PATH
from netcensus.plans import forecasts
from tests.support import odd_town
from tests.support.brute_force import area_under_roc
from tests.support.tables import assert_tables_equal, run_query, collect_sorted_rows

PATH = ", ".join(AREA_PATH)
TARGET_LABELS_SQL = (
    "block_change_labels WHERE year_before = 2018 AND vendor = 'Cisco Systems, Inc'"
)


@pytest.fixture(scope="module")
def other_future_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample data with the 2019 dump replaced by the 2018 dump."""
    data_dir = tmp_path_factory.mktemp("future")
    for name in ("wifi_2017", "wifi_2018", "wifi_2019", "oui_lines", "census_blocks"):
        (data_dir / f"{name}.parquet").symlink_to(
            f"{sample_dir}/{name.replace('19', '18')}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def fitted(monkeypatch):
    """Return a list that records the training DataFrame of each `GBTClassifier.fit` call."""
    original_fit, training_dfs = GBTClassifier.fit, []

    def fit_spy(estimator, training_df):
        training_dfs.append(training_df)
        return original_fit(estimator, training_df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return training_dfs


def test_training_on_empty_input_raises(spark, deserted_dir):
    with pytest.raises(ValueError, match="no rows"):
        forecasts.block_growth_forecast(spark, deserted_dir)


def test_network_is_assigned_to_same_split_across_years(spark, sample_dir):
    splits = forecasts.three_way_split(spark, sample_dir).toArrow()
    networks = run_query(sample_dir, "SELECT year, bssid, vendor FROM located_networks")
    assert_tables_equal(splits.drop_columns("split"), networks)
    addresses = splits.drop_columns("year").to_pandas().drop_duplicates()
    assert addresses.bssid.is_unique
    for group in [
        addresses,
        *[g for _, g in addresses.groupby("vendor") if len(g) >= 100],
    ]:
        fractions = group.split.value_counts(normalize=True).to_dict()
        expected_fractions = {"train": 0.6, "validation": 0.2, "test": 0.2}
        assert fractions == pytest.approx(
            expected_fractions, abs=2.5 / len(group) ** 0.5
        )


def test_feature_scaling_is_fitted_on_earlier_year_only(spark, sample_dir, tmp_path):
    dataset_df = forecasts.block_training_board(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    agg_2017 = "{}({}) FILTER (year = 2017) OVER ()".format
    scaled_sql = ", ".join(
        f"({f} - {agg_2017('min', f)}) / ({agg_2017('max', f)} - {agg_2017('min', f)}) AS {f}_scaled"
        for f in PROFILE_FEATURES
    )
    expected_sql = f"""
        SELECT year, {PATH}, {scaled_sql}, changed AS label
        FROM area_profile_features JOIN block_change_labels USING ({PATH})
        WHERE year = year_before AND vendor = 'Cisco Systems, Inc'
    """
    assert_tables_equal(
        dataset_df.drop("split"), run_query(sample_dir, expected_sql), slack=1e-9
    )

    zones = dataset_df.select("year", "commune", "zone", "split").distinct().toPandas()
    assert not zones.duplicated(["year", "commune", "zone"]).any()
    assert ((zones.year == 2018) == (zones.split == "test")).all()
    assert 0.1 < (zones[zones.year == 2017].split == "validation").mean() < 0.3
    assert len(list(tmp_path.glob("board/split=*"))) == 3


def test_scaled_features_are_null_without_earlier_year(spark, tmp_path):
    dataset_df = forecasts.block_training_board(
        spark, odd_town.write(tmp_path, wifi_2017=())
    )
    scaled_columns = [f"{name}_scaled" for name in PROFILE_FEATURES]
    assert set(collect_sorted_rows(dataset_df.select("split", *scaled_columns))) == {
        ("test", *[None] * 12)
    }


def test_spatial_model_generalises_to_held_out_zones(spark, large_sample_dir):
    predictions = forecasts.block_change_spatial_model(
        spark, large_sample_dir
    ).toArrow()
    labels = run_query(
        large_sample_dir, f"SELECT {PATH}, changed AS label FROM {TARGET_LABELS_SQL}"
    )
    assert_tables_equal(predictions.select(labels.column_names), labels)

    blocks = predictions.to_pandas()
    zones = blocks[["commune", "zone", "split"]].drop_duplicates()
    assert not zones.duplicated(["commune", "zone"]).any()
    fractions = zones.split.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx(
        {"train": 0.6, "validation": 0.2, "test": 0.2}, abs=0.1
    )
    assert (blocks.prediction == (blocks.probability > 0.5)).all()
    held_out = blocks[blocks.split == "test"]
    assert area_under_roc(held_out.label, held_out.probability) >= 0.65


def test_growth_forecast_generalises_to_next_period(spark, large_sample_dir):
    predictions = forecasts.block_growth_forecast(spark, large_sample_dir).toArrow()
    labels = run_query(
        large_sample_dir, f"SELECT {PATH}, grew AS label FROM {TARGET_LABELS_SQL}"
    )
    assert_tables_equal(predictions.select(labels.column_names), labels)
    assert area_under_roc(predictions["label"], predictions["probability"]) >= 0.68


def test_calibration_aggregates_growth_forecast_by_probability_bin(spark, sample_dir):
    blocks = forecasts.block_growth_forecast(spark, sample_dir).toPandas()
    bins = blocks.groupby(np.floor(blocks.probability * 10).clip(upper=9) / 10)
    assert collect_sorted_rows(
        forecasts.growth_forecast_calibration(spark, sample_dir)
    ) == [
        pytest.approx(
            (bin_start, len(group), group.probability.mean(), group.label.mean())
        )
        for bin_start, group in bins
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_count_forecast_outperforms_mean_baseline(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = forecasts.block_count_forecast(spark, data_dir).toArrow()
    counts = run_query(
        data_dir, f"SELECT {PATH}, count_before, count_after FROM {TARGET_LABELS_SQL}"
    )
    assert_tables_equal(predictions.select(counts.column_names), counts)

    training_counts = run_query(
        data_dir, f"SELECT count_after FROM {TARGET_LABELS_SQL.replace('2018', '2017')}"
    )
    blocks = predictions.to_pandas()
    baseline = np.mean(training_counts[0])
    assert blocks.forecast.between(0, np.inf, inclusive="left").all()
    mean_abs_errors = [
        (blocks.count_after - estimate).abs().mean()
        for estimate in (blocks.forecast, baseline)
    ]
    assert mean_abs_errors[0] <= 0.7 * mean_abs_errors[1]


def test_removal_model_ranks_removed_networks_higher(spark, large_sample_dir):
    predictions = forecasts.network_removal_model(spark, large_sample_dir).toArrow()
    labels_sql = """
        SELECT bssid, (NOT EXISTS (FROM wifi_2019 later WHERE later.bssid = n.bssid))::INT AS label
        FROM located_networks n WHERE year = 2018 AND vendor = 'Cisco Systems, Inc'
    """
    assert_tables_equal(
        predictions.select(["bssid", "label"]), run_query(large_sample_dir, labels_sql)
    )
    assert area_under_roc(predictions["label"], predictions["probability"]) >= 0.6


@pytest.mark.parametrize(
    "job",
    [
        forecasts.block_growth_forecast,
        forecasts.block_count_forecast,
        forecasts.network_removal_model,
    ],
)
def test_forecasts_do_not_leak_target_year_data(
    spark, sample_dir, other_future_dir, job
):
    original_df, altered_df = (
        job(spark, data_dir) for data_dir in (sample_dir, other_future_dir)
    )
    assert collect_sorted_rows(original_df) != collect_sorted_rows(altered_df)
    assert collect_sorted_rows(
        original_df.drop("label", "count_after")
    ) == collect_sorted_rows(altered_df.drop("label", "count_after"))


def test_blocks_are_ranked_by_saved_model(spark, sample_dir, tmp_path):
    scores_df = forecasts.score_next_year(spark, sample_dir, output_dir=str(tmp_path))
    assert_tables_equal(
        forecasts.score_with_saved_model(spark, sample_dir, f"{tmp_path}/model"),
        scores_df,
    )
    latest_networks_sql = "located_networks WHERE year = 2019"
    counts_sql = (
        f"SELECT {PATH}, count(*) AS networks FROM {latest_networks_sql} GROUP BY ALL"
    )
    assert_tables_equal(
        scores_df.select(*AREA_PATH, "networks"), run_query(sample_dir, counts_sql)
    )

    ranked = sorted(scores_df.collect(), key=lambda row: (-row.probability, *row[:3]))
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
    growth_labels = run_query(
        sample_dir, f"SELECT {PATH}, grew FROM {TARGET_LABELS_SQL}"
    ).to_pandas()
    mean_score_by_label = (
        scores_df.toPandas().merge(growth_labels).groupby("grew").probability.mean()
    )
    assert mean_score_by_label[1] > mean_score_by_label[0]


def test_parameter_search_selects_highest_mean_auc(spark, large_sample_dir):
    trials = forecasts.boosting_parameter_search(spark, large_sample_dir).toPandas()
    trials_by_params = trials.groupby(["max_depth", "learning_rate"])
    assert trials_by_params.fold.agg(sorted).tolist() == [[1, 2, 3]] * 4
    assert set(trials_by_params.test_rows.sum()) == {
        len(run_query(large_sample_dir, f"FROM {TARGET_LABELS_SQL}"))
    }
    assert trials.mean_auc.tolist() == pytest.approx(
        trials_by_params.auc.transform("mean").tolist()
    )
    assert trials.chosen.tolist() == (trials.mean_auc == trials.mean_auc.max()).tolist()
    assert trials.mean_auc.max() >= 0.65


def test_parameter_search_with_single_class_selects_simplest_model(
    spark, other_future_dir
):
    trials_df = forecasts.boosting_parameter_search(spark, other_future_dir)
    assert set(collect_sorted_rows(trials_df.select("auc", "mean_auc"))) == {
        (None, None)
    }
    assert (
        collect_sorted_rows(
            trials_df.where("chosen").select("max_depth", "learning_rate")
        )
        == [(3, 0.1)] * 3
    )


def test_top_feature_is_predictive_on_held_out_zones(spark, large_sample_dir):
    ranked = collect_sorted_rows(
        forecasts.change_feature_importance(spark, large_sample_dir)
    )
    _, features, importances, score_drops = zip(*ranked)
    assert sorted(features) == sorted(PROFILE_FEATURES)
    assert list(importances) == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    assert score_drops[0] > 0


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_zone_segments_are_compact_and_reproducible(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    segments_df = forecasts.zone_market_segments(spark, data_dir)
    zones = segments_df.toPandas()
    shares = zones.filter(like="share_")
    centroids = shares.groupby(zones.segment).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == zones.segment).all()
    assert (distances.min(axis=1) ** 2).mean() <= 0.45 * shares.var(ddof=0).sum()

    request.getfixturevalue("as_if_large")
    assert_tables_equal(forecasts.zone_market_segments(spark, data_dir), segments_df)
