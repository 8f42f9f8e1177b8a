"""Jobs for labels, training tables, baselines and models that use only historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.analytics.areas import (
    PROFILE_FEATURES,
    build_profile_features,
    materialize_profile_columns,
)
from netcensus.analytics.networks import AREA_PATH
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.functions import addresses
from netcensus.functions.plane import format_wkt_point
from netcensus.models import blocks, removal
from netcensus.models.evaluation import calibration, feature_drift, threshold_curve
from netcensus.models.search import run_grid_search
from netcensus.models.segments import cluster_zones
from netcensus.operators.encoding import FrequencyIndex
from netcensus.operators.splits import TRAIN_VALIDATION_TEST, hash_split
from netcensus.plans.inputs import InputTables
from netcensus.sources.files import write_table
from netcensus.workspace import checkpoint, new_scratch_path

_PREDICTION_COLUMNS = ["probability", "prediction"]


def block_change_labels(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label whether each tracked vendor's count per block changed, grew or fell by the next dump."""
    networks = InputTables(spark, data_dir, study).networks()
    return blocks.build_change_labels(networks, study.steps, study.vendor_names)


def three_way_split(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split networks 60/20/20 into train, validation and test, grouped by BSSID across years."""
    split = hash_split(["bssid"], TRAIN_VALIDATION_TEST).alias("split")
    return (
        InputTables(spark, data_dir, study)
        .networks()
        .select("year", "bssid", "vendor", split)
    )


def block_training_board(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write scaled block features with the next year's label, partitioned by split."""
    output_path = output_dir or new_scratch_path(spark, "block_training_board")
    training_df = blocks.build_training_table(
        _load_block_cases(spark, data_dir, study), test_year=study.before
    )
    return write_table(training_df, f"{output_path}/board", ["split"])


def category_frequency_index(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Index the latest year's communes, OUIs and points by their frequency in the previous year."""
    networks = InputTables(spark, data_dir, study).networks(*study.compared)
    key_cols = ["year", "bssid"]
    categorical_cols = ["commune", "oui", "point"]
    df = checkpoint(
        networks.withColumn("point", format_wkt_point()).select(
            *key_cols, *categorical_cols
        )
    )
    indexed_df = df.filter(F.col("year") == study.latest)
    for index in FrequencyIndex.fit_all(
        df.filter(F.col("year") == study.before), categorical_cols
    ):
        indexed_df = index.apply(indexed_df)
    return indexed_df.drop("year", *categorical_cols)


def baseline_rule_metrics(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate the persistence baseline, which predicts a change if a block changed last year."""
    metrics_df = blocks.evaluate_baseline(
        block_change_labels(spark, data_dir, study), study
    )
    return metrics_df.select(
        "vendor",
        "label",
        "prediction",
        "n",
        "predicted_positives",
        "accuracy",
        "majority_rate",
    )


def removal_threshold_curve(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute precision and recall per threshold for networks scored by their OUI's loss rate."""
    tracks = InputTables(spark, data_dir, study).tracks()
    return threshold_curve(removal.score_by_prefix_loss_rate(tracks, study))


def block_change_spatial_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train on a subset of zones and predict the target vendor's count changes in held-out zones."""
    examples = _load_block_cases(spark, data_dir, study, *study.compared)
    _, predictions = blocks.train_spatial_model(examples, study.before)
    return predictions.select(*AREA_PATH, "label", "split", *_PREDICTION_COLUMNS)


def change_feature_importance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the spatial model's features by gain and report their importance on held-out zones."""
    examples = _load_block_cases(spark, data_dir, study, *study.compared)
    return blocks.feature_importance(
        *blocks.train_spatial_model(examples, study.before)
    )


def boosting_parameter_search(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Tune the spatial model's tree depth and learning rate with zone-grouped cross-validation."""
    examples = _load_block_cases(spark, data_dir, study, *study.compared)
    return run_grid_search(examples, study.before)


def block_growth_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train the target vendor's growth model on earlier dumps and backtest it on the last pair."""
    predictions = blocks.backtest(
        _load_block_cases(spark, data_dir, study), study.before
    )
    return predictions.select(*AREA_PATH, "label", *_PREDICTION_COLUMNS)


def growth_forecast_calibration(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the growth forecast's predicted probabilities with the observed growth frequency."""
    return calibration(block_growth_forecast(spark, data_dir, study))


def block_feature_drift(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure each block feature's drift between dumps to detect when a model needs retraining."""
    networks = materialize_profile_columns(
        InputTables(spark, data_dir, study).networks()
    )
    profiles = build_profile_features(networks, study, ["block"])
    return feature_drift(profiles, PROFILE_FEATURES, study.steps)


def block_count_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast the target vendor's count per block from earlier dumps, alongside the actuals."""
    forecasts = blocks.forecast_counts(
        _load_block_cases(spark, data_dir, study), study.before
    )
    return forecasts.select(*AREA_PATH, "count_before", "count_after", "forecast")


def loss_by_sighting_age(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the worldwide BSSID loss rate by time since the last sighting."""
    dumps = (
        InputTables(spark, data_dir, study).dumps().filter(addresses.is_well_formed())
    )
    return removal.loss_rate_by_age(removal.label_address_losses(dumps, study))


def network_removal_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict which of the target vendor's networks are missing from the latest dump."""
    examples = removal.build_removal_cases(
        *InputTables(spark, data_dir, study).dumps_and_atlas(), study
    )
    return removal.predict_removals(examples, study.before).select(
        "bssid", "label", *_PREDICTION_COLUMNS
    )


def score_next_year(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a growth model on the last two dumps, then write blocks ranked by score."""
    output_path = output_dir or new_scratch_path(spark, "score_next_year")
    examples = _load_block_cases(spark, data_dir, study, *study.compared)
    blocks.train_temporal_model(examples, until=study.latest).save(
        f"{output_path}/model"
    )
    ranked_df = blocks.rank_blocks(
        f"{output_path}/model", examples.filter(F.col("year") == study.latest)
    )
    return write_table(ranked_df, f"{output_path}/scores")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the latest dump's blocks with a model saved by `score_next_year`, without retraining."""
    networks = materialize_profile_columns(
        InputTables(spark, data_dir, study).networks(study.latest)
    )
    return blocks.rank_blocks(
        model_dir, build_profile_features(networks, study, ["block"])
    )


def zone_market_segments(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster census zones into five market segments by their mix of tracked vendors."""
    return cluster_zones(
        InputTables(spark, data_dir, study).networks(study.latest), study.vendors
    )


def _load_block_cases(
    spark: SparkSession, data_dir: str, study: Study, *years: int
) -> DataFrame:
    networks = materialize_profile_columns(
        InputTables(spark, data_dir, study).networks(*years)
    )
    return blocks.build_block_cases(networks, study)
