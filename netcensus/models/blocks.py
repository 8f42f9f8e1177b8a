"""Models that predict changes in a vendor's network count per census block.

A case is a block-year with at least one network. Its features come from that year only.
Nearby blocks are spatially correlated, so holdout splits are grouped by zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.areas import (
    PROFILE_FEATURES,
    YearPairs,
    before_after_aggregates,
    explode_year_pairs,
    build_profile_features,
    count_tracked_vendors,
)
from netcensus.analytics.networks import AREA_PATH, ZONE_PATH
from netcensus.config import Study
from netcensus.functions.columns import (
    explode_literals,
    create_small_dataframe,
    sql_double,
)
from netcensus.models.boosting import Boosting, TrainingSet, TreeModel
from netcensus.models.evaluation import area_under_roc, confusion_report
from netcensus.operators.encoding import MinMaxScale
from netcensus.operators.ordering import with_row_number
from netcensus.operators.splits import (
    TRAIN_VALIDATION,
    TRAIN_VALIDATION_TEST,
    quota_split,
)
from netcensus.workspace import checkpoint, run_concurrently

EVENTS = {
    "changed": "count_after != count_before",
    "grew": "count_after > count_before",
    "fell": "count_after < count_before",
}

# A city has only thousands of blocks and their labels are noisy, so use a few shallow trees.
BLOCK_BOOSTING_PARAMS = Boosting(trees=20, depth=3, bins=64)


def event_label(event: str) -> Column:
    """Return 1 if `event`, a key of `EVENTS`, occurred for a case, else 0."""
    return F.expr(f"int({EVENTS[event]})")


def with_label(cases: DataFrame, event: str) -> DataFrame:
    """Add the `event_label` as a `label` column."""
    return cases.withColumn("label", event_label(event))


def build_change_labels(
    networks: DataFrame, year_pairs: YearPairs, vendors: Sequence[str]
) -> DataFrame:
    """Return the current and next dump's counts and the `EVENTS` labels per case and vendor."""
    counts = explode_year_pairs(
        count_tracked_vendors(networks, ["year", *AREA_PATH], vendors), year_pairs
    )
    return (
        counts.groupBy("year_before", *AREA_PATH, "vendor")
        .agg(
            *before_after_aggregates("networks", "count"),
            F.min("year").alias("first_year"),
        )
        .filter("first_year = year_before")
        .drop("first_year")
        .withColumns({event: event_label(event) for event in EVENTS})
    )


def build_block_cases(networks: DataFrame, study: Study) -> DataFrame:
    """Build cases from a materialized `locate_networks` table and checkpoint them for reuse.

    Each case has the `PROFILE_FEATURES`, the target vendor's `count_before`, and its `count_after`
    in the next dump, which is null for the latest year.
    """
    profiles = build_profile_features(networks, study, ["block"]).drop("level")
    year_pairs = [*study.steps, (study.latest, study.latest + 1)]
    counts = build_change_labels(networks, year_pairs, [study.target_name]).selectExpr(
        "year_before AS year",
        *AREA_PATH,
        "count_before",
        f"if(year_before < {study.latest}, count_after, NULL) AS count_after",
    )
    return checkpoint(profiles.join(counts, ["year", *AREA_PATH]))


def evaluate_baseline(labels: DataFrame, study: Study) -> DataFrame:
    """Evaluate a persistence baseline on the output of `build_change_labels`.

    The baseline predicts that a block changes if it changed the previous year.
    """
    previous_year = max(
        (year for year in study.years if year < study.before), default=None
    )
    prediction = F.max(
        F.when(F.col("year_before") == previous_year, F.col("changed")).otherwise(0)
    )
    cases = labels.groupBy(*AREA_PATH, "vendor").agg(
        F.expr(f"max(if(year_before = {study.before}, changed, NULL)) AS label"),
        prediction.alias("prediction"),
    )
    return confusion_report(
        cases.filter("label IS NOT NULL"), "vendor", study.vendor_names
    )


def build_training_table(
    cases: DataFrame, test_year: int, event: str = "changed"
) -> DataFrame:
    """Build a model-agnostic training table with scaled features, `label` and `split`.

    The cases of `test_year` are the test set. The scaler is fitted only on earlier cases, which
    are split into train and validation sets by zone.
    """
    history_df = cases.filter(F.col("year") < test_year)
    scaler, train_val_df = run_concurrently(
        cases.sparkSession,
        lambda: MinMaxScale.fit(history_df, PROFILE_FEATURES),
        lambda: quota_split(history_df, ZONE_PATH, TRAIN_VALIDATION),
    )
    test_df = cases.filter(F.col("year") == test_year).withColumn(
        "split", F.lit("test")
    )
    labelled_df = with_label(train_val_df.unionByName(test_df), event)
    return labelled_df.select("year", *AREA_PATH, *scaler.scaled(), "label", "split")


def train_spatial_model(
    cases: DataFrame,
    year: int,
    event: str = "changed",
    params: Boosting = BLOCK_BOOSTING_PARAMS,
) -> tuple[TreeModel, DataFrame]:
    """Train on a subset of one year's zones and score all its cases, including held-out zones."""
    labelled_df = with_label(cases, event).filter(F.col("year") == year)
    labelled_df = quota_split(
        labelled_df, ZONE_PATH, TRAIN_VALIDATION_TEST, params.seed
    )
    model = TrainingSet(labelled_df, AREA_PATH, PROFILE_FEATURES).fit_classifier(params)
    return model, model.predict(labelled_df)


def train_temporal_model(
    cases: DataFrame,
    until: int,
    event: str = "grew",
    params: Boosting = BLOCK_BOOSTING_PARAMS,
) -> TreeModel:
    """Train on the cases before the year `until`, whose labels are known as of that year's dump."""
    train_df = with_label(cases, event).filter(F.col("year") < until)
    return TrainingSet(train_df, ["year", *AREA_PATH], PROFILE_FEATURES).fit_classifier(
        params
    )


def backtest(cases: DataFrame, year: int, event: str = "grew") -> DataFrame:
    """Score one year's cases with a model trained on earlier years, keeping the true label."""
    test_df = with_label(cases, event).filter(F.col("year") == year)
    return train_temporal_model(cases, year, event).predict(test_df)


def rank_blocks(model_path: str, profiles: DataFrame) -> DataFrame:
    """Score one year's block profiles with a saved model and rank them by descending probability."""
    predictions = TreeModel.load(model_path).predict(profiles)
    scores = predictions.select(*AREA_PATH, "networks", "probability")
    return with_row_number(scores, [F.desc("probability"), *AREA_PATH], "position")


def forecast_counts(
    cases: DataFrame, year: int, params: Boosting = BLOCK_BOOSTING_PARAMS
) -> DataFrame:
    """Add a `forecast` of `count_after` to one year's cases, using a model trained on earlier years.

    Trees cannot extrapolate beyond the counts seen in training, so the regression target is the
    change in count, normalized by the Poisson noise expected for a count of that size.
    """
    noise_scale = F.expr("sqrt(count_before + 1)")
    history_df = cases.filter(F.col("year") < year)
    train_df = history_df.withColumn(
        "label", F.expr("count_after - count_before") / noise_scale
    )
    training_set = TrainingSet(
        train_df, ["year", *AREA_PATH], ["count_before", *PROFILE_FEATURES]
    )
    predictions = training_set.fit_regressor(params).predict(
        cases.filter(F.col("year") == year)
    )
    forecast = F.greatest(
        F.col("count_before") + F.col("prediction") * noise_scale, F.lit(0.0)
    )
    return predictions.withColumn("forecast", forecast).drop("prediction")


def feature_importance(model: TreeModel, df: DataFrame) -> DataFrame:
    """Rank the features of a `train_spatial_model` model by share of training gain (`importance`).

    `auc_drop` is an ablation check on the test split: the decrease in ROC AUC when the feature is
    replaced by its mean over the train split.
    """
    features = model.features
    means = (
        df.filter("split = 'train'").agg(*[F.avg(name) for name in features]).first()
    )
    masked_features = [
        f"if(hidden = '{name}', {sql_double(mean)}, {name}) AS {name}"
        for name, mean in zip(features, means)
    ]
    ablation_df = df.filter("split = 'test'").withColumn(
        "hidden", explode_literals(["", *features])
    )
    predictions = model.predict(
        ablation_df.selectExpr("hidden", "label", *masked_features)
    )
    auc = {
        row.hidden: row.auc for row in area_under_roc(predictions, ["hidden"]).collect()
    }

    ranked_features = sorted(
        model.importances.items(), key=lambda item: (-item[1], item[0])
    )
    report_rows = [
        (
            position,
            name,
            importance,
            None if auc.get("") is None else auc[""] - auc[name],
        )
        for position, (name, importance) in enumerate(ranked_features, 1)
    ]
    schema = "position int, feature string, importance double, auc_drop double"
    return create_small_dataframe(df.sparkSession, report_rows, schema)
