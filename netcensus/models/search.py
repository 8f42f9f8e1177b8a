"""Hyperparameter search for the spatial block model, using cross-validation grouped by zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.areas import PROFILE_FEATURES
from netcensus.analytics.networks import AREA_PATH, ZONE_PATH
from netcensus.functions.columns import create_small_dataframe, union_all
from netcensus.models.blocks import BLOCK_BOOSTING_PARAMS, with_label
from netcensus.models.boosting import Boosting, TrainingSet
from netcensus.models.evaluation import area_under_roc
from netcensus.operators.splits import quota_split
from netcensus.workspace import checkpoint, run_concurrently

FOLDS = (1, 2, 3)

_RESULT_SCHEMA = (
    "max_depth int, learning_rate double, fold int, test_rows bigint, "
    "auc double, mean_auc double, chosen boolean"
)


def run_grid_search(
    cases: DataFrame,
    year: int,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.1, 0.3),
    params: Boosting = BLOCK_BOOSTING_PARAMS,
) -> DataFrame:
    """Return the `auc` per depth, learning rate and fold for one year of `build_block_cases` output.

    `auc` is null if the held-out fold or its training data is missing a class. The trial with the
    highest `mean_auc` is `chosen`; ties go to the smaller depth, then the smaller learning rate.
    All models are trained concurrently.
    """
    rows = with_label(cases, "changed").filter(F.col("year") == year)
    fold_fractions = dict.fromkeys(FOLDS, 1 / len(FOLDS))
    rows = checkpoint(
        quota_split(rows, ZONE_PATH, fold_fractions, params.seed, name="fold")
    )
    trials = [
        replace(params, depth=d, rate=r)
        for d, r in sorted(product(depths, learning_rates))
    ]

    class_counts = (
        rows.groupBy("fold", "label").agg(F.count("*").alias("size")).collect()
    )
    fold_sizes = {
        k: sum(row.size for row in class_counts if row.fold == k) for k in FOLDS
    }
    trainable_folds = [
        k
        for k in FOLDS
        if len({row.label for row in class_counts if row.fold != k}) == 2
    ]
    scores = _cross_validate(rows, trials, trainable_folds)

    mean_aucs = {
        trial: fmean(fold_aucs.values())
        for trial, fold_aucs in scores.items()
        if fold_aucs
    }
    best_trial = max(mean_aucs, key=mean_aucs.get, default=trials[0])
    results = [
        (
            trial.depth,
            trial.rate,
            k,
            fold_sizes[k],
            fold_aucs.get(k),
            mean_aucs.get(trial),
            trial == best_trial,
        )
        for trial, fold_aucs in scores.items()
        for k in FOLDS
    ]
    return create_small_dataframe(cases.sparkSession, results, _RESULT_SCHEMA)


def _cross_validate(
    rows: DataFrame, trials: Sequence[Boosting], folds: Sequence[int]
) -> dict[Boosting, dict[int, float]]:
    """Return each trial's ROC AUC per fold, skipping folds that do not contain both classes."""
    scores = {trial: {} for trial in trials}
    if folds:
        jobs = [partial(_predict_fold, rows, trials, fold) for fold in folds]
        predictions = union_all(run_concurrently(rows.sparkSession, *jobs))
        for row in area_under_roc(predictions, ["trial", "fold"]).dropna().collect():
            scores[trials[row.trial]][row.fold] = row.auc
    return scores


def _predict_fold(rows: DataFrame, trials: Sequence[Boosting], fold: int) -> DataFrame:
    is_held_out = F.col("fold") == fold
    training_set = TrainingSet(rows.filter(~is_held_out), AREA_PATH, PROFILE_FEATURES)

    def run_trial(trial_idx: int, trial: Boosting) -> DataFrame:
        predictions = training_set.fit_classifier(trial).predict(
            rows.filter(is_held_out)
        )
        return predictions.select(
            F.lit(trial_idx).alias("trial"), "fold", "label", "probability"
        )

    jobs = [
        partial(run_trial, trial_idx, trial) for trial_idx, trial in enumerate(trials)
    ]
    return union_all(run_concurrently(rows.sparkSession, *jobs))
