"""Models that predict which of a vendor's networks will be missing from the next dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netcensus.analytics.networks import (
    AREA_PATH,
    ReferenceData,
    locate_networks,
    with_vendor,
)
from netcensus.analytics.turnover import build_transitions
from netcensus.config import Study
from netcensus.functions.text import parse_unix_seconds
from netcensus.models.boosting import Boosting, TrainingSet
from netcensus.operators.joins import LookupTable
from netcensus.workspace import checkpoint, checkpoint_with_metrics

REMOVAL_FEATURES = ["lat", "lon", "days_unseen", "listings", "block_networks"]
REMOVAL_BOOSTING_PARAMS = Boosting(trees=20, depth=3, min_leaf_rows=50, bins=64)

_UNKNOWN_AGE = -1


def score_by_prefix_loss_rate(tracks: DataFrame, study: Study) -> DataFrame:
    """Score the networks of `study.before` by their OUI prefix's prior-year loss rate, as a baseline.

    A network is lost if it is not located in the next dump. New prefixes fall back to the overall
    rate. Returns each prefix's `score` and its lost (`positives`) and retained (`negatives`) counts.
    """
    is_test_year = F.col("year_before") == study.before
    is_lost = F.isnull("new")
    prefix_counts, metrics = checkpoint_with_metrics(
        build_transitions(tracks, study.steps[-2:])
        .filter("old IS NOT NULL")
        .groupBy("oui")
        .agg(
            F.count_if(~is_test_year).alias("seen"),
            F.count_if(~is_test_year & is_lost).alias("lost"),
            F.count_if(is_test_year & is_lost).alias("positives"),
            F.count_if(is_test_year & ~is_lost).alias("negatives"),
        ),
        rate=F.try_divide(F.sum("lost"), F.sum("seen")),
    )
    score = F.coalesce(
        F.try_divide("lost", "seen"), F.lit(metrics["rate"] or 0.0)
    ).alias("score")
    return prefix_counts.filter("positives + negatives > 0").select(
        score, "positives", "negatives"
    )


def label_address_losses(dumps: DataFrame, study: Study) -> DataFrame:
    """Return features and a `lost` flag for each address in every dump except the latest.

    An address is lost if it is absent from the next dump worldwide. `days_unseen` is the time from
    its last dated observation, if any, to the end of the dump's year. `listings` is its row count.
    """
    year_end = F.expr("unix_date(make_date(year + 1, 1, 1))")
    last_seen = F.max(F.nullifzero(parse_unix_seconds("updated"))) / 86_400
    next_seen_year = F.lead("year").over(Window.partitionBy("bssid").orderBy("year"))
    next_dump_year = F.expr(
        f"CASE year {' '.join(f'WHEN {a} THEN {b}' for a, b in study.steps)} END"
    )
    return (
        dumps.groupBy("bssid", "year")
        .agg(
            (year_end - last_seen).alias("days_unseen"), F.count("*").alias("listings")
        )
        .withColumn("lost", ~next_seen_year.eqNullSafe(next_dump_year))
        .filter(F.col("year") < study.latest)
    )


def loss_rate_by_age(loss_labels: DataFrame, bucket_days: int = 90) -> DataFrame:
    """Compute the `loss_rate` per year and `days_unseen` bucket from `label_address_losses` output.

    Buckets are labelled by their lower bound, or null for undated addresses. Observations dated
    after the end of the year fall into the first bucket.
    """
    bucket = F.expr(
        f"if(days_unseen < 0, 0, floor(days_unseen / {bucket_days}) * {bucket_days})"
    )
    return (
        loss_labels.groupBy("year", bucket.alias("days_unseen"))
        .agg(F.count("*").alias("addresses"), F.count_if("lost").alias("lost"))
        .withColumn("loss_rate", F.expr("lost / addresses"))
    )


def build_removal_cases(
    dumps: DataFrame, reference_data: ReferenceData, study: Study
) -> DataFrame:
    """Build `REMOVAL_FEATURES` for the target vendor's located networks, excluding the latest year.

    `label` is 1 for a network that `label_address_losses` flags as lost, and `block_networks`
    counts the vendor's networks in its block.
    """
    vendor_df = with_vendor(dumps, reference_data.vendors).filter(
        F.col("vendor") == study.target_name
    )
    loss_labels = label_address_losses(vendor_df, study).fillna(
        {"days_unseen": _UNKNOWN_AGE}
    )
    addresses = loss_labels.withColumn("label", F.col("lost").cast("int"))
    networks = locate_networks(
        vendor_df.filter(F.col("year") < study.latest), reference_data
    )
    cases = checkpoint(networks.join(addresses, ["bssid", "year"]))
    block_keys = ["year", *AREA_PATH]
    block_sizes = cases.groupBy(*block_keys).agg(F.count("*").alias("block_networks"))
    return LookupTable(block_sizes, block_keys).join(cases)


def predict_removals(
    cases: DataFrame, year: int, params: Boosting = REMOVAL_BOOSTING_PARAMS
) -> DataFrame:
    """Score one year's removal cases with a model trained on earlier years, keeping the true label."""
    training_set = TrainingSet(
        cases.filter(F.col("year") < year), ["year", "bssid"], REMOVAL_FEATURES
    )
    return training_set.fit_classifier(params).predict(
        cases.filter(F.col("year") == year)
    )
