"""Jobs for the row-level study: georeferencing, year-over-year comparison and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import vendor_features
from netcensus.analytics.networks import get_city_sightings, georeference
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.models import change_classifier as classifier
from netcensus.models.boosting import Boosting
from netcensus.plans.inputs import InputTables
from netcensus.workspace import (
    run_concurrently,
    new_scratch_path,
    checkpoint_to_parquet,
)


def georeference_all_years(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Enrich the city's rows from all years with vendor, commune, census zone and block."""
    inputs = InputTables(spark, data_dir, study)
    reference_data, dumps = run_concurrently(
        spark, inputs.atlas, lambda: inputs.dumps(near=study.box)
    )
    return georeference(get_city_sightings(dumps, study.box), reference_data)


def vendor_features_all_years(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add the tracked vendors' indicators and weights to the georeferenced rows of all years."""
    georeferenced_df = checkpoint_to_parquet(
        georeference_all_years(spark, data_dir, study), "georeferenced"
    )
    return vendor_features.vendor_features(georeferenced_df, study.vendors)


def yearly_vendor_features(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each of the last two dumps as deduplicated rows with vendor indicators and weights."""
    output_path = output_dir or new_scratch_path(spark, "yearly_vendor_features")
    features = _year_features(spark, data_dir, study)
    vendor_features.store_year_features(
        features, study.compared, study.vendors, output_path
    )
    return vendor_features.read_year_features(
        spark, study.compared, study.vendors, output_path
    )


def stacked_year_changes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Union the earlier year's rows with the later year's unmatched rows and add differences."""
    return vendor_features.stacked_changes(
        _year_features(spark, data_dir, study), study
    )


def scaled_model_table(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Index and scale the year-over-year comparison to build the classifier's input table."""
    return classifier.model_table(stacked_year_changes(spark, data_dir, study), study)


def change_classifier(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    model: Boosting = Boosting(),
) -> DataFrame:
    """Train boosted trees on the scaled table and predict the target vendor's `difq` per row."""
    scaled_df = checkpoint_to_parquet(
        scaled_model_table(spark, data_dir, study), "model_table"
    )
    _, predictions = classifier.train_and_predict(scaled_df, study, model)
    return predictions


def change_classifier_report(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    model: Boosting = Boosting(),
) -> DataFrame:
    """Report the classifier's confusion matrix, accuracy and predicted positives on both splits."""
    return classifier.report(change_classifier(spark, data_dir, study, model))


def label_leak_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Audit the classifier's features, individually and in pairs, for label leakage."""
    return classifier.audit_features(scaled_model_table(spark, data_dir, study), study)


def _year_features(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    dumps, reference_data = InputTables(spark, data_dir, study).dumps_and_atlas(
        *study.compared, near=study.box
    )
    return vendor_features.year_features(
        dumps, study.compared, reference_data, study.vendors
    )
