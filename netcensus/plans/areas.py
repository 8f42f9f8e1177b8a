"""Jobs for vendor counts, shares, changes and features, from city level down to census block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import areas, turnover
from netcensus.analytics.dated_dumps import DatedDumps
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.plans.inputs import InputTables


def commune_vendor_shares(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each vendor's network count and share per commune in the latest dump."""
    counts = areas.count_networks_by_vendor(
        InputTables(spark, data_dir, study).networks(study.latest), ["commune"]
    )
    return areas.with_vendor_share(counts).select(
        "commune", "vendor", "networks", "share"
    )


def area_vendor_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count networks by vendor and year at city, commune, zone and block level."""
    return areas.count_networks_by_vendor(
        InputTables(spark, data_dir, study).networks()
    )


def area_vendor_shares(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each vendor's share of all networks per year and area."""
    return areas.with_vendor_share(area_vendor_counts(spark, data_dir, study)).drop(
        "networks"
    )


def area_count_change(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the change in each vendor's network count per area for every pair of dumps."""
    return areas.count_change(area_vendor_counts(spark, data_dir, study), study.spans)


def area_share_change(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the change in each vendor's share per area for every pair of dumps."""
    shares = areas.with_vendor_share(area_vendor_counts(spark, data_dir, study))
    return areas.share_change(shares, study.spans)


def dated_dump_area_changes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Compute vendor count and share changes per area for every pair of dated dump files."""
    inputs = InputTables(spark, data_dir, study)
    return DatedDumps(inputs.table("dump_lines")).area_changes(inputs.atlas(), dates)


def share_change_decomposition(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Decompose each tracked vendor's share change into within-zone and zone-growth effects."""
    networks = InputTables(spark, data_dir, study).networks()
    return areas.decompose_share_change(networks, study.steps, study.vendor_names)


def block_vendor_matrix(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot the tracked vendors' last two years into one wide row per census block."""
    inputs = InputTables(spark, data_dir, study)
    networks = inputs.networks(*study.compared)
    return areas.build_vendor_matrix(networks, inputs.polygons(), study)


def area_profile_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build twelve size, vendor mix and location features per area and year."""
    networks = areas.materialize_profile_columns(
        InputTables(spark, data_dir, study).networks()
    )
    return areas.build_profile_features(networks, study)


def area_change_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build eight network turnover features per area and pair of consecutive dumps."""
    return turnover.build_change_features(
        InputTables(spark, data_dir, study).tracks(), study.steps
    )
