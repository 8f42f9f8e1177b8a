"""Jobs that run on the full worldwide dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import sketches, world
from netcensus.analytics.consensus import compute_consensus_positions
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.plans.inputs import InputTables
from netcensus.sources.files import write_table
from netcensus.workspace import new_scratch_path


def world_vendor_ranking(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank vendors globally and compare each vendor's share in the city with its global share."""
    inputs = InputTables(spark, data_dir, study)
    return world.rank_vendors_globally(inputs.dumps(), inputs.vendors(), study.box)


def world_grid_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count addresses per grid cell at three resolutions for a worldwide heat map."""
    return world.count_by_grid_cell(InputTables(spark, data_dir, study).dumps())


def dense_regions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find dense regions in the latest dump, each with a bounding box usable in another study."""
    return world.find_dense_regions(
        InputTables(spark, data_dir, study).dump(study.latest)
    )


def network_identity_groups(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group records linked by id or address to track a site across hardware and id changes."""
    return world.resolve_identity_groups(InputTables(spark, data_dir, study).dumps())


def consensus_network_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each address's robust position and stability from all dumps and reports."""
    inputs = InputTables(spark, data_dir, study)
    return compute_consensus_positions(inputs.dumps(), inputs.table("wifi_updates"))


def approx_distinct_addresses(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a sketch per year and vendor, then estimate distinct addresses from the sketches."""
    inputs = InputTables(spark, data_dir, study)
    job_dir = output_dir or new_scratch_path(spark, "approx_distinct_addresses")
    vendor_sketches = sketches.build_vendor_sketches(inputs.dumps(), inputs.vendors())
    return sketches.estimate_vendor_addresses(
        write_table(vendor_sketches, f"{job_dir}/sketches", ["year"])
    )


def approx_dump_overlap(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the address overlap of each pair of dumps, as a quick check before a full diff."""
    return sketches.estimate_dump_overlap(
        InputTables(spark, data_dir, study).dumps(), study.spans
    )


def approx_heavy_prefixes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the prefixes that account for at least 0.5% of all rows."""
    return world.find_frequent_prefixes(InputTables(spark, data_dir, study).dumps())
