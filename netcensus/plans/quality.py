"""Data-quality reports on the dumps and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import quality
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.plans.inputs import InputTables
from netcensus.sources.registry import parse_registry_entries
from netcensus.workspace import new_scratch_path


def dump_loss_funnel(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report why georeferencing drops or duplicates rows, and quarantine the dropped rows."""
    job_dir = output_dir or new_scratch_path(spark, "dump_loss_funnel")
    dumps, atlas = InputTables(spark, data_dir, study).dumps_and_atlas()
    return quality.build_loss_funnel(dumps, study.years, atlas, f"{job_dir}/quarantine")


def repair_mac_addresses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return malformed addresses, their repaired form and the vendor an exact match misses."""
    inputs = InputTables(spark, data_dir, study)
    return quality.find_address_repairs(inputs.dumps(), inputs.vendors())


def recovered_networks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return networks that fixing addresses and swapped coordinates would add to the base table."""
    return quality.recover_networks(
        *InputTables(spark, data_dir, study).dumps_and_atlas()
    )


def conflicting_addresses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find addresses with multiple ids or positions within one dump, such as cloned MACs."""
    return quality.find_conflicting_addresses(
        InputTables(spark, data_dir, study).dumps()
    )


def stacked_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find placeholder coordinates shared by many addresses, which inflate a block's counts."""
    return quality.find_placeholder_positions(
        InputTables(spark, data_dir, study).dumps(), study.box
    )


def unregistered_prefixes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find prefixes missing from the registry and count the rows the vendor join drops for each."""
    inputs = InputTables(spark, data_dir, study)
    return quality.find_unregistered_prefixes(inputs.dumps(), inputs.vendors())


def registry_overwrites(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find registry entries overwritten by a later line and count the reassigned addresses."""
    inputs = InputTables(spark, data_dir, study)
    entries = parse_registry_entries(inputs.table("oui_lines"))
    return quality.find_registry_overwrites(entries, inputs.dump(study.latest))


def vendor_spelling_groups(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group spelling variants of vendor names and report the networks an exact match misses."""
    inputs = InputTables(spark, data_dir, study)
    return quality.group_vendor_name_variants(
        inputs.registry(), inputs.networks(study.latest)
    )
