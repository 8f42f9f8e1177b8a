"""Jobs that ingest raw inputs and maintain persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import networks
from netcensus.analytics.incremental import CountSeries, CurrentDump, NetworkHistory
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.plans.inputs import InputTables
from netcensus.sources.files import mark_finished
from netcensus.sources.raw_dumps import ingest_lines
from netcensus.sources.registry import read_registry_csv, write_registry_csv
from netcensus.streaming.reports import split_pending_periods
from netcensus.workspace import checkpoint, new_scratch_path


def merge_yearly_dumps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Union all yearly dumps into one worldwide table and drop exact duplicate rows."""
    return networks.merge_dumps(InputTables(spark, data_dir, study).dumps())


def city_networks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Filter the merged dumps to the city and split each BSSID into its OUI and device parts."""
    return networks.get_city_sightings(
        InputTables(spark, data_dir, study).dumps(near=study.box), study.box
    )


def vendor_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the registry text and write it as an OUI-to-vendor lookup table in CSV format."""
    output_path = output_dir or new_scratch_path(spark, "vendor_registry")
    write_registry_csv(
        InputTables(spark, data_dir).registry(), f"{output_path}/registry"
    )
    return read_registry_csv(spark, f"{output_path}/registry")


def located_networks(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the base table of unique networks with vendor and census block, partitioned by year."""
    output_path = output_dir or new_scratch_path(spark, "located_networks")
    return InputTables(spark, data_dir, study).store_networks(f"{output_path}/networks")


def parse_dump_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each raw dump file using its header, write valid rows and quarantine the rest."""
    output_path = output_dir or new_scratch_path(spark, "parse_dump_files")
    lines = InputTables(spark, data_dir).table("dump_lines")
    return ingest_lines(lines, f"{output_path}/rows", f"{output_path}/quarantine")


def monthly_dump_changes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Add new dated dumps to the persisted vendor counts per commune and return the changes."""
    inputs = InputTables(spark, data_dir, study)
    output_path = output_dir or new_scratch_path(spark, "monthly_dump_changes")
    count_series = CountSeries(spark, f"{output_path}/counts")
    count_series.add(inputs.table("dump_lines"), inputs.atlas())
    return count_series.changes()


def upsert_dump_updates(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the reports received since the latest dump into a persisted copy of that dump."""
    inputs = InputTables(spark, data_dir, study)
    output_path = output_dir or new_scratch_path(spark, "upsert_dump_updates")
    current_dump = CurrentDump(spark, f"{output_path}/current")
    current_dump.start_from(inputs.dump(study.latest))
    for marker_path, batch_df in split_pending_periods(
        inputs.table("wifi_updates"), f"{output_path}/merged", batches
    ):
        current_dump.merge(batch_df)
        mark_finished(spark, marker_path)
    return current_dump.read()


def network_history_merge(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge any missing years into the persisted location history of each network."""
    output_path = output_dir or new_scratch_path(spark, "network_history_merge")
    history = NetworkHistory(spark, f"{output_path}/history")
    if pending_years := [year for year in study.years if not history.covers(year)]:
        networks_df = checkpoint(
            InputTables(spark, data_dir, study).networks(*pending_years)
        )
        for year in pending_years:
            history.merge(networks_df, year)
    return history.read()
