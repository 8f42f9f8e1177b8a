"""Backfills of the streaming jobs from the archived reports in `wifi_updates`.

Each backfill writes the job's tables, progress and inbox to `output_dir`. Restarting the same job
on that directory and inbox resumes processing with live reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.config import DEFAULT_STUDY, Study
from netcensus.plans.inputs import InputTables
from netcensus.streaming.alerts import MoveAlerts, NewNetworkAlerts
from netcensus.streaming.counts import DailyVendorCounts, LiveCommuneCounts
from netcensus.streaming.located import LocatedReports
from netcensus.streaming.reports import StreamJob, backfill
from netcensus.workspace import new_scratch_path


def stream_georeference(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich incoming reports with their vendor and census block, writing each exactly once."""
    inputs = InputTables(spark, data_dir, study)
    job_dir = output_dir or new_scratch_path(spark, "stream_georeference")
    return _run_backfill(inputs, LocatedReports(spark, job_dir, inputs.atlas()))


def stream_daily_vendor_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily report counts per vendor by event time, counting late reports separately."""
    inputs = InputTables(spark, data_dir)
    job_dir = output_dir or new_scratch_path(spark, "stream_daily_vendor_counts")
    return _run_backfill(inputs, DailyVendorCounts(spark, job_dir, inputs.vendors()))


def stream_new_networks(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per address missing from the latest dump, when it is first reported."""
    inputs = InputTables(spark, data_dir, study)
    job_dir = output_dir or new_scratch_path(spark, "stream_new_networks")
    job = NewNetworkAlerts(spark, job_dir, inputs.dump(study.latest), inputs.vendors())
    return _run_backfill(inputs, job)


def stream_live_commune_counts(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update vendor counts per commune as reports add or move networks."""
    inputs = InputTables(spark, data_dir, study)
    job_dir = output_dir or new_scratch_path(spark, "stream_live_commune_counts")
    job = LiveCommuneCounts(spark, job_dir, inputs.atlas(), study.latest)
    job.start_from(inputs.networks(study.latest))
    return _run_backfill(inputs, job)


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when an address is reported far from its last position (a mobile or cloned device)."""
    job_dir = output_dir or new_scratch_path(spark, "stream_move_alerts")
    return _run_backfill(InputTables(spark, data_dir), MoveAlerts(spark, job_dir))


def _run_backfill(inputs: InputTables, job: StreamJob) -> DataFrame:
    backfill(inputs.table("wifi_updates"), job)
    return job.read()
