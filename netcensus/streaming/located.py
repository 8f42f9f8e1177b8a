"""Enrich incoming reports with their vendor and census block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from netcensus.analytics.networks import AREA_PATH, ReferenceData, with_vendor
from netcensus.streaming.reports import deduplicate_stream

_LOCATED_REPORT_SCHEMA = (
    "update_id bigint, fid bigint, bssid string, received timestamp, vendor string, "
    "commune string, zone bigint, block bigint"
)


def locate_reports(reports_df: DataFrame, reference_data: ReferenceData) -> DataFrame:
    """Join each report that has a registered prefix to every census record containing its point."""
    return with_vendor(reference_data.place(reports_df), reference_data.vendors)


class LocatedReports:
    """Appends each located report to a table exactly once.

    A report can be redelivered at any time, so the deduplication state has no watermark.
    Deduplication runs last so that the state only holds reports located within the city.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reference_data: ReferenceData
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.atlas = reference_data

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and calls `start`."""
        columns = ["update_id", "fid", "bssid", "received", "vendor", *AREA_PATH]
        located_df = locate_reports(reports_df, self.atlas).select(*columns)
        return (
            deduplicate_stream(located_df, ["update_id", "fid"])
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/reports")
            .option("checkpointLocation", f"{self.folder}/progress")
        )

    def read(self) -> DataFrame:
        """Return the reports written so far."""
        return self.spark.read.schema(_LOCATED_REPORT_SCHEMA).parquet(
            f"{self.folder}/reports"
        )
