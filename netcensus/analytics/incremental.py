"""Tables that are updated incrementally, one dump or one batch of reports at a time.

Every job here is idempotent and can safely be restarted after an interruption at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcensus.analytics.dated_dumps import DatedDumps
from netcensus.analytics.networks import AREA_PATH, ReferenceData
from netcensus.functions.columns import create_small_dataframe
from netcensus.functions.text import parse_unix_seconds
from netcensus.operators.joins import LookupTable
from netcensus.sources.dumps import DUMP_COLUMNS, DUMP_SCHEMA
from netcensus.sources.files import (
    list_finished_folders,
    mark_finished,
    overwrite_partitions,
)
from netcensus.sources.keyed_table import KeyedTable

_COUNTS_SCHEMA = "commune string, vendor string, networks bigint, dump_date string"
_HISTORY_SCHEMA = (
    "bssid string, version int, vendor string, commune string, zone bigint, block bigint, "
    "first_year int, last_year int, is_current boolean"
)


class CurrentDump:
    """A snapshot of the latest dump, keyed by `id`, into which later reports are upserted.

    The row with the latest `updated` is kept. Ties are broken by the greatest `update_id` (null for
    dump rows), then by the greatest text values. This is a total order, so the result is unaffected
    by batching, arrival order or duplicate delivery.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, f"{DUMP_SCHEMA}, update_id bigint", ["id"]
        )

    def start_from(self, dump: DataFrame) -> None:
        """Initialise the table from `dump`, unless it already exists."""
        rows = dump.select(*DUMP_COLUMNS, F.lit(None).cast("long").alias("update_id"))
        self._table.replace(_get_latest_per_id(rows), version=0)

    def merge(self, reports: DataFrame) -> None:
        """Upsert the reports that have a new `id` or take precedence over the stored row."""
        batch = LookupTable(_get_latest_per_id(reports), ["id"])
        stored = self._table.read_keys(batch).select(
            "id", _precedence_key().alias("stored")
        )
        should_upsert = F.isnull("stored") | (_precedence_key() > F.col("stored"))
        upserts = (
            batch.table.join(stored, "id", "left").filter(should_upsert).drop("stored")
        )
        self._table.upsert(upserts, (self._table.version() or 0) + 1)

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self._table.read()


class NetworkHistory:
    """SCD Type 2 location history: one row per network and continuous period in a census block."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _HISTORY_SCHEMA, ["bssid", "version"])

    def covers(self, year: int) -> bool:
        """Return whether `year` or a later year has been merged."""
        return self._table.has(year)

    def merge(self, networks: DataFrame, year: int) -> None:
        """Extend, close and open versions using the `locate_networks` rows of the next `year`.

        Does nothing if the history already `covers` the year.
        """
        sightings = networks.filter(F.col("year") == year).selectExpr(
            "bssid", "vendor", *AREA_PATH, "year AS first_year", "year AS last_year"
        )
        last_merged_year = self._table.version()
        if last_merged_year is None:
            versions = sightings.withColumn("version", F.lit(1))
        else:
            versions = _merge_sightings_into_history(self._table.read(), sightings)
        history = versions.selectExpr(
            "bssid",
            "version",
            *sightings.columns[1:],
            f"last_year = {year} AS is_current",
        )
        self._table.replace(history, version=year)

    def read(self) -> DataFrame:
        """Return the history as of the last completed merge."""
        return self._table.read()


class CountSeries:
    """Vendor counts per commune for a series of dated dumps, partitioned by `dump_date`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def dates(self) -> list[str]:
        """Return the dates of all processed dumps, including those with no networks."""
        partition_dirs = list_finished_folders(self.spark, self.path)
        return [
            partition_dir.removeprefix("dump_date=") for partition_dir in partition_dirs
        ]

    def add(self, lines: DataFrame, reference_data: ReferenceData) -> list[str]:
        """Write counts for the unprocessed dumps in the raw numbered `lines`; return their dates."""
        dumps = DatedDumps(lines)
        pending_dates = sorted({*dumps.dates} - {*self.dates()})
        if pending_dates:
            networks = dumps.networks(reference_data, pending_dates)
            counts = networks.groupBy("dump_date", "commune", "vendor").count()
            counts = counts.withColumnRenamed("count", "networks")
            overwrite_partitions(counts, self.path, "dump_date")
        for date in pending_dates:
            mark_finished(self.spark, f"{self.path}/dump_date={date}")
        return pending_dates

    def changes(self) -> DataFrame:
        """Return the counts with their `count_change` since the previous dump that had networks."""
        counts = self._counts()
        dates = sorted(
            row.dump_date for row in counts.select("dump_date").distinct().collect()
        )
        date_array = F.lit(dates).cast("array<string>")
        date_index = F.array_position(date_array, F.col("dump_date")).cast("int")
        # `array_position` is 1-based and `get` is 0-based, so this shifts each count to the next date.
        previous_counts = counts.withColumnRenamed("networks", "previous").withColumn(
            "dump_date", F.get(date_array, date_index)
        )
        return (
            counts.unionByName(
                previous_counts.filter("dump_date IS NOT NULL"),
                allowMissingColumns=True,
            )
            .fillna(0)
            .groupBy("dump_date", "commune", "vendor")
            .agg(
                F.sum("networks").alias("networks"), F.sum("previous").alias("previous")
            )
            .withColumn(
                "count_change", F.when(date_index > 1, F.expr("networks - previous"))
            )
            .drop("previous")
        )

    def _counts(self) -> DataFrame:
        partition_paths = [f"{self.path}/dump_date={date}" for date in self.dates()]
        if not partition_paths:
            return create_small_dataframe(self.spark, [], _COUNTS_SCHEMA)
        return self.spark.read.schema(_COUNTS_SCHEMA).load(
            partition_paths, "parquet", basePath=self.path
        )


def _precedence_key() -> Column:
    updated_seconds = F.coalesce(parse_unix_seconds("updated"), F.lit(0)).alias(
        "seconds"
    )
    return F.struct(updated_seconds, "update_id", *DUMP_COLUMNS[1:])


def _get_latest_per_id(df: DataFrame) -> DataFrame:
    latest = df.groupBy("id").agg(F.max(_precedence_key()).alias("winner"))
    return latest.select("id", "winner.*").select(*DUMP_COLUMNS, "update_id")


def _merge_sightings_into_history(
    history: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Assign each sighting the version that it extends or opens, and merge it into the history."""

    def previous(column: Column | str) -> Column:
        return F.lag(column).over(Window.partitionBy("bssid").orderBy("first_year"))

    block = F.struct(*AREA_PATH)
    extended_version = F.when(
        previous("is_current") & (previous(block) == block), previous("version")
    )
    return (
        history.unionByName(sightings, allowMissingColumns=True)
        .withColumn(
            "version",
            F.coalesce("version", extended_version, previous("version") + 1, F.lit(1)),
        )
        .groupBy("bssid", "version", *AREA_PATH)
        .agg(
            F.max_by("vendor", "last_year").alias("vendor"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
