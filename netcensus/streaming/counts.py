"""Incrementally updated vendor counts that tolerate out-of-order and duplicate reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcensus.analytics.networks import ReferenceData, with_vendor
from netcensus.functions.columns import union_all
from netcensus.functions.text import parse_unix_seconds
from netcensus.operators.joins import LookupTable
from netcensus.sources.keyed_table import KeyedTable
from netcensus.streaming.located import locate_reports
from netcensus.streaming.reports import deduplicate_within_batches, deduplicate_stream
from netcensus.streaming.sinks import for_each_batch
from netcensus.workspace import checkpoint, run_concurrently

_SECONDS_PER_DAY = 86_400
_DAILY_SCHEMA = (
    "day date, vendor string, reports bigint, addresses bigint, late_reports bigint"
)
_LOCATIONS_SCHEMA = "bssid string, commune string, seconds bigint, update_id bigint"
_COUNTS_SCHEMA = "commune string, vendor string, networks bigint, starting bigint"


class DailyVendorCounts:
    """Counts on-time `reports`, their distinct `addresses`, and `late_reports` by UTC day and vendor.

    Days are based on event time (the sighting). A report is late if it was received more than
    `late_after_s` after that time, regardless of which batch it is in. A watermark would drop such
    reports instead of counting them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vendors: LookupTable,
        late_after_s: int = _SECONDS_PER_DAY,
    ) -> None:
        self.folder = folder
        self.vendors = vendors
        self.late_after_s = late_after_s
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _DAILY_SCHEMA, ["day", "vendor"]
        )

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and calls `start`."""
        timestamped_df = reports_df.withColumn(
            "seconds", parse_unix_seconds("updated")
        ).filter("seconds > 0")
        # Streaming does not support distinct aggregations. Explode each report into tokens (its ID
        # and, if on time, its address) so that a single deduplication covers all measures.
        tokens_df = with_vendor(timestamped_df, self.vendors).selectExpr(
            f"date_from_unix_date(int(seconds div {_SECONDS_PER_DAY})) AS day",
            "vendor",
            f"""explode(if(
                unix_micros(received) > (seconds + {self.late_after_s}) * 1000000,
                map('late_reports', string(update_id)),
                map('reports', string(update_id), 'addresses', bssid))) AS (measure, token)""",
        )
        measures = ("reports", "addresses", "late_reports")
        count_exprs = [
            F.expr(f"count_if(measure = '{name}') AS {name}") for name in measures
        ]
        deduplicated_df = deduplicate_stream(
            deduplicate_within_batches(tokens_df), tokens_df.columns
        )
        counts_df = deduplicated_df.groupBy("day", "vendor").agg(*count_exprs)
        return for_each_batch(counts_df, self._store, self.folder).outputMode("update")

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        return self._counts.read()

    def _store(self, updates_df: DataFrame, version: int) -> None:
        # Materialize the batch even if it was already written: computing it commits the state store.
        self._counts.upsert(checkpoint(updates_df), version)


class LiveCommuneCounts:
    """Counts networks per commune and vendor, seeded from a dump and updated by later reports.

    Each address is assigned to the commune of its latest sighting. A batch looks up only its own
    addresses and applies the resulting deltas, so the counts are never fully recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reference_data: ReferenceData,
        dump_year: int,
    ) -> None:
        self.folder = folder
        self.atlas = reference_data
        self.first_second = int(datetime(dump_year + 1, 1, 1, tzinfo=UTC).timestamp())
        self._places = KeyedTable(
            spark, f"{folder}/places", _LOCATIONS_SCHEMA, ["bssid"]
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, ["commune", "vendor"]
        )

    def start_from(self, networks_df: DataFrame) -> None:
        """Initialize the state from the dump's `locate_networks` rows, unless already initialized."""
        if self._places.has(0) and self._counts.has(0):
            return
        networks_df = checkpoint(networks_df.select("bssid", "commune", "vendor"))
        locations_df = networks_df.selectExpr(
            "bssid", "commune", "0L AS seconds", "0L AS update_id"
        )
        counts_df = networks_df.groupBy("commune", "vendor").agg(
            F.count("*").alias("networks"), F.count("*").alias("starting")
        )
        self._commit(locations_df, counts_df, version=0)

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and calls `start`."""
        timestamped_df = reports_df.withColumn("seconds", parse_unix_seconds("updated"))
        located_df = locate_reports(
            timestamped_df.filter(F.col("seconds") >= self.first_second), self.atlas
        )
        return for_each_batch(located_df, self._apply, self.folder)

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch, with `count_change` since the dump."""
        counts_df = self._counts.read().filter("networks > 0 OR starting > 0")
        return counts_df.withColumn("count_change", F.expr("networks - starting")).drop(
            "starting"
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        # Keep the latest report and break ties by the smallest fid (bitwise NOT reverses the order).
        latest_report = F.expr(
            "max(struct(seconds, update_id, ~fid AS inverted_fid, commune)) AS new"
        )
        batch_lookup = LookupTable(
            batch_df.groupBy("bssid", "vendor").agg(latest_report), ["bssid"]
        )
        state_df = self._places.read_keys(batch_lookup, version - 1).selectExpr(
            "bssid", "struct(*) AS old"
        )
        is_later = (
            "old IS NULL OR (new.seconds, new.update_id) > (old.seconds, old.update_id)"
        )
        updates_df = checkpoint(
            batch_lookup.table.join(state_df, "bssid", "left").filter(is_later)
        )

        deltas_df = updates_df.selectExpr(
            "vendor",
            "stack(2, new.commune, 1L, old.commune, -1L) AS (commune, networks)",
        )
        counts_df = (
            union_all(
                [
                    self._counts.read(version - 1),
                    deltas_df.filter("commune IS NOT NULL"),
                ]
            )
            .fillna({"starting": 0})
            .groupBy("commune", "vendor")
            .agg(
                F.sum("networks").alias("networks"), F.sum("starting").alias("starting")
            )
        )
        locations_df = updates_df.select(
            "bssid", "new.commune", "new.seconds", "new.update_id"
        )
        self._commit(locations_df, counts_df, version)

    def _commit(
        self, locations_df: DataFrame, counts_df: DataFrame, version: int
    ) -> None:
        # Commit order does not matter: a replayed batch reads the previous version of both tables.
        run_concurrently(
            locations_df.sparkSession,
            lambda: self._places.upsert(locations_df, version),
            lambda: self._counts.replace(counts_df, version),
        )
