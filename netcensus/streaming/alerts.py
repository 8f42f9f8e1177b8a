"""Streaming alerts for individual MAC addresses. Micro-batches must be in report arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcensus.analytics.networks import filter_to_box
from netcensus.config import WORLD
from netcensus.functions import addresses
from netcensus.functions.sphere import haversine_distance_m
from netcensus.functions.text import with_parsed_coordinates
from netcensus.operators.joins import LookupTable
from netcensus.operators.ordering import with_previous_row
from netcensus.sources.keyed_table import KeyedTable
from netcensus.streaming.reports import ARRIVAL_ORDER
from netcensus.streaming.sinks import AppendLog, for_each_batch
from netcensus.workspace import checkpoint, run_concurrently

_SIGHTING_SCHEMA = (
    "bssid string, update_id bigint, received timestamp, lat double, lon double"
)
_ALERT_SCHEMA = (
    "update_id bigint, bssid string, received timestamp, "
    "previous_update_id bigint, distance_m double"
)
_SIGHTING_COLUMNS = [*ARRIVAL_ORDER, "lat", "lon"]
_IS_LATER_SQL = (
    "last IS NULL OR (received, update_id) > (last.received, last.update_id)"
)


class NewNetworkAlerts:
    """Emits one alert for each well-formed address missing from the dump, using its first report.

    The dump is read once to seed a table of known addresses. Each batch looks up only its own keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dump_df: DataFrame, vendors: LookupTable
    ) -> None:
        self.folder = folder
        self.dump = dump_df
        self.vendors = vendors
        self._log = AppendLog(
            spark, f"{folder}/networks", f"{_SIGHTING_SCHEMA}, vendor string"
        )
        self._known = KeyedTable(spark, f"{folder}/known", "bssid string", ["bssid"])

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and calls `start`."""
        dump_bssids_df = self.dump.select("bssid").filter(addresses.is_well_formed())
        self._known.replace(dump_bssids_df.distinct(), version=0)
        well_formed_df = reports_df.filter(addresses.is_well_formed())
        return for_each_batch(well_formed_df, self._announce, self.folder)

    def read(self) -> DataFrame:
        """Return the new-network alerts emitted so far."""
        return self._log.read()

    def _announce(self, batch_df: DataFrame, version: int) -> None:
        first_report = F.min(F.struct(*_SIGHTING_COLUMNS)).alias("first")
        first_lookup = LookupTable(
            batch_df.groupBy("bssid").agg(first_report), ["bssid"]
        )
        known_df = self._known.read_keys(first_lookup, version - 1)
        new_df = checkpoint(
            first_lookup.table.join(known_df, "bssid", "anti").select(
                "bssid", "first.*"
            )
        )
        parsed_df = with_parsed_coordinates(new_df).withColumn(
            "oui", addresses.extract_oui()
        )
        enriched_df = self.vendors.join(parsed_df, "left")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._log.append(enriched_df.drop("oui"), version),
            lambda: self._known.upsert(new_df.select("bssid"), version),
        )


class MoveAlerts:
    """Emits an alert when an address is reported more than `limit_m` from its previous report.

    A cloned address can account for a third of a batch. Per-key state would send that hot key to a
    single task, so last positions are stored in a table and reports are compared using a window
    that is split into slices to handle the skew.

    Alerts are never retracted. A new report that sorts before the latest one for its address is
    therefore not compared, but stored for `read_late`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit_m: float = 500.0
    ) -> None:
        self.folder = folder
        self.limit_m = limit_m
        self._log = AppendLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self._last = KeyedTable(
            spark, f"{folder}/last_positions", _SIGHTING_SCHEMA, ["bssid"]
        )
        self._late = AppendLog(spark, f"{folder}/late_reports", _SIGHTING_SCHEMA)
        self._seen = KeyedTable(
            spark, f"{folder}/seen", "update_id bigint", ["update_id"]
        )

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and calls `start`."""
        sightings_df = filter_to_box(
            reports_df.filter(addresses.is_well_formed()), WORLD
        )
        return for_each_batch(
            sightings_df.select("bssid", *_SIGHTING_COLUMNS), self._compare, self.folder
        )

    def read(self) -> DataFrame:
        """Return the move alerts emitted so far."""
        return self._log.read()

    def read_late(self) -> DataFrame:
        """Return the deduplicated reports that arrived too late to be compared."""
        return self._late.read()

    def _compare(self, batch_df: DataFrame, version: int) -> None:
        spark = batch_df.sparkSession
        sighting = F.struct(*_SIGHTING_COLUMNS)
        batch_lookup = LookupTable(
            batch_df.groupBy("bssid").agg(F.max(sighting).alias("latest")), ["bssid"]
        )
        state_df = self._last.read_keys(batch_lookup, version - 1)
        state_lookup = LookupTable(
            state_df.select("bssid", sighting.alias("last")), ["bssid"]
        )
        reports_df = state_lookup.join(batch_df.distinct(), "left")
        updates_df = state_lookup.join(
            batch_lookup.table.select("bssid", "latest.*"), "left"
        ).filter(_IS_LATER_SQL)
        run_concurrently(
            spark,
            lambda: self._log.append(
                self._alerts(reports_df.filter(_IS_LATER_SQL)), version
            ),
            lambda: self._set_aside(
                reports_df.filter(f"NOT ({_IS_LATER_SQL})").drop("last"), version
            ),
            lambda: self._last.upsert(updates_df.drop("last"), version),
            lambda: self._seen.upsert(batch_df.select("update_id").distinct(), version),
        )

    def _set_aside(self, late_df: DataFrame, version: int) -> None:
        late_lookup = LookupTable(late_df, ["update_id"])
        if late_lookup.size:
            duplicates_df = self._seen.read_keys(late_lookup, version - 1)
            self._late.append(
                late_lookup.table.join(duplicates_df, "update_id", "anti"), version
            )

    def _alerts(self, new_reports_df: DataFrame) -> DataFrame:
        lagged_df = with_previous_row(
            new_reports_df, ARRIVAL_ORDER, ["lat", "lon"], within=["bssid"]
        )
        distances_df = lagged_df.withColumn(
            "previous", F.coalesce("previous", "last")
        ).select(
            "update_id",
            "bssid",
            "received",
            F.col("previous.update_id").alias("previous_update_id"),
            haversine_distance_m("previous.lat", "previous.lon", "lat", "lon").alias(
                "distance_m"
            ),
        )
        return distances_df.filter(F.col("distance_m") > self.limit_m)
