"""Readers for the Parquet input tables used by the jobs."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.analytics.networks import (
    ReferenceData,
    locate_networks,
    locate_network_tracks,
    normalise_addresses,
    build_network_tracks,
    build_vendor_lookup,
)
from netcensus.config import DEFAULT_STUDY, Box, Study
from netcensus.operators.containment import PolygonIndex
from netcensus.operators.joins import LookupTable
from netcensus.operators.partitions import ensure_min_partitions
from netcensus.sources import files
from netcensus.sources.census_map import read_census_map
from netcensus.sources.dumps import (
    conform_schema,
    require_columns,
    prefilter_by_bbox,
    union_years,
)
from netcensus.sources.registry import parse_registry
from netcensus.workspace import run_concurrently

_SETTINGS_FILE = "_settings.json"


class InputTables:
    """Reader for the `<name>.parquet` tables in `data_dir`.

    - `wifi_<year>`: a worldwide dump in either schema; `id` is numeric and the rest is raw text.
    - `wifi_updates`: individual reports since the latest dump, with `update_id` and `received`.
    - `dump_lines`: unparsed monthly extracts as `file_name`, `line_no` and `line`.
    - `oui_lines`: the raw OUI registry text as `line_no` and `line`.
    - `census_blocks`: the census map, with `fid`, `des_comu`, `cod_zon`, `cod_ent` and `rings`.
    - `map_layers`: a revised map as shapefile bytes in `layer`, `shp`, `shx`, `dbf` and `cpg`.

    Only the tables that a job reads need to exist. `years` arguments default to the study's years.
    `near` is a best-effort bounding box filter: rows outside it are dropped from prepared dumps,
    but may be kept otherwise.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.study = study
        self._atlas: ReferenceData | None = None

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.parquet(self.path(name))

    def dump(self, year: int, near: Box | None = None) -> DataFrame:
        """Read one year's dump and conform it to the current schema."""
        dump = conform_schema(
            prefilter_by_bbox(self.table(f"wifi_{year}"), near), f"wifi_{year}"
        )
        return self._normalised(dump)

    def dumps(self, *years: int, near: Box | None = None) -> DataFrame:
        """Read and union the yearly dumps, adding a `year` column."""
        years = years or self.study.years
        yearly_dfs = run_concurrently(
            self.spark, *[partial(self.dump, year, near) for year in years]
        )
        return union_years(dict(zip(years, yearly_dfs)))

    def ranges(self, year: int) -> DataFrame:
        """Read `id`, `bssid` and `range` from a dump with the legacy schema."""
        dump = self.table(f"wifi_{year}")
        columns = ["id", "bssid", "range"]
        require_columns(dump, columns, f"wifi_{year}")
        return self._normalised(dump.select(*columns))

    def registry(self) -> DataFrame:
        """Parse the OUI registry into one `vendor` per `oui`."""
        return parse_registry(self.table("oui_lines"))

    def vendors(self) -> LookupTable:
        """Return the OUI registry as a lookup table for joins."""
        return build_vendor_lookup(self.registry())

    def polygons(self) -> DataFrame:
        """Read the census map polygons."""
        return read_census_map(self.spark, self.path("census_blocks"))

    def atlas(self) -> ReferenceData:
        """Return the study's bounding box, vendor lookup and polygon index, cached on first use."""
        if self._atlas is None:
            box = self.study.box
            block_index, vendor_lookup = run_concurrently(
                self.spark,
                lambda: PolygonIndex(self.polygons(), clip=box),
                self.vendors,
            )
            self._atlas = ReferenceData(box, vendor_lookup, block_index)
        return self._atlas

    def dumps_and_atlas(
        self, *years: int, near: Box | None = None
    ) -> tuple[DataFrame, ReferenceData]:
        """Return the dumps, partitioned for the spatial join, and the reference data."""
        dumps, reference_data = run_concurrently(
            self.spark,
            lambda: ensure_min_partitions(self.dumps(*years, near=near), "id", "bssid"),
            self.atlas,
        )
        return dumps, reference_data

    def networks(self, *years: int) -> DataFrame:
        """Read located networks from `study.networks_table` if set, else build them from dumps."""
        if self.study.networks_table:
            return self._stored_networks(
                self.study.networks_table, years or self.study.years
            )
        return locate_networks(*self.dumps_and_atlas(*years, near=self.study.box))

    def tracks(self, *years: int) -> DataFrame:
        """Return the networks in wide format: one row per BSSID with its location in each year."""
        years = years or self.study.years
        if self.study.networks_table:
            return build_network_tracks(self.networks(*years), years)
        return locate_network_tracks(
            *self.dumps_and_atlas(*years, near=self.study.box), years
        )

    def store_networks(self, path: str) -> DataFrame:
        """Write the networks partitioned by year, with settings a study must match to reuse them."""
        networks_df = files.write_table(self.networks(), path, ["year"])
        settings = {"years": self.study.years, **self._placement()}
        files.write_text(
            self.spark, f"{path}/{_SETTINGS_FILE}", json.dumps(settings, indent=2)
        )
        return networks_df

    def _normalised(self, dump: DataFrame) -> DataFrame:
        return normalise_addresses(dump) if self.study.normalise_addresses else dump

    def _stored_networks(self, path: str, years: tuple[int, ...]) -> DataFrame:
        if not files.exists(self.spark, f"{path}/{_SETTINGS_FILE}"):
            raise ValueError(
                f"{path} is not a finished table of the job located_networks"
            )
        stored_settings = json.loads(
            files.read_text(self.spark, f"{path}/{_SETTINGS_FILE}")
        )
        if missing_years := sorted({*years} - {*stored_settings.pop("years")}):
            raise ValueError(f"{path} lacks the years {missing_years}")
        if stored_settings != self._placement():
            raise ValueError(
                f"{path} was stored with other settings: {stored_settings}"
            )
        return self.spark.read.parquet(path).filter(F.col("year").isin(*years))

    def _placement(self) -> dict:
        return {
            name: asdict(self.study)[name] for name in ("box", "normalise_addresses")
        }
