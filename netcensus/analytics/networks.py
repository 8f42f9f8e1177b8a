"""Transform raw dump rows into networks enriched with a vendor and a census block."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.config import Box
from netcensus.functions import addresses
from netcensus.functions.columns import hash_prefixed_key
from netcensus.functions.plane import format_wkt_point
from netcensus.functions.text import with_parsed_coordinates
from netcensus.operators.containment import PolygonIndex
from netcensus.operators.joins import LookupTable
from netcensus.sources.dumps import DUMP_COLUMNS
from netcensus.workspace import run_concurrently

# Zone codes repeat across communes and block codes across zones, so areas need a composite key.
ZONE_PATH = ["commune", "zone"]
AREA_PATH = [*ZONE_PATH, "block"]
NETWORK_COLUMNS = ["bssid", "id", "oui", "vendor", "lat", "lon", "fid", *AREA_PATH]
GEOREFERENCED_COLUMNS = ["id", "oui", "device", "vendor", *AREA_PATH, "geometry"]

# A network's location. Deduplication keeps each address's first row, ordered by these columns.
_LOCATION_COLUMNS = ["id", "lat", "lon", "fid", *AREA_PATH]


@dataclass(frozen=True)
class ReferenceData:
    """The city's bounding box, vendor registry and census map, used to enrich dump rows."""

    box: Box
    vendors: LookupTable
    blocks: PolygonIndex

    @classmethod
    def prepare(
        cls, box: Box, registry: DataFrame, polygons: DataFrame
    ) -> ReferenceData:
        """Index the registry and the census map once, for reuse across dumps or micro-batches."""
        vendors, blocks = run_concurrently(
            registry.sparkSession,
            lambda: build_vendor_lookup(registry),
            lambda: PolygonIndex(polygons, clip=box),
        )
        return cls(box, vendors, blocks)

    def place(self, df: DataFrame) -> DataFrame:
        """Parse coordinates and join each row in the city to every census record containing it."""
        return self.blocks.join(filter_to_box(df, self.box))


def build_vendor_lookup(registry: DataFrame) -> LookupTable:
    """Build a lookup table from the registry, keyed by `oui`."""
    return LookupTable(registry, ["oui"])


def with_vendor(df: DataFrame, vendors: LookupTable) -> DataFrame:
    """Keep the rows whose `bssid` has a registered prefix; add `oui` and `vendor` ('' if null)."""
    return vendors.join(df.withColumn("oui", addresses.extract_oui())).fillna(
        {"vendor": ""}
    )


def filter_to_box(df: DataFrame, box: Box) -> DataFrame:
    """Parse the string coordinates and keep the rows that fall inside `box`."""
    return with_parsed_coordinates(df).filter(box.contains())


def split_address(df: DataFrame) -> DataFrame:
    """Split `bssid` into `oui` and `device`, and drop the original column."""
    return df.withColumns(
        {"oui": addresses.extract_oui(), "device": addresses.extract_device_id()}
    ).drop("bssid")


def normalise_addresses(df: DataFrame) -> DataFrame:
    """Convert addresses like `0a:1b:2c:3d:4e:5f` to canonical form, so they match the registry."""
    return df.withColumn("bssid", F.coalesce(addresses.normalise_bssid(), "bssid"))


def merge_dumps(dumps: DataFrame) -> DataFrame:
    """Remove exact duplicate rows across all years, then drop `updated` and `data`.

    Rows that differ only in those two columns are separate sightings, and both are kept.
    """
    return dumps.select(*DUMP_COLUMNS).distinct().drop("updated", "data")


def get_city_sightings(dumps: DataFrame, box: Box) -> DataFrame:
    """Return the `merge_dumps` rows inside `box`, as `id`, `lat`, `lon`, `oui` and `device`.

    The bounding box filter runs first, so rows outside it are never shuffled. Deduplication still
    compares the original coordinate strings.
    """
    parsed = with_parsed_coordinates(dumps.select(*DUMP_COLUMNS), lat="y", lon="x")
    deduplicated = parsed.filter(box.contains(lat="y", lon="x")).distinct()
    return split_address(deduplicated.selectExpr("id", "y AS lat", "x AS lon", "bssid"))


def georeference(
    sightings: DataFrame, reference_data: ReferenceData, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Enrich city sightings with their vendor, census area and WKT point geometry.

    Rows without a registered prefix or outside every block are dropped; a row in overlapping
    blocks appears once for each. Returns the `extra_cols` and the `GEOREFERENCED_COLUMNS`.
    """
    enriched = reference_data.vendors.join(reference_data.blocks.join(sightings))
    return enriched.withColumn("geometry", format_wkt_point()).select(
        *extra_cols, *GEOREFERENCED_COLUMNS
    )


def locate_networks(
    dumps: DataFrame, reference_data: ReferenceData, dump_col: str = "year"
) -> DataFrame:
    """Build the base analytics table: one row per address and dump, with its vendor and block.

    Among an address's rows that fall inside a block, the first by `id`, `lat`, `lon` and `fid` is
    kept. Deduplication uses an aggregate rather than a window, so a cloned address is reduced
    map-side to one row per task before the only shuffle.

    Args:
        dumps: Raw rows with `id`, `bssid`, `lat` and `lon`.
        reference_data: The city's bounding box, vendor registry and census map.
        dump_col: The column that identifies each row's dump.
    """
    located = reference_data.place(dumps.select(dump_col, "id", "bssid", "lat", "lon"))
    deduplicated = located.groupBy(*hash_prefixed_key("bssid", dump_col)).agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("first")
    )
    enriched = with_vendor(
        deduplicated.select(dump_col, "bssid", "first.*"), reference_data.vendors
    )
    return enriched.select(dump_col, *NETWORK_COLUMNS)


def build_network_tracks(networks: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per address, with `oui`, `vendor` and an `in<year>` location struct per year.

    The struct is null for a year in which the address is not located. `networks` is the output of
    `locate_networks`.
    """
    location_sql = f"struct({', '.join(_LOCATION_COLUMNS)})"
    yearly_locations = [
        F.expr(f"min({location_sql}) FILTER (WHERE year = {year}) AS in{year}")
        for year in years
    ]
    tracks = networks.groupBy(*hash_prefixed_key("bssid", "oui", "vendor")).agg(
        *yearly_locations
    )
    return tracks.select("bssid", "oui", "vendor", *[f"in{year}" for year in years])


def locate_network_tracks(
    dumps: DataFrame, reference_data: ReferenceData, years: Sequence[int]
) -> DataFrame:
    """Combine `locate_networks` and `build_network_tracks` in one shuffle instead of two."""
    located = reference_data.place(dumps.select("year", "id", "bssid", "lat", "lon"))
    return build_network_tracks(with_vendor(located, reference_data.vendors), years)
