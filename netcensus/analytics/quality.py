"""Data quality checks for the dumps and the registry, with the number of rows each issue affects.

`dumps` is always the union of several years' raw rows, with a `year` column.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netcensus.analytics.networks import (
    AREA_PATH,
    NETWORK_COLUMNS,
    ReferenceData,
    normalise_addresses,
    with_vendor,
)
from netcensus.config import WORLD, Box
from netcensus.functions import addresses
from netcensus.functions.columns import hash_prefixed_key, build_report_grid, union_all
from netcensus.functions.plane import make_point
from netcensus.functions.text import with_parsed_coordinates
from netcensus.operators.joins import LookupTable
from netcensus.sources.files import write_table
from netcensus.workspace import checkpoint, run_concurrently

OUTCOMES = [
    "bad_position",
    "outside_city",
    "unknown_prefix",
    "no_block",
    "several_blocks",
    "one_block",
]


def build_loss_funnel(
    dumps: DataFrame,
    years: Sequence[int],
    reference_data: ReferenceData,
    quarantine_path: str,
) -> DataFrame:
    """Count each year's rows by the first of the `OUTCOMES` that applies to them.

    Rows that are not assigned to a block are written unchanged to `quarantine_path`, partitioned
    by year and outcome.
    """
    spark = dumps.sparkSession
    registered_ouis = LookupTable(
        reference_data.vendors.table.selectExpr("oui", "true AS registered"), ["oui"]
    )
    parsed = with_parsed_coordinates(dumps, lat="y", lon="x").withColumn(
        "oui", addresses.extract_oui()
    )
    rejection_reason = (
        F.when(~F.coalesce(WORLD.contains("y", "x"), F.lit(False)), "bad_position")
        .when(~reference_data.box.contains("y", "x"), "outside_city")
        .when(F.isnull("registered"), "unknown_prefix")
    )
    validated = registered_ouis.join(parsed, "left").withColumn(
        "fault", rejection_reason
    )
    # Null out the position of invalid rows, so they match no block and the anti join keeps them.
    masked = validated.withColumn("x", F.expr("if(fault IS NULL, x, NULL)"))
    point = make_point(lon="x", lat="y")

    rejected = reference_data.blocks.join(masked, "anti", point).selectExpr(
        *dumps.columns, "coalesce(fault, 'no_block') AS outcome"
    )
    position_counts = (
        validated.filter("fault IS NULL").groupBy("year", "x", "y").count()
    )
    matched_counts = (
        reference_data.blocks.join(position_counts, point=point)
        .groupBy(*position_counts.columns)
        .agg(F.expr("if(count(*) > 1, 'several_blocks', 'one_block') AS outcome"))
        .groupBy("year", "outcome")
        .agg(F.sum("count").alias("count"))
    )
    quarantined, matched_counts = run_concurrently(
        spark,
        lambda: write_table(rejected, quarantine_path, ["year", "outcome"]),
        lambda: checkpoint(matched_counts),
    )
    report_grid = build_report_grid(spark, year=years, outcome=OUTCOMES)
    counts = (
        union_all(
            [
                report_grid,
                matched_counts,
                quarantined.groupBy("year", "outcome").count(),
            ]
        )
        .groupBy("year", "outcome")
        .agg(F.expr("coalesce(sum(count), 0) AS row_count"))
    )
    dump_size = F.sum("row_count").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.try_divide("row_count", dump_size))


def find_address_repairs(dumps: DataFrame, vendors: LookupTable) -> DataFrame:
    """Return each malformed address with its `repaired` form and that form's `vendor`, if any.

    `already_known` is true if the repaired address already appears in the dumps, in which case the
    repair merges two networks instead of adding one.
    """
    counts = (
        dumps.filter("bssid IS NOT NULL")
        .groupBy("bssid")
        .agg(F.count("*").alias("row_count"))
    )
    well_formed = counts.filter(addresses.is_well_formed()).selectExpr("bssid AS known")
    malformed = counts.filter(~addresses.is_well_formed())
    repairs = malformed.withColumn("repaired", addresses.normalise_bssid())
    # Unrepairable addresses join on their raw value, which matches nothing but avoids null-key skew.
    joined = repairs.join(
        well_formed, F.expr("coalesce(repaired, bssid) = known"), "left"
    )
    enriched = vendors.join(
        joined.withColumn("oui", addresses.extract_oui("repaired")), "left"
    )
    return enriched.selectExpr(
        "bssid", "row_count", "repaired", "vendor", "known IS NOT NULL AS already_known"
    )


def recover_networks(dumps: DataFrame, reference_data: ReferenceData) -> DataFrame:
    """Return the networks that `locate_networks` only finds after two common errors are repaired.

    `repair` is 'address' for an address with separators or in lower case, 'position' for swapped
    coordinates, or 'address+position'. The other columns match the `locate_networks` output.
    """
    is_swapped = (
        reference_data.box.contains(lat="lon", lon="lat")
        & ~reference_data.box.contains()
    )
    repaired = with_parsed_coordinates(dumps).withColumns(
        {
            "lat": F.when(is_swapped, F.col("lon")).otherwise(F.col("lat")),
            "lon": F.when(is_swapped, F.col("lat")).otherwise(F.col("lon")),
            "swapped": is_swapped,
            "rewritten": ~addresses.is_well_formed()
            & addresses.normalise_bssid().isNotNull(),
        }
    )
    located = reference_data.blocks.join(
        normalise_addresses(repaired.filter(reference_data.box.contains()))
    )
    # Keep the row with the fewest repairs, so addresses that need none are filtered out below.
    least_repaired = F.min(
        F.struct("swapped", "rewritten", "id", "lat", "lon", "fid", *AREA_PATH)
    )
    deduplicated = located.groupBy(*hash_prefixed_key("bssid", "year")).agg(
        least_repaired.alias("first")
    )
    recovered = deduplicated.select("year", "bssid", "first.*").filter(
        "swapped OR rewritten"
    )
    repair_sql = (
        "concat_ws('+', if(rewritten, 'address', NULL), if(swapped, 'position', NULL))"
    )
    enriched = with_vendor(recovered, reference_data.vendors)
    return enriched.selectExpr("year", *NETWORK_COLUMNS, f"{repair_sql} AS repair")


def find_conflicting_addresses(dumps: DataFrame) -> DataFrame:
    """Find addresses that have multiple ids or positions within a single dump.

    Comparing min and max is enough to detect a conflict, so distinct counts, which cost several
    times as much, are computed only for the conflicting addresses.
    """
    key_cols = ["year", "bssid"]
    parsed = with_parsed_coordinates(dumps.filter("bssid != ''")).selectExpr(
        *key_cols,
        "id",
        "if(lon IS NULL, NULL, lat) AS lat",
        "if(lat IS NULL, NULL, lon) AS lon",
    )
    has_conflict = F.expr(
        "min(id) < max(id) OR min(lat) < max(lat) OR min(lon) < max(lon) AS varies"
    )
    conflicts = LookupTable(
        parsed.groupBy(*key_cols).agg(has_conflict).filter("varies").drop("varies"),
        key_cols,
    )
    return (
        conflicts.join(parsed, "semi")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("id").alias("id_count"),
            F.countDistinct("lat", "lon").alias("position_count"),
            F.min("id").alias("first_id"),
        )
    )


def find_placeholder_positions(
    dumps: DataFrame, box: Box, min_addresses: int = 5
) -> DataFrame:
    """Find exact positions shared by many addresses, which indicate unmeasured placeholder values."""
    return (
        with_parsed_coordinates(dumps)
        .filter("lat IS NOT NULL AND lon IS NOT NULL")
        .groupBy("year", "lat", "lon")
        .agg(
            F.countDistinct("bssid").alias("address_count"),
            F.count("*").alias("row_count"),
        )
        .filter(F.col("address_count") >= min_addresses)
        .withColumn("in_city", box.contains())
    )


def find_unregistered_prefixes(dumps: DataFrame, vendors: LookupTable) -> DataFrame:
    """Count the rows and well-formed addresses for each prefix missing from the registry."""
    well_formed = dumps.filter(addresses.is_well_formed()).withColumn(
        "oui", addresses.extract_oui()
    )
    return (
        vendors.join(well_formed.select("year", "bssid", "oui"), "anti")
        .groupBy("oui")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("bssid").alias("address_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def find_registry_overwrites(entries: DataFrame, dump: DataFrame) -> DataFrame:
    """Find registry entries whose vendor a later entry overwrites; count the affected addresses."""
    latest_vendors = entries.groupBy("oui").agg(
        F.max_by("vendor", "line_no").alias("new_vendor")
    )
    overwritten = checkpoint(
        LookupTable(latest_vendors, ["oui"])
        .join(entries)
        .filter("NOT (vendor <=> new_vendor)")
        .selectExpr("line_no", "oui", "vendor AS old_vendor", "new_vendor")
    )
    affected_ouis = LookupTable(overwritten.select("oui").distinct(), ["oui"])
    address_counts = (
        affected_ouis.join(
            dump.select("bssid", addresses.extract_oui().alias("oui")), "semi"
        )
        .groupBy("oui")
        .agg(F.countDistinct("bssid").alias("address_count"))
    )
    joined = overwritten.join(address_counts, "oui", "left").fillna(
        {"address_count": 0}
    )
    return joined.select(*overwritten.columns, "address_count")


def group_vendor_name_variants(registry: DataFrame, networks: DataFrame) -> DataFrame:
    """Group vendor names that differ only in ASCII case, spacing or punctuation; count networks."""
    lowercase_vendor = F.translate(
        "vendor", string.ascii_uppercase, string.ascii_lowercase
    )
    vendor_names = (
        registry.groupBy("vendor")
        .agg(F.count("*").alias("prefix_count"))
        .withColumn(
            "group_key",
            F.regexp_replace(lowercase_vendor, r"[\p{ASCII}&&[^a-z0-9]]", ""),
        )
        .filter("group_key != ''")
    )
    network_counts = networks.groupBy("vendor").agg(F.count("*").alias("networks"))
    window = Window.partitionBy("group_key")
    return (
        vendor_names.join(network_counts, "vendor", "left")
        .fillna({"networks": 0})
        .select(
            "vendor",
            "group_key",
            "prefix_count",
            "networks",
            F.sum("networks").over(window).alias("group_networks"),
            F.expr("min_by(vendor, (-networks, vendor))")
            .over(window)
            .alias("main_vendor"),
            F.count("*").over(window).alias("spellings"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )
