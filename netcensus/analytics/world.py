"""Analyses of the full worldwide dumps that do not require the census map.

`dumps_df` is always the union of several years' raw rows, with a `year` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netcensus.analytics.networks import filter_to_box, with_vendor
from netcensus.config import WORLD, Box
from netcensus.functions import addresses
from netcensus.functions.columns import explode_literals
from netcensus.functions.text import with_parsed_coordinates
from netcensus.operators.components import connected_components, with_component
from netcensus.operators.joins import LookupTable
from netcensus.workspace import checkpoint, checkpoint_with_metrics


def rank_vendors_globally(
    dumps_df: DataFrame, vendor_lookup: LookupTable, city_box: Box
) -> DataFrame:
    """Rank vendors per year, with their address counts and shares worldwide and in the city."""
    addresses_df = (
        with_parsed_coordinates(dumps_df)
        .groupBy("year", "bssid")
        .agg(F.max(city_box.contains()).alias("in_city"))
    )
    counts_df = (
        with_vendor(addresses_df, vendor_lookup)
        .groupBy("year", "vendor")
        .agg(
            F.count("*").alias("world_addresses"),
            F.count_if("in_city").alias("city_addresses"),
        )
    )
    year_window = Window.partitionBy("year")
    return counts_df.withColumns(
        {
            "world_share": F.try_divide(
                "world_addresses", F.sum("world_addresses").over(year_window)
            ),
            "city_share": F.try_divide(
                "city_addresses", F.sum("city_addresses").over(year_window)
            ),
            "world_rank": F.rank()
            .over(year_window.orderBy(F.desc("world_addresses")))
            .cast("long"),
        }
    )


def count_by_grid_cell(
    dumps_df: DataFrame, resolutions: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Count rows and distinct addresses per year and grid cell at each cells-per-degree resolution."""
    return (
        filter_to_box(dumps_df.filter("bssid IS NOT NULL"), WORLD)
        .withColumn("cells_per_degree", explode_literals(resolutions))
        .groupBy(
            "year",
            "cells_per_degree",
            F.expr("floor(lon * cells_per_degree) AS cell_x"),
            F.expr("floor(lat * cells_per_degree) AS cell_y"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("bssid").alias("address_count"),
        )
    )


def find_frequent_prefixes(dumps_df: DataFrame, min_percent: float = 0.5) -> DataFrame:
    """Return the OUIs that account for at least `min_percent` of rows with a well-formed address.

    There are at most 2**24 prefixes and a few thousand in practice, so each task's exact counts
    take no more space than a frequent-items sketch would, with no approximation error.
    """
    by_oui = dumps_df.filter(addresses.is_well_formed()).groupBy(
        addresses.extract_oui().alias("oui")
    )
    counts_df, metrics = checkpoint_with_metrics(
        by_oui.agg(F.count("*").alias("row_count")), total=F.sum("row_count")
    )
    return counts_df.filter(
        F.col("row_count") * 100 >= (metrics["total"] or 0) * min_percent
    )


def find_dense_regions(
    dump_df: DataFrame, cells_per_degree: int = 256, min_addresses: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least `min_addresses` addresses each into regions.

    Each region is returned with its bounding box and is identified by its westernmost cell, with
    ties broken by the southernmost.
    """
    # Cell ids are column-major, padded so that the end of one column is not adjacent to the next.
    y_offset = 91 * cells_per_degree
    stride = 2 * y_offset
    cell_x, cell_y = (
        F.floor(F.col(axis) * cells_per_degree) for axis in ("lon", "lat")
    )
    bbox_specs = [(agg, axis) for agg in ("min", "max") for axis in ("lon", "lat")]
    cell_addresses_df = checkpoint(
        filter_to_box(dump_df.filter("bssid IS NOT NULL"), WORLD)
        .groupBy((cell_x * stride + cell_y + y_offset).alias("cell"), "bssid")
        .agg(*[F.expr(f"{agg}({axis}) AS {agg}_{axis}") for agg, axis in bbox_specs])
    )
    cell_counts_df = cell_addresses_df.groupBy("cell").count()
    dense_df = checkpoint(
        cell_counts_df.filter(F.col("count") >= min_addresses).select("cell")
    )

    neighbours_df = dense_df.withColumn(
        "step", explode_literals([1, stride - 1, stride, stride + 1])
    )
    edges_df = neighbours_df.selectExpr("cell AS a", "cell + step AS b").join(
        dense_df.toDF("b"), "b"
    )
    region_lookup = LookupTable(
        with_component(dense_df, "cell", edges_df, "region"), ["cell"]
    )
    return (
        region_lookup.join(cell_addresses_df)
        .groupBy(
            F.floor(F.col("region") / stride).alias("cell_x"),
            (F.pmod("region", stride) - y_offset).alias("cell_y"),
        )
        .agg(
            F.countDistinct("cell").alias("cells"),
            F.countDistinct("bssid").alias("address_count"),
            *[
                F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}")
                for agg, axis in bbox_specs
            ],
        )
    )


def resolve_identity_groups(dumps_df: DataFrame) -> DataFrame:
    """Group the ids that share an address, directly or transitively, across all years.

    Each id is linked only to the minimum id of each of its addresses, so the edge count is linear
    rather than quadratic: an address with a million ids yields a million edges, not half a trillion.
    """
    id_addresses_df = dumps_df.filter(addresses.is_well_formed()).select("id", "bssid")
    id_ranges_df = checkpoint(
        id_addresses_df.groupBy("bssid").agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
    )
    shared_lookup = LookupTable(
        id_ranges_df.filter("first_id < last_id").drop("last_id"), ["bssid"]
    )
    edges_df = checkpoint(
        shared_lookup.join(id_addresses_df)
        .selectExpr("id AS a", "first_id AS b")
        .distinct()
    )
    # Count each address only at its minimum id, so that group sums do not double-count it.
    ids_df = (
        id_ranges_df.selectExpr("first_id AS id", "1 AS addresses")
        .union(edges_df.selectExpr("a", "0"))
        .groupBy("id")
        .agg(F.sum("addresses").alias("addresses"))
    )
    members_df = checkpoint(
        ids_df.join(connected_components(edges_df).toDF("id", "group_id"), "id", "left")
    )
    group_sizes_df = (
        members_df.filter("group_id IS NOT NULL")
        .groupBy("group_id")
        .agg(F.count("*").alias("id_count"), F.sum("addresses").alias("address_count"))
    )
    assignments_df = members_df.withColumn("group_id", F.coalesce("group_id", "id"))
    return (
        LookupTable(group_sizes_df, ["group_id"])
        .join(assignments_df, "left")
        .withColumn("id_count", F.coalesce("id_count", F.lit(1)))
        .withColumn("address_count", F.coalesce("address_count", "addresses"))
        .drop("addresses")
    )
