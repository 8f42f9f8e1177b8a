"""Vendor market analysis: rankings, replacements and proximity to competitors.

`networks` is the output of `locate_networks` and `tracks` is the output of `build_network_tracks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netcensus.analytics.areas import YearPairs, explode_year_pairs
from netcensus.analytics.turnover import build_transitions
from netcensus.functions import addresses
from netcensus.functions.columns import explode_literals
from netcensus.functions.sphere import haversine_distance_m
from netcensus.operators.joins import LookupTable
from netcensus.operators.nearest import find_nearest
from netcensus.operators.ordering import with_row_number
from netcensus.workspace import checkpoint

# Positions are estimated from passing phones, so networks within this radius count as co-located.
COLOCATION_RADIUS_M = 25.0


def rank_vendors(networks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank the vendors in each group by descending network count, then by name.

    Returns each vendor's rank (`position`), count (`networks`) and `share` of the group.
    """
    window = Window.partitionBy(*group_cols)
    return (
        networks.groupBy(*group_cols, "vendor")
        .agg(F.count("*").alias("networks"))
        .select(
            *group_cols,
            F.row_number()
            .over(window.orderBy(F.desc("networks"), "vendor"))
            .alias("position"),
            "vendor",
            "networks",
            (F.col("networks") / F.sum("networks").over(window)).alias("share"),
        )
    )


def get_top_vendors(
    networks: DataFrame, tracked_vendors: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the `top_n` vendors per commune and year, with a `tracked` flag."""
    ranked = rank_vendors(networks, ["year", "commune"]).filter(
        F.col("position") <= top_n
    )
    return ranked.withColumn("tracked", F.col("vendor").isin(*tracked_vendors))


def find_leader_changes(networks: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Return the census zones whose top vendor changes from one dump to the next."""
    leaders = rank_vendors(networks, ["year", "commune", "zone"]).filter("position = 1")
    aggregates = [
        F.expr(f"max(if(year = year_{suffix}, {column}, NULL)) AS {prefix}_{suffix}")
        for column, prefix in (("vendor", "leader"), ("share", "share"))
        for suffix in ("before", "after")
    ]
    zones = (
        explode_year_pairs(leaders, year_pairs)
        .groupBy("year_before", "commune", "zone")
        .agg(*aggregates)
    )
    return zones.filter("leader_before != leader_after")


def count_vendor_replacements(
    tracks: DataFrame,
    year_before: int,
    year_after: int,
    radius_m: float = COLOCATION_RADIUS_M,
) -> DataFrame:
    """Count how many of each `old_vendor`'s removed networks were replaced by each `new_vendor`.

    A removed network is matched to the nearest new network within `radius_m`. If there is none,
    its `new_vendor` is null.
    """
    added_or_removed = checkpoint(
        build_transitions(tracks, [(year_before, year_after)])
        .filter("old IS NULL OR new IS NULL")
        .withColumn("place", F.coalesce("old", "new"))
        .select(
            "bssid", "vendor", "place.lat", "place.lon", F.isnull("old").alias("is_new")
        )
    )
    removed = (
        added_or_removed.filter("NOT is_new").groupBy("lat", "lon", "vendor").count()
    )
    added = added_or_removed.filter("is_new").withColumn(
        "label", F.struct("bssid", "vendor")
    )
    replacements = (
        removed.join(
            find_nearest(removed, added, max_m=radius_m), ["lat", "lon"], "left"
        )
        .groupBy(
            F.col("vendor").alias("old_vendor"),
            F.col("label.vendor").alias("new_vendor"),
        )
        .agg(F.sum("count").alias("networks"))
    )
    total_removed = F.sum("networks").over(Window.partitionBy("old_vendor"))
    return replacements.withColumn("share", F.col("networks") / total_removed)


def find_nearest_competitors(
    networks: DataFrame, tracked_vendors: Sequence[str]
) -> DataFrame:
    """Match each tracked vendor's network to the nearest network of another tracked vendor.

    `networks` must cover a single year.
    """
    tracked_networks = networks.filter(F.col("vendor").isin(*tracked_vendors)).select(
        "bssid", "vendor", "lat", "lon"
    )
    tracked_networks = checkpoint(tracked_networks)
    competitors = (
        tracked_networks.withColumn("rival_of", explode_literals(tracked_vendors))
        .filter("rival_of != vendor")
        .selectExpr("rival_of AS vendor", "lat", "lon", "bssid AS label")
    )
    nearest = LookupTable(
        find_nearest(tracked_networks, competitors, within=["vendor"]),
        ["vendor", "lat", "lon"],
    )
    matched = nearest.join(tracked_networks, "left")
    return matched.selectExpr("bssid", "vendor", "distance_m", "label AS rival_bssid")


def find_multi_radio_devices(
    networks: DataFrame, radius_m: float = COLOCATION_RADIUS_M
) -> DataFrame:
    """Find devices that broadcast consecutive addresses from one location, within a single year."""
    radios = networks.filter(addresses.is_well_formed()).withColumn(
        "address", addresses.bssid_to_long()
    )
    radios = checkpoint(
        radios.select("address", "bssid", "oui", "vendor", "commune", "lat", "lon")
    )
    next_radios = radios.selectExpr(
        "address - 1 AS address", "oui", "struct(bssid, lat, lon) AS next"
    )
    consecutive_pairs = (
        radios.join(next_radios, ["address", "oui"])
        .filter(haversine_distance_m("lat", "lon", "next.lat", "next.lon") <= radius_m)
        .selectExpr("address", "bssid", "vendor", "commune", "next.bssid AS next_bssid")
    )
    # Gaps and islands: `address - rank` is constant within a run of consecutive addresses.
    return (
        with_row_number(checkpoint(consecutive_pairs), ["address"], "rank")
        .groupBy(F.expr("address - rank AS chain"))
        .agg(
            F.expr("min(bssid) AS first_bssid"),
            F.expr("max(next_bssid) AS last_bssid"),
            F.expr("count(*) + 1 AS radios"),
            F.expr("min_by(vendor, address) AS vendor"),
            F.expr("min_by(commune, address) AS commune"),
        )
        .drop("chain")
    )
