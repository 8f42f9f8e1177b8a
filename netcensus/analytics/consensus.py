"""Estimate a robust position for each BSSID from all of its reported sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.networks import filter_to_box
from netcensus.config import WORLD
from netcensus.functions import addresses
from netcensus.functions.columns import union_all
from netcensus.functions.sphere import haversine_distance_m
from netcensus.operators.joins import LookupTable
from netcensus.operators.ordering import with_running_totals
from netcensus.workspace import checkpoint_to_parquet

# Maximum number of sightings per BSSID to collect into a single row.
MAX_COLLECTED_SIGHTINGS = 1000

_AXES = ("lat", "lon")


def compute_consensus_positions(
    *tables: DataFrame, radius_m: float = 100.0, few: int = MAX_COLLECTED_SIGHTINGS
) -> DataFrame:
    """Compute the `sightings` count and lower median `lat` and `lon` of each well-formed BSSID.

    A sighting is a distinct position and time in any of `tables`, with valid coordinates other than
    (0, 0). `near_sightings` counts those within `radius_m` of the median, and the BSSID is
    `stationary` if they are the majority. Skewed BSSIDs with more than `few` sightings, such as
    cloned addresses, use a distributed sort.
    """
    combined = union_all(table.select("bssid", *_AXES, "updated") for table in tables)
    valid_rows = filter_to_box(
        combined.filter(addresses.is_well_formed()), WORLD
    ).filter("lat != 0 OR lon != 0")
    sightings = checkpoint_to_parquet(
        valid_rows.distinct().drop("updated"), "sightings"
    )
    sighting_counts = sightings.groupBy("bssid").agg(F.count("*").alias("size"))
    skewed_keys = LookupTable(sighting_counts.filter(F.col("size") > few), ["bssid"])

    median_dfs = [_with_collected_medians(skewed_keys.join(sightings, "anti"))]
    if skewed_keys.size:
        median_dfs.append(_with_sorted_medians(skewed_keys.join(sightings)))
    is_near = haversine_distance_m("lat", "lon", "median_lat", "median_lon") <= radius_m
    count_exprs = [
        F.count("*").alias("sightings"),
        F.count_if(is_near).alias("near_sightings"),
    ]
    aggregated_dfs = [
        df.groupBy("bssid", "median_lat", "median_lon").agg(*count_exprs)
        for df in median_dfs
    ]
    return union_all(aggregated_dfs).selectExpr(
        "bssid",
        "sightings",
        "median_lat AS lat",
        "median_lon AS lon",
        "near_sightings",
        "2 * near_sightings > sightings AS stationary",
    )


def _with_collected_medians(sightings: DataFrame) -> DataFrame:
    collected = sightings.groupBy("bssid").agg(
        F.collect_list(F.struct(*_AXES)).alias("points")
    )
    medians = [
        f"sort_array(points.{c})[(size(points) - 1) DIV 2] AS median_{c}" for c in _AXES
    ]
    return collected.selectExpr("*", *medians).selectExpr(
        "* EXCEPT (points)", "inline(points)"
    )


def _with_sorted_medians(sightings: DataFrame) -> DataFrame:
    unpivoted = sightings.unpivot(["bssid", "size"], list(_AXES), "axis", "value")
    value_counts = unpivoted.groupBy("bssid", "size", "axis", "value").count()
    cumulative_counts = with_running_totals(
        value_counts, ["value"], {"up_to": F.col("count")}, ["bssid", "axis"]
    )
    medians = [
        F.expr(f"min(if(axis = '{c}', value, NULL)) AS median_{c}") for c in _AXES
    ]
    upper_half = cumulative_counts.filter("2 * up_to >= size").groupBy("bssid")
    return LookupTable(upper_half.agg(*medians), ["bssid"]).join(sightings)
