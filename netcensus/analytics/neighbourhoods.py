"""Spatial statistics over the adjacency graph of census records.

`edges` is the output of `block_geometry.find_neighbours` and `networks` is the output of
`locate_networks`. Networks are aggregated per record first, so later stages scale with the size of
the census map rather than the number of networks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.areas import count_tracked_vendors
from netcensus.analytics.market import rank_vendors
from netcensus.functions.columns import explode_literals, build_report_grid, union_all
from netcensus.operators.components import with_component
from netcensus.operators.joins import LookupTable
from netcensus.sources.files import write_table
from netcensus.workspace import checkpoint, checkpoint_with_metrics, new_scratch_path

_YEAR_VENDOR_KEY = ["year", "vendor"]
_SIGNIFICANT_Z = 1.96
_STEPS_PER_CHECKPOINT = 5


def compute_spatial_lag(
    polygons: DataFrame,
    networks: DataFrame,
    edges: DataFrame,
    tracked_vendors: Sequence[str],
) -> DataFrame:
    """Count each tracked vendor's networks in every record and in its neighbours, for one year."""
    counts = checkpoint(count_tracked_vendors(networks, ["fid"], tracked_vendors))
    neighbour_counts = edges.join(
        counts.withColumnRenamed("fid", "neighbour_fid"), "neighbour_fid"
    )
    parts = [
        polygons.select("fid", explode_literals(tracked_vendors).alias("vendor")),
        counts.selectExpr("fid", "vendor", "networks AS own_networks"),
        neighbour_counts.selectExpr(
            "fid", "vendor", "networks AS around_networks", "total AS around_total"
        ),
    ]
    measures = ("own_networks", "around_networks", "around_total")
    aggregates = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    totals = union_all(parts).groupBy("fid", "vendor").agg(*aggregates)
    return totals.withColumn(
        "around_share", F.try_divide("around_networks", "around_total")
    )


def compute_share_autocorrelation(
    networks: DataFrame,
    edges: DataFrame,
    years: Sequence[int],
    tracked_vendors: Sequence[str],
) -> DataFrame:
    """Compute Moran's I of each tracked vendor's share per year.

    A positive value means that neighbours have similar shares. The value is null if no two records
    with networks are neighbours, or if all shares are equal.
    """
    shares, moments = _compute_shares_and_moments(networks, tracked_vendors)
    covariances = (
        _join_neighbour_shares(shares, edges)
        .join(F.broadcast(moments), _YEAR_VENDOR_KEY)
        .groupBy(*_YEAR_VENDOR_KEY)
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("avg((share - mean) * (other_share - mean)) AS covariance"),
        )
    )
    report_grid = build_report_grid(
        networks.sparkSession, year=years, vendor=tracked_vendors
    )
    return (
        union_all([report_grid, moments, covariances])
        .groupBy(*_YEAR_VENDOR_KEY)
        .agg(
            F.expr("coalesce(max(block_count), 0) AS block_count"),
            F.expr("coalesce(max(link_count), 0) AS link_count"),
            F.expr("try_divide(max(covariance), max(variance)) AS morans_i"),
        )
    )


def find_hot_spots(
    networks: DataFrame, edges: DataFrame, tracked_vendors: Sequence[str]
) -> DataFrame:
    """Locate the clusters measured by `compute_share_autocorrelation`, using Getis-Ord Gi*.

    `local_share` is the mean share of a record and its neighbours with networks, and `z_score` is
    how many standard errors that lies above the mean of all records. `spot` is 'hot' or 'cold'
    when significant at the 95 percent level, with no correction for multiple testing.
    """
    shares, moments = _compute_shares_and_moments(networks, tracked_vendors)
    own_shares = shares.withColumn("other_share", F.col("share"))
    local_stats = (
        union_all([own_shares, _join_neighbour_shares(shares, edges)])
        .groupBy(*_YEAR_VENDOR_KEY, "fid")
        .agg(F.count("*").alias("records"), F.avg("other_share").alias("local_share"))
    )
    std_error = F.expr(
        "sqrt(variance / records * try_divide(block_count - records, block_count - 1))"
    )
    z_score = F.try_divide(F.expr("local_share - mean"), std_error)
    spot_type = F.when(z_score >= _SIGNIFICANT_Z, "hot").when(
        z_score <= -_SIGNIFICANT_Z, "cold"
    )
    joined = local_stats.join(F.broadcast(moments), _YEAR_VENDOR_KEY)
    return joined.select(
        *local_stats.columns, z_score.alias("z_score"), spot_type.alias("spot")
    )


def smooth_vendor_share(
    polygons: DataFrame,
    networks: DataFrame,
    edges: DataFrame,
    vendor: str,
    iterations: int = 10,
) -> DataFrame:
    """Return a vendor's share per record for one year, before and after spatial smoothing.

    Records without networks are initialised to the city-wide share. Each iteration sets a record's
    value to half its `start_share` plus half the mean of its neighbours' current values.
    """
    counts, city_metrics = checkpoint_with_metrics(
        count_tracked_vendors(networks, ["fid"], [vendor]),
        share=F.sum("networks") / F.sum("total"),
    )
    start_share = F.coalesce(
        F.expr("networks / total"), F.lit(city_metrics["share"] or 0.0)
    ).alias("start_share")
    initial_shares = checkpoint(
        polygons.select("fid").join(counts, "fid", "left").select("fid", start_share)
    )
    # Give isolated records a self-loop, which leaves their value unchanged.
    graph = checkpoint(
        initial_shares.join(edges, "fid", "left").selectExpr(
            "fid", "start_share", "coalesce(neighbour_fid, fid) AS neighbour_fid"
        )
    )
    smoothed = initial_shares.withColumn("smoothed_share", F.col("start_share"))
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            smoothed = write_table(
                smoothed, new_scratch_path(smoothed.sparkSession, "smoothing")
            )
        smoothed = (
            graph.join(
                smoothed.selectExpr("fid AS neighbour_fid", "smoothed_share"),
                "neighbour_fid",
            )
            .groupBy("fid", "start_share")
            .agg(F.expr("(start_share + avg(smoothed_share)) / 2 AS smoothed_share"))
        )
    return smoothed


def find_vendor_territories(networks: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the connected components of neighbouring records with the same top vendor in one year.

    Each component is a `territory`, identified by its smallest `fid`.
    """
    leaders = rank_vendors(networks, ["fid"]).filter("position = 1")
    leaders = checkpoint(leaders.select("fid", "vendor", "networks"))
    same_vendor_edges = (
        edges.join(leaders, "fid")
        .join(
            leaders.selectExpr("fid AS neighbour_fid", "vendor"),
            ["neighbour_fid", "vendor"],
        )
        .selectExpr("fid AS a", "neighbour_fid AS b")
    )
    members = checkpoint(with_component(leaders, "fid", same_vendor_edges, "territory"))
    territory_sizes = members.groupBy("territory").agg(
        F.count("*").alias("territory_blocks"),
        F.sum("networks").alias("territory_networks"),
    )
    return LookupTable(territory_sizes, ["territory"]).join(members.drop("networks"))


def _compute_shares_and_moments(
    networks: DataFrame, tracked_vendors: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each tracked vendor's `share` per non-empty record, and its count, mean and variance.

    The moments have one row per year and tracked vendor, so they are always safe to broadcast.
    """
    counts = count_tracked_vendors(networks, ["year", "fid"], tracked_vendors)
    shares = checkpoint(
        counts.selectExpr(*_YEAR_VENDOR_KEY, "fid", "networks / total AS share")
    )
    return shares, shares.groupBy(*_YEAR_VENDOR_KEY).agg(
        F.expr("count(*) AS block_count"),
        F.expr("avg(share) AS mean"),
        F.expr("if(min(share) < max(share), var_pop(share), NULL) AS variance"),
    )


def _join_neighbour_shares(shares: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each record's `share` with the `other_share` of every neighbour that has networks."""
    neighbour_shares = shares.selectExpr(
        *_YEAR_VENDOR_KEY, "fid AS neighbour_fid", "share AS other_share"
    )
    return shares.join(edges, "fid").join(
        neighbour_shares, [*_YEAR_VENDOR_KEY, "neighbour_fid"]
    )
