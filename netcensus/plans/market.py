"""Jobs that analyse vendor competition and the lifecycle of individual networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import market, turnover
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.operators.density import density_clusters
from netcensus.plans.inputs import InputTables
from netcensus.workspace import checkpoint

MIN_HOTSPOT_NETWORKS = 5


def network_changes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each network in the last two dumps as added, removed or kept, and flag moves."""
    return turnover.classify_network_changes(
        InputTables(spark, data_dir, study).tracks(*study.compared), study
    )


def top_vendors_per_commune(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the top three vendors per commune and year to validate the tracked vendor list."""
    return market.get_top_vendors(
        InputTables(spark, data_dir, study).networks(), study.vendor_names
    )


def zone_leader_changes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find census zones whose leading vendor changed between consecutive dumps."""
    return market.find_leader_changes(
        InputTables(spark, data_dir, study).networks(), study.steps
    )


def vendor_cohort_retention(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each vendor's retained and returning networks, cohorted by first year seen."""
    return turnover.compute_cohort_retention(
        InputTables(spark, data_dir, study).tracks(), study.years
    )


def commune_move_flows(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the origin-destination table of networks that moved between dumps, with distances."""
    moved_networks = turnover.find_moved_networks(
        InputTables(spark, data_dir, study).tracks(), study.steps
    )
    return turnover.aggregate_move_flows(moved_networks)


def approx_move_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate distance quantiles per destination commune to tell position noise from real moves."""
    tracks = InputTables(spark, data_dir, study).tracks(*study.compared)
    return turnover.compute_move_quantiles(
        turnover.find_moved_networks(tracks, [study.compared])
    )


def vendor_replacements(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count replacements per vendor pair by matching added networks to co-located removed ones."""
    tracks = InputTables(spark, data_dir, study).tracks(*study.compared)
    return market.count_vendor_replacements(tracks, *study.compared)


def multi_radio_devices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find devices with several consecutive BSSIDs, to count installed units instead of networks."""
    return market.find_multi_radio_devices(
        InputTables(spark, data_dir, study).networks(study.latest)
    )


def nearest_rival_network(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """For each network of a tracked vendor, find the nearest network of another tracked vendor."""
    networks = InputTables(spark, data_dir, study).networks(study.latest)
    return market.find_nearest_competitors(networks, study.vendor_names)


def network_density_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster the city's networks into hotspots by density, ignoring census boundaries."""
    networks = InputTables(spark, data_dir, study).networks(study.latest)
    points = checkpoint(networks.select("bssid", "lat", "lon"))
    return density_clusters(
        points, "bssid", market.COLOCATION_RADIUS_M, MIN_HOTSPOT_NETWORKS
    )
