"""Geospatial jobs on the census polygons and their adjacency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcensus.analytics import block_geometry, neighbourhoods
from netcensus.analytics.block_repair import repair_polygons
from netcensus.analytics.coverage import compute_signal_coverage, with_signal_range
from netcensus.config import DEFAULT_STUDY, Study
from netcensus.operators.containment import PolygonIndex
from netcensus.plans.inputs import InputTables
from netcensus.sources.census_map import decode_layers
from netcensus.sources.geojson import read_features, write_feature_collections
from netcensus.workspace import checkpoint, run_concurrently, new_scratch_path


def validate_block_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag geometry errors in each census polygon that would distort the point-in-polygon join."""
    return block_geometry.flag_geometry_errors(InputTables(spark, data_dir).polygons())


def repair_block_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid rings, remove overlaps and compute each census polygon's remaining area."""
    return block_geometry.with_area(
        repair_polygons(InputTables(spark, data_dir).polygons())
    )


def overlapping_block_matches(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find pairs of census polygons that match the same rows and cause double counting."""
    inputs = InputTables(spark, data_dir, study)
    dumps = inputs.dumps(near=study.box)
    return block_geometry.find_overlapping_matches(dumps, inputs.polygons(), study.box)


def snap_to_nearest_block(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Snap unmatched points in streets or on boundaries to the nearest census polygon."""
    inputs = InputTables(spark, data_dir, study)
    dump = inputs.dump(study.latest, near=study.box)
    return block_geometry.snap_outside_points(dump, inputs.polygons(), study.box)


def block_network_density(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each census polygon's area and networks per square kilometre."""
    inputs = InputTables(spark, data_dir, study)
    return block_geometry.compute_network_density(
        inputs.polygons(), inputs.networks(study.latest)
    )


def vendor_signal_coverage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each tracked vendor's total and exclusive signal coverage per census polygon.

    Coverage is a fraction of the polygon, and is exclusive where no other tracked vendor is in
    range. Uses the study's first dump, which must have the legacy schema's `range` column.
    """
    inputs = InputTables(spark, data_dir, study)
    year = study.years[0]
    networks = inputs.networks(year)
    tracked_networks = networks.filter(networks.vendor.isin(study.vendor_names))
    return compute_signal_coverage(
        inputs.polygons(),
        with_signal_range(tracked_networks, inputs.ranges(year)),
        study,
    )


def publish_block_map(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the map with the tracked vendors' latest shares as one GeoJSON file per commune."""
    inputs = InputTables(spark, data_dir, study)
    output_path = f"{output_dir or new_scratch_path(spark, 'publish_block_map')}/map"
    networks = inputs.networks(study.latest)
    polygons = block_geometry.with_vendor_shares(
        inputs.polygons(), networks, study.vendors
    )
    write_feature_collections(polygons, output_path, "commune")
    return read_features(spark, output_path, polygons.drop("rings").schema)


def block_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of census polygons that touch or face each other across a street."""
    return block_geometry.find_neighbours(InputTables(spark, data_dir).polygons())


def map_edition_crosswalk(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build a crosswalk from census blocks to the revised map, weighted by shared networks."""
    inputs = InputTables(spark, data_dir, study)
    revised_polygons = decode_layers(inputs.table("map_layers")).select(
        "layer", "record_no", "rings"
    )
    networks, revised_index = run_concurrently(
        spark,
        lambda: inputs.networks(study.latest),
        lambda: PolygonIndex(revised_polygons, clip=study.box),
    )
    return block_geometry.build_edition_crosswalk(networks, revised_index)


def neighbour_vendor_share(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the spatial lag of each tracked vendor's count and share per census polygon."""
    inputs = InputTables(spark, data_dir, study)
    networks, neighbours = _load_networks_and_neighbours(inputs, study.latest)
    return neighbourhoods.compute_spatial_lag(
        inputs.polygons(), networks, neighbours, study.vendor_names
    )


def vendor_share_autocorrelation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of each tracked vendor's share."""
    networks, neighbours = _load_networks_and_neighbours(
        InputTables(spark, data_dir, study)
    )
    return neighbourhoods.compute_share_autocorrelation(
        networks, neighbours, study.years, study.vendor_names
    )


def vendor_hot_spots(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find census polygons around which a tracked vendor's share is unusually high or low."""
    networks, neighbours = _load_networks_and_neighbours(
        InputTables(spark, data_dir, study), study.latest
    )
    return neighbourhoods.find_hot_spots(networks, neighbours, study.vendor_names).drop(
        "year"
    )


def smoothed_vendor_share(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Smooth the target vendor's share over neighbouring blocks and impute empty blocks."""
    inputs = InputTables(spark, data_dir, study)
    networks, neighbours = _load_networks_and_neighbours(inputs, study.latest)
    return neighbourhoods.smooth_vendor_share(
        inputs.polygons(), networks, neighbours, study.target_name
    )


def vendor_territories(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find contiguous groups of census polygons with the same leading vendor."""
    networks, neighbours = _load_networks_and_neighbours(
        InputTables(spark, data_dir, study), study.latest
    )
    return neighbourhoods.find_vendor_territories(networks, neighbours)


def _load_networks_and_neighbours(inputs: InputTables, *years: int) -> list[DataFrame]:
    return run_concurrently(
        inputs.spark,
        lambda: checkpoint(inputs.networks(*years).select("year", "fid", "vendor")),
        lambda: checkpoint(block_geometry.find_neighbours(inputs.polygons())),
    )
