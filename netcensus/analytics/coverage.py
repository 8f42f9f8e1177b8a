"""Estimate the tracked vendors' signal coverage of each census polygon."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.block_geometry import KM_PER_DEGREE, summarize_outlines
from netcensus.config import Box, Study
from netcensus.functions.columns import with_columns_once, sql_double
from netcensus.operators import area_samples
from netcensus.operators.area_samples import NUM_SCAN_LINES, POINTS_PER_LINE, AreaSample
from netcensus.operators.joins import LookupTable
from netcensus.operators.partitions import repartition_to_cores
from netcensus.workspace import checkpoint, checkpoint_with_metrics

cloudpickle.register_pickle_by_value(area_samples)

DISCS_PER_LANE = 5000

_MIN_CELL_SIZE_M = 128
_MIN_AREA_SQUARE_DEGREES = 1e-12


def with_signal_range(networks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each network's maximum numeric `range` as `reach`, dropping networks without one."""
    valid_ranges = ranges.filter(F.col("range").rlike(r"^[0-9]{1,9}\z")).groupBy(
        "id", "bssid"
    )
    return networks.join(
        valid_ranges.agg(F.expr("max(double(range)) AS reach")), ["id", "bssid"]
    )


def compute_signal_coverage(
    polygons: DataFrame,
    networks: DataFrame,
    study: Study,
    discs_per_lane: int = DISCS_PER_LANE,
) -> DataFrame:
    """Compute `covered_share` and exclusive `sole_share` per `fid` and tracked `vendor`.

    Each network covers a disc of radius `reach` metres, in a projection that is true to scale at
    the centre of the study's bounding box. Shares are estimated from 20,480 sample points per
    polygon, to about 0.01, and are null for a polygon without area. To limit skew, a polygon with
    many discs is salted into several buckets (`lane`), whose coverage bitmasks are then merged.
    """
    metres_per_deg_lat = 1000 * KM_PER_DEGREE
    metres_per_deg_lon = metres_per_deg_lat * math.cos(
        math.radians(study.box.south + study.box.north) / 2
    )
    metres_per_degree = round(metres_per_deg_lon, -1), metres_per_deg_lat
    vendor_names = F.lit(study.vendor_names)
    discs = networks.groupBy(
        (F.array_position(vendor_names, F.col("vendor")) - 1).alias("vendor"),
        (F.col("lon") * metres_per_degree[0]).alias("x"),
        (F.col("lat") * metres_per_degree[1]).alias("y"),
    ).agg(F.max("reach").alias("reach"))

    polygon_discs = checkpoint(
        _join_discs_to_polygons(polygons, discs, study.box, metres_per_degree)
    )
    bucket_counts = polygon_discs.groupBy("fid").agg(
        F.ceil(F.count("*") / discs_per_lane).alias("lanes")
    )
    salted_discs = (
        LookupTable(bucket_counts, ["fid"])
        .join(polygon_discs)
        .groupBy("fid", F.expr("pmod(xxhash64(disc), lanes) AS lane"))
        .agg(F.collect_list("disc").alias("discs"))
    )
    non_empty = polygons.filter("array_size(flatten(rings)) > 0").select("fid", "rings")
    buckets = repartition_to_cores(
        non_empty.join(salted_discs, "fid", "left"), "fid", "lane"
    )
    grouped_masks = _compute_coverage_masks(
        buckets, len(study.vendors), metres_per_degree
    ).groupBy("fid")
    polygon_masks = grouped_masks.agg(F.flatten(F.collect_list("masks")).alias("masks"))

    def union_masks_sql(vendor_filter: str) -> str:
        return f"""aggregate(
            filter(masks, (mask, i) -> i % {len(study.vendors)} {vendor_filter}),
            array_repeat(0L, {NUM_SCAN_LINES * POINTS_PER_LINE // 64}),
            (so_far, mask) -> zip_with(so_far, mask, (a, b) -> a | b))"""

    def covered_share_sql(mask: str) -> str:
        return f"aggregate({mask}, 0, (n, bits) -> n + bit_count(bits)) / {NUM_SCAN_LINES * POINTS_PER_LINE}"

    polygon_vendors = polygons.select("fid").join(polygon_masks, "fid", "left")
    polygon_vendors = polygon_vendors.select(
        "*", F.posexplode(vendor_names).alias("number", "vendor")
    )
    vendor_masks = with_columns_once(
        polygon_vendors,
        own=F.expr(union_masks_sql("= number")),
        rivals=F.expr(union_masks_sql("!= number")),
    )
    return vendor_masks.selectExpr(
        "fid",
        "vendor",
        f"{covered_share_sql('own')} AS covered_share",
        f"{covered_share_sql('zip_with(own, rivals, (a, b) -> a & ~b)')} AS sole_share",
    )


def _join_discs_to_polygons(
    polygons: DataFrame,
    discs: DataFrame,
    box: Box,
    metres_per_degree: tuple[float, float],
) -> DataFrame:
    """Pair each `fid` with every `disc` that intersects its bounding box.

    Each disc is indexed by the cell containing its centre, in a grid whose cell size is at least
    its radius. Each polygon is joined to its surrounding cells at every grid resolution in use.
    """
    cell_size = F.expr(f"pow(2, ceil(log2(greatest(reach, {_MIN_CELL_SIZE_M}))))")
    discs, metrics = checkpoint_with_metrics(
        discs.withColumn("size", cell_size), all=F.collect_set("size")
    )
    bounds = summarize_outlines(polygons).filter("vertex_count > 0")
    cells = bounds.withColumn(
        "size", F.explode(F.lit(list(metrics["all"])).cast("array<double>"))
    )
    axes = {"x": ("lon", box.west, box.east), "y": ("lat", box.south, box.north)}
    for (axis, (coord, *limits)), scale in zip(axes.items(), metres_per_degree):
        lower_bound, upper_bound = (sql_double(limit * scale) for limit in limits)
        first_cell = f"floor(greatest(min_{axis} - size, {lower_bound}) / size)"
        last_cell = f"floor(least(max_{axis} + size, {upper_bound}) / size)"
        scaled_bounds = {
            f"{bound}_{axis}": F.col(f"{bound}_{coord}") * scale
            for bound in ("min", "max")
        }
        cell_indices = F.expr(
            f"explode(if({first_cell} <= {last_cell}, sequence({first_cell}, {last_cell}), NULL))"
        )
        cells = cells.withColumns(scaled_bounds).withColumn(
            f"cell_{axis}", cell_indices
        )
        discs = discs.withColumn(f"cell_{axis}", F.expr(f"floor({axis} / size)"))

    join_keys = ["size", "cell_x", "cell_y"]
    polygon_lookup = LookupTable(
        cells.select(*join_keys, "fid", "min_x", "max_x", "min_y", "max_y"), join_keys
    )
    axis_distances = ", ".join(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in axes
    )
    matches = polygon_lookup.join(discs, where=f"hypot({axis_distances}) <= reach")
    return matches.selectExpr("fid", "array(double(vendor), x, y, reach) AS disc")


def _compute_coverage_masks(
    buckets: DataFrame, num_vendors: int, metres_per_degree: tuple[float, float]
) -> DataFrame:
    """Compute `masks` for each salt bucket: one bitmask per vendor, one bit per sample point.

    Polygons without area are dropped.
    """
    schema = pa.schema({"fid": pa.int64(), "masks": pa.list_(pa.list_(pa.int64()))})

    def compute_masks(
        rings: pa.ListScalar, disc_list: pa.ListScalar
    ) -> list[np.ndarray] | None:
        sample = AreaSample(
            [
                np.column_stack(ring.values.flatten()) * metres_per_degree
                for ring in rings
            ]
        )
        if not sample.area >= _MIN_AREA_SQUARE_DEGREES * math.prod(metres_per_degree):
            return None
        discs = disc_list.values.flatten().to_numpy().reshape(-1, 4)
        covered = [
            sample.covered(*discs[discs[:, 0] == v, 1:].T) for v in range(num_vendors)
        ]
        return [np.packbits(points).view(np.int64) for points in covered]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = list(map(compute_masks, batch["rings"], batch["discs"]))
            yield pa.RecordBatch.from_pydict(
                {"fid": batch["fid"], "masks": masks}, schema
            )

    input_df = buckets.selectExpr("fid", "rings", "coalesce(discs, array()) AS discs")
    return input_df.mapInArrow(
        process_batches, "fid bigint, masks array<array<bigint>>"
    ).dropna()
