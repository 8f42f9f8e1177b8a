"""Network counts, vendor shares and features at city, commune, zone and block level.

The input is the output of `networks.locate_networks`. Functions pre-aggregate to block level and
then roll up the much smaller result, so no task sees more than one row per vendor of an area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcensus.analytics.networks import AREA_PATH, ZONE_PATH
from netcensus.config import Study
from netcensus.functions.columns import sql_double, union_all
from netcensus.workspace import checkpoint_to_parquet

YearPairs = Sequence[tuple[int, int]]

AREA_LEVELS = ["city", *AREA_PATH]
AREA_KEY_COLUMNS = ["level", *AREA_PATH]
PROFILE_FEATURES = [
    "networks",
    "vendor_count",
    "prefix_count",
    "location_count",
    "herfindahl",
    "entropy",
    "top_share",
    "tracked_share",
    "parent_share",
    "mean_lat",
    "mean_lon",
    "spread",
]


def materialize_profile_columns(networks: DataFrame) -> DataFrame:
    """Checkpoint the `build_profile_features` inputs to Parquet so each scan can prune columns."""
    projected = networks.select("year", *AREA_PATH, "vendor", "oui", "lat", "lon")
    return checkpoint_to_parquet(projected, "networks")


def explode_area_levels(
    blocks: DataFrame, levels: Sequence[str] = tuple(AREA_LEVELS)
) -> DataFrame:
    """Emit each row once per `level`, with the area columns below that level set to null."""

    def area_key_columns(level: str) -> list[Column]:
        prefix = AREA_PATH[: AREA_LEVELS.index(level)]
        path = [
            F.when(F.lit(name in prefix), F.col(name)).alias(name) for name in AREA_PATH
        ]
        return [F.lit(level).alias("level"), *path]

    other_cols = [name for name in blocks.columns if name not in AREA_PATH]
    if len(levels) == 1:
        # Unlike a generator, a projection lets the next aggregation reuse the input partitioning.
        return blocks.select(*other_cols, *area_key_columns(*levels))
    return blocks.select(
        *other_cols,
        F.inline(F.array(*[F.struct(*area_key_columns(level)) for level in levels])),
    )


def explode_year_pairs(df: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Emit each row once per (`year_before`, `year_after`) pair that includes its `year`."""
    pair_array = F.array(
        *[F.struct(F.lit(before), F.lit(after)) for before, after in year_pairs]
    )
    typed_pairs = pair_array.cast("array<struct<year_before: int, year_after: int>>")
    exploded = df.select("*", F.inline(typed_pairs))
    return exploded.filter("year IN (year_before, year_after)")


def before_after_aggregates(value_expr: str, prefix: str) -> list[Column]:
    """Build the `<prefix>_before` and `<prefix>_after` sums over `explode_year_pairs` output.

    A year with no rows sums to 0.
    """
    return [
        F.expr(f"sum(if(year = year_{period}, {value_expr}, 0)) AS {prefix}_{period}")
        for period in ("before", "after")
    ]


def count_networks_by_vendor(
    networks: DataFrame, levels: Sequence[str] = tuple(AREA_LEVELS)
) -> DataFrame:
    """Count `networks` per year, area and vendor."""
    block_counts = networks.groupBy("year", *AREA_PATH, "vendor").count()
    grouped = explode_area_levels(block_counts, levels).groupBy(
        "year", *AREA_KEY_COLUMNS, "vendor"
    )
    return grouped.agg(F.sum("count").alias("networks"))


def with_vendor_share(counts: DataFrame) -> DataFrame:
    """Add the `area_networks` total and each vendor's `share` to `count_networks_by_vendor` rows."""
    area_total = F.sum("networks").over(Window.partitionBy("year", *AREA_KEY_COLUMNS))
    with_totals = counts.withColumn("area_networks", area_total)
    return with_totals.withColumn("share", F.expr("networks / area_networks"))


def count_change(counts: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Compute the change in `count_networks_by_vendor` counts for each year pair."""
    return _compute_change(counts, year_pairs, "networks", "count")


def share_change(shares: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Compute the change in `with_vendor_share` shares for each year pair."""
    return _compute_change(shares, year_pairs, "share", "share")


def count_tracked_vendors(
    networks: DataFrame, group_cols: Sequence[str], vendor_names: Sequence[str]
) -> DataFrame:
    """Count `networks` per group and listed `vendor`, including zeros, with the group's `total`."""
    counts = [
        F.struct(
            F.lit(name).alias("vendor"),
            F.count_if(F.col("vendor") == name).alias("networks"),
        )
        for name in vendor_names
    ]
    wide = networks.groupBy(*group_cols).agg(
        F.array(*counts).alias("counts"), F.count("*").alias("total")
    )
    return wide.select(*group_cols, F.inline("counts"), "total")


def decompose_share_change(
    networks: DataFrame, year_pairs: YearPairs, vendor_names: Sequence[str]
) -> DataFrame:
    """Split each listed vendor's change in citywide share into two additive components.

    This is the Kitagawa decomposition. `within_zones` is the effect of share changes inside zones.
    `between_zones` is the effect of the vendor's high-share zones growing faster or slower than the
    rest. A zone with networks in only one of the years contributes only to `between_zones`.
    """
    zone_counts = (
        explode_year_pairs(
            count_tracked_vendors(networks, ["year", *ZONE_PATH], vendor_names),
            year_pairs,
        )
        .groupBy("year_before", *ZONE_PATH, "vendor")
        .agg(
            *before_after_aggregates("networks", "own"),
            *before_after_aggregates("total", "total"),
        )
    )
    share_before, share_after = (
        F.try_divide(f"own_{period}", f"total_{period}")
        for period in ("before", "after")
    )
    share_change = F.coalesce(share_after - share_before, F.lit(0.0))
    mean_share = F.coalesce((share_before + share_after) / 2, share_before, share_after)

    def weighted_mean(value: Column, period: str) -> Column:
        return F.try_divide(
            F.sum(value * F.col(f"total_{period}")), F.sum(f"total_{period}")
        )

    return zone_counts.groupBy("year_before", "vendor").agg(
        weighted_mean(share_before, "before").alias("share_before"),
        weighted_mean(share_after, "after").alias("share_after"),
        (
            (
                weighted_mean(share_change, "before")
                + weighted_mean(share_change, "after")
            )
            / 2
        ).alias("within_zones"),
        (
            weighted_mean(mean_share, "after") - weighted_mean(mean_share, "before")
        ).alias("between_zones"),
    )


def build_vendor_matrix(
    networks: DataFrame, polygons: DataFrame, study: Study
) -> DataFrame:
    """Return one row per census block with the tracked vendors' counts, shares and changes."""
    years = before, after = study.before, study.latest
    totals = [F.expr(f"count_if(year = {year}) AS total{year}") for year in years]
    counts = [
        F.count_if((F.col("year") == y) & (F.col("vendor") == name)).alias(
            f"count{y}_{alias}"
        )
        for alias, name in study.vendors.items()
        for y in years
    ]
    select_exprs = []
    for alias in study.vendors:
        share = {
            y: f"coalesce(try_divide(count{y}_{alias}, total{y}), 0D)" for y in years
        }
        select_exprs += [
            *[f"count{year}_{alias}" for year in years],
            f"count{after}_{alias} - count{before}_{alias} AS count_change_{alias}",
            *[f"{share[year]} AS share{year}_{alias}" for year in years],
            f"{share[after]} - {share[before]} AS share_change_{alias}",
        ]
    block_counts = networks.groupBy(*AREA_PATH).agg(*totals, *counts)
    blocks = (
        polygons.select(*AREA_PATH).distinct().join(block_counts, AREA_PATH, "left")
    )
    return blocks.fillna(0, block_counts.columns[len(AREA_PATH) :]).selectExpr(
        *AREA_PATH, *select_exprs
    )


def build_profile_features(
    networks: DataFrame, study: Study, levels: Sequence[str] = tuple(AREA_LEVELS)
) -> DataFrame:
    """Compute the twelve `PROFILE_FEATURES` per area and year. Scans `networks` three times.

    Size: network count, distinct vendors, prefixes and locations, and share of the parent area.
    Vendor mix: Herfindahl index and entropy of vendor shares, top vendor share and tracked vendor
    share. Position: the centroid and the root mean square distance from it.
    """
    group_cols = ["year", *AREA_KEY_COLUMNS]
    block_counts = networks.groupBy("year", *AREA_PATH, "vendor", "oui").count()
    vendor_counts = (
        explode_area_levels(block_counts, levels)
        .groupBy(*group_cols, "vendor")
        .agg(F.sum("count").alias("n"), F.countDistinct("oui").alias("prefixes"))
        .withColumn("tracked", F.col("vendor").isin(study.vendor_names))
    )
    # Each position belongs to exactly one block, so distinct counts are additive in the rollup.
    location_counts = networks.groupBy("year", *AREA_PATH).agg(
        F.countDistinct("lat", "lon").alias("spots")
    )
    points = networks.select("year", *AREA_PATH, "lat", "lon")

    is_single_location = "min(lat) = max(lat) AND min(lon) = max(lon)"
    # Offset from the bounding box corner, as raw degrees lose precision when the spread is small.
    south = sql_double(study.box.south)
    west = sql_double(study.box.west)
    variance = f"var_pop(lat - {south}) + var_pop(lon - {west})"
    profiles = (
        union_all(
            [
                vendor_counts,
                explode_area_levels(location_counts, levels),
                explode_area_levels(points, levels),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS networks"),
            F.expr("count(n) AS vendor_count"),
            F.expr("sum(prefixes) AS prefix_count"),
            F.expr("sum(spots) AS location_count"),
            F.expr("sum(pow(n, 2)) / pow(sum(n), 2) AS herfindahl"),
            F.expr(
                "if(count(n) = 1, 0D, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS entropy"
            ),
            F.expr("max(n) / sum(n) AS top_share"),
            F.expr("sum(if(tracked, n, 0)) / sum(n) AS tracked_share"),
            F.expr("avg(lat) AS mean_lat"),
            F.expr("avg(lon) AS mean_lon"),
            F.expr(f"if({is_single_location}, 0D, sqrt({variance})) AS spread"),
        )
    )
    parent_keys = [F.when(F.col("level") != name, F.col(name)) for name in AREA_PATH]
    parent_total = F.sum("networks").over(
        Window.partitionBy("year", "level", *parent_keys)
    )
    parent_share = F.when(F.col("level") != "city", F.col("networks") / parent_total)
    return profiles.withColumn("parent_share", parent_share).select(
        *group_cols, *PROFILE_FEATURES
    )


def _compute_change(
    df: DataFrame, year_pairs: YearPairs, value_expr: str, prefix: str
) -> DataFrame:
    before_after = (
        explode_year_pairs(df, year_pairs)
        .groupBy("year_before", "year_after", *AREA_KEY_COLUMNS, "vendor")
        .agg(*before_after_aggregates(value_expr, prefix))
    )
    return before_after.withColumn(
        f"{prefix}_change", F.expr(f"{prefix}_after - {prefix}_before")
    )
