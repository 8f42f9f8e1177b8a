"""Network turnover between consecutive dumps: additions, removals, returns and moves.

`tracks_df` is always the output of `networks.build_network_tracks`, with one row per address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.areas import (
    AREA_KEY_COLUMNS,
    AREA_LEVELS,
    YearPairs,
    explode_area_levels,
)
from netcensus.analytics.networks import AREA_PATH
from netcensus.config import Study
from netcensus.functions.sphere import haversine_distance_m
from netcensus.operators.joins import LookupTable
from netcensus.operators.ordering import with_row_number
from netcensus.workspace import checkpoint_with_metrics

QUANTILE_ACCURACY = 1000


def build_transitions(tracks_df: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Return the `old` and `new` location per year pair and address located in either year."""
    stack_args = ", ".join(
        f"{before}, in{before}, in{after}" for before, after in year_pairs
    )
    stack_sql = f"stack({len(year_pairs)}, {stack_args}) AS (year_before, old, new)"
    transitions_df = tracks_df.selectExpr("bssid", "oui", "vendor", stack_sql)
    return transitions_df.filter("old IS NOT NULL OR new IS NOT NULL")


def classify_network_changes(tracks_df: DataFrame, study: Study) -> DataFrame:
    """Label networks in the last two years as 'added', 'removed' or 'kept', with a `moved` flag.

    `difq` and `difp` are the changes (later minus earlier) in indicator and weight. The indicator
    is 1 when a tracked vendor's network is present. The weight is the indicator divided by that
    year's total number of tracked networks.
    """
    is_tracked = F.col("vendor").isin(study.vendor_names)
    labelled_df = build_transitions(tracks_df, study.steps[-1:]).select(
        "bssid",
        F.expr(
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'kept')) AS status"
        ),
        F.expr("coalesce(old.lat != new.lat OR old.lon != new.lon, false) AS moved"),
        "vendor",
        *[F.expr(f"coalesce(new, old).{name} AS {name}") for name in AREA_PATH],
        (is_tracked & F.isnotnull("old")).cast("long").alias("q_old"),
        (is_tracked & F.isnotnull("new")).cast("long").alias("q_new"),
    )
    labelled_df, totals = checkpoint_with_metrics(
        labelled_df, old=F.sum("q_old"), new=F.sum("q_new")
    )
    old, new = F.col("q_old"), F.col("q_new")
    deltas = {
        "difq": new - old,
        "difp": new / (totals["new"] or 1) - old / (totals["old"] or 1),
    }
    return labelled_df.withColumns(deltas).drop("q_old", "q_new")


def build_change_features(tracks_df: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Compute eight turnover features per area between consecutive dumps.

    A network that changes area counts as `removed` from one and `added` to the other. It counts as
    `kept` only in the parent areas that contain both.
    """

    def herfindahl_sql(count_col: str) -> str:
        return f"coalesce(try_divide(sum(pow({count_col}, 2)), pow(sum({count_col}), 2)), 0D)"

    return (
        _compute_vendor_turnover(tracks_df, year_pairs)
        .groupBy("year_before", *AREA_KEY_COLUMNS)
        .agg(
            F.expr("sum(after) - sum(stay) AS added"),
            F.expr("sum(before) - sum(stay) AS removed"),
            F.expr("sum(stay) AS kept"),
            F.expr("sum(after) - sum(before) AS total_change"),
            F.expr("try_divide(sum(after) - sum(before), sum(before)) AS growth_rate"),
            F.expr(
                "sum(before + after - 2 * stay) / sum(before + after - stay) AS churn_rate"
            ),
            F.expr("count_if(after > 0) - count_if(before > 0) AS vendor_count_change"),
            F.expr(
                f"{herfindahl_sql('after')} - {herfindahl_sql('before')} AS herfindahl_change"
            ),
        )
    )


def compute_cohort_retention(tracks_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count the `present` and `returned` networks each year, by vendor and first-seen cohort."""
    presence_flags = F.array(*[F.isnotnull(f"in{year}") for year in years]).alias(
        "seen"
    )
    years_array = F.lit(list(years))
    first_seen_year = F.element_at(
        years_array, F.array_position("seen", True).cast("int")
    )
    has_returned = "year > cohort_year AND seen[i] AND NOT get(seen, i - 1)"
    return (
        tracks_df.groupBy("vendor", presence_flags)
        .count()
        .withColumn("cohort_year", first_seen_year)
        .select("*", F.posexplode(years_array).alias("i", "year"))
        .filter("year >= cohort_year")
        .groupBy("vendor", "cohort_year", "year")
        .agg(
            F.expr("sum(count) AS cohort_size"),
            F.expr("sum(if(seen[i], count, 0)) AS present"),
            F.expr(f"sum(if({has_returned}, count, 0)) AS returned"),
        )
        .withColumn("retention", F.expr("present / cohort_size"))
    )


def find_moved_networks(tracks_df: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Return one row per network whose position changes in the next dump, with `distance_m`."""
    block_changed_sql = " OR ".join(f"old.{name} != new.{name}" for name in AREA_PATH)
    return (
        build_transitions(tracks_df, year_pairs)
        .filter("old.lat != new.lat OR old.lon != new.lon")
        .select(
            "bssid",
            "year_before",
            F.col("old.commune").alias("from_commune"),
            F.col("new.commune").alias("to_commune"),
            F.expr(block_changed_sql).alias("block_changed"),
            haversine_distance_m("old.lat", "old.lon", "new.lat", "new.lon").alias(
                "distance_m"
            ),
        )
    )


def aggregate_move_flows(moves_df: DataFrame) -> DataFrame:
    """Aggregate the output of `find_moved_networks` into an origin-destination table.

    The median is exact. Spark's built-in median would hold all distances of a flow in one task's
    memory, so they are sorted and ranked in parallel instead, and the middle rows selected by rank.
    """
    flow_keys = ["year_before", "from_commune", "to_commune"]
    ranked_df = with_row_number(moves_df, [*flow_keys, "distance_m", "bssid"], "rank")
    flows_df = ranked_df.groupBy(*flow_keys).agg(
        F.expr("count(*) AS moves"),
        F.expr("count_if(block_changed) AS block_changes"),
        F.expr("avg(distance_m) AS mean_m"),
        F.expr("max(distance_m) AS max_m"),
        F.expr("(min(rank) + max(rank)) / 2 AS middle"),
    )
    median_ranks_df = flows_df.withColumn(
        "rank", F.expr("explode(array(floor(middle), ceil(middle)))")
    )
    return (
        LookupTable(median_ranks_df, ["rank"])
        .join(ranked_df.select("rank", "distance_m"))
        .groupBy(*flows_df.columns)
        .agg(F.avg("distance_m").alias("median_m"))
        .select(*flow_keys, "moves", "block_changes", "mean_m", "median_m", "max_m")
    )


def compute_move_quantiles(
    moves_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate move distance percentiles per destination commune, within 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = moves_df.groupBy(F.col("to_commune").alias("commune")).agg(
        F.count("*").alias("moves"),
        F.percentile_approx("distance_m", quantiles, QUANTILE_ACCURACY).alias(
            "distances"
        ),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "distances")
    exploded_df = summary_df.select(
        "*", F.explode(percentile_map).alias("percent", "distance_m")
    )
    return exploded_df.select("commune", "percent", "moves", "distance_m")


def _compute_vendor_turnover(tracks_df: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Count networks present `before`, `after` and in both (`stay`) by year pair, area and vendor."""
    # Number of area levels, from the city down, at which the network's area is the same in both dumps.
    when_clauses = [
        f"WHEN old.{name} != new.{name} THEN {i}" for i, name in enumerate(AREA_PATH, 1)
    ]
    shared_levels_sql = f"CASE WHEN old IS NULL OR new IS NULL THEN 0 {' '.join(when_clauses)} ELSE {len(AREA_LEVELS)} END"
    unpivot_sql = f"stack(2, old, 1, 0, {shared_levels_sql}, new, 0, 1, 0) AS (place, before, after, shared_levels)"
    retained_aggs = [
        F.expr(f"count_if(shared_levels > {depth})")
        for depth in range(len(AREA_LEVELS))
    ]
    count_aggs = [F.sum("before").alias("before"), F.sum("after").alias("after")]
    block_counts_df = (
        build_transitions(tracks_df, year_pairs)
        .selectExpr("year_before", "vendor", unpivot_sql)
        .filter("place IS NOT NULL")
        .groupBy("year_before", *[f"place.{name}" for name in AREA_PATH], "vendor")
        .agg(*count_aggs, F.array(*retained_aggs).alias("stay"))
    )
    depth = F.array_position(F.lit(AREA_LEVELS), F.col("level")).cast("int")
    by_vendor = explode_area_levels(block_counts_df).groupBy(
        "year_before", *AREA_KEY_COLUMNS, "vendor"
    )
    return by_vendor.agg(*count_aggs, F.sum(F.element_at("stay", depth)).alias("stay"))
