"""Approximate distinct address counts using theta sketches, which are compact and mergeable.

A sketch retains the smallest hashes it has seen, so estimates are unaffected by row order or
duplicates. With 2**14 hashes it takes at most 128 KB, is exact up to that many addresses and has a
standard error of 0.8 percent above that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.areas import YearPairs, explode_year_pairs
from netcensus.analytics.networks import with_vendor
from netcensus.functions.columns import build_report_grid, union_all
from netcensus.operators.joins import LookupTable

SKETCH_BITS = 14

# Partial sketches are merged in this many groups first, so that no single task receives them all.
_MERGE_GROUPS = 64


def build_address_sketches(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build one `sketch` of the distinct non-null `bssid` values per group."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.theta_sketch_agg(F.xxhash64("bssid"), SKETCH_BITS)
    return (
        df.filter("bssid IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*group_cols, "merge_group")
        .agg(sketch.alias("sketch"))
        .groupBy(*group_cols)
        .agg(_union_sketches(F.col("sketch")).alias("sketch"))
    )


def build_vendor_sketches(dumps: DataFrame, vendors: LookupTable) -> DataFrame:
    """Build one address `sketch` per year and vendor, to store and query later."""
    return build_address_sketches(with_vendor(dumps, vendors), ["year", "vendor"])


def estimate_vendor_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate each vendor's distinct `addresses` per year and across all years (period 'all').

    Needs only the output of `build_vendor_sketches`.
    """
    period_sketches = sketches.withColumn(
        "period", F.expr("explode(array(string(year), 'all'))")
    )
    estimate = F.theta_sketch_estimate(_union_sketches(F.col("sketch")))
    return period_sketches.groupBy("period", "vendor").agg(estimate.alias("addresses"))


def estimate_dump_overlap(dumps: DataFrame, year_pairs: YearPairs) -> DataFrame:
    """Estimate the address overlap between the dumps of each pair of years.

    Returns the size of the union (`in_either`), the size of the intersection (`in_both`) and the
    `jaccard` index.
    """
    year_grid = build_report_grid(
        dumps.sparkSession, year=sorted({year for pair in year_pairs for year in pair})
    )
    sketches = union_all([year_grid, build_address_sketches(dumps, ["year"])])
    sketch_before, sketch_after = (
        _union_sketches(F.expr(f"if(year = year_{suffix}, sketch, NULL)"))
        for suffix in ("before", "after")
    )
    return (
        explode_year_pairs(sketches, year_pairs)
        .groupBy("year_before", "year_after")
        .agg(
            F.theta_sketch_estimate(
                F.theta_union(sketch_before, sketch_after, SKETCH_BITS)
            ).alias("in_either"),
            F.theta_sketch_estimate(
                F.theta_intersection(sketch_before, sketch_after)
            ).alias("in_both"),
        )
        .withColumn("in_both", F.least("in_both", "in_either"))
        .withColumn("jaccard", F.try_divide("in_both", "in_either"))
    )


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, SKETCH_BITS)
