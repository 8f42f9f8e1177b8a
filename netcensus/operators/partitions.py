"""Repartitioning helpers that increase parallelism for small but compute-heavy inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_to_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` into one partition per core, for rows that expand after the shuffle.

    An explicit partition count stops adaptive query execution from coalescing partitions that are
    only small at shuffle time.
    """
    return df.repartition(_default_parallelism(df), *columns)


def ensure_min_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Apply `repartition_to_cores` to a file scan if it has fewer input splits than there are cores.

    This happens with small or unsplittable files, and the shuffle is worthwhile before expensive
    per-row work. Large inputs already have enough splits and are returned unchanged.
    """
    if df.rdd.getNumPartitions() >= _default_parallelism(df):
        return df
    return repartition_to_cores(df, *columns)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
