"""Window functions that scale to groups of any size.

A standard window sorts each group in a single task. Here rows are range-partitioned into equal-sized
partitions, regardless of group boundaries. The window runs within each partition, and one summary
row per group and partition carries state across partition boundaries. `order` must break ties within
a group wherever row order matters to the caller.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netcensus.workspace import checkpoint, checkpoint_with_metrics

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number, sorted by `order`, as `output_col`. The result is cheap to rescan."""
    partitioned = checkpoint(
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_slice")
    )
    return partitioned.select(
        *df.columns, (F.col("_serial") + offset).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each expression in `totals`."""
    partitioned = _with_preceding_aggregates(df, order, within, F.sum, totals)
    cumulative_window = _partition_window(order, within).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return partitioned.select(
        *df.columns,
        *[
            (
                F.coalesce(f"_carried.{name}", F.lit(0))
                + F.sum(value).over(cumulative_window)
            ).alias(name)
            for name, value in totals.items()
        ],
    )


def with_previous_row(
    df: DataFrame,
    order: Sequence[str],
    value_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the `order` and `value_cols` columns of the group's preceding row."""
    state = F.struct(*order, *value_cols)
    partitioned = _with_preceding_aggregates(df, order, within, F.max, {"state": state})
    previous = F.coalesce(
        F.lag(state).over(_partition_window(order, within)), "_carried.state"
    )
    return partitioned.select(*df.columns, previous.alias("previous"))


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    # Spark resamples the range boundaries on every execution, so callers must checkpoint the result.
    return df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def _partition_window(order: SortOrder, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within, "_slice").orderBy(*order)


def _with_preceding_aggregates(
    df: DataFrame,
    order: SortOrder,
    within: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Partition by `_slice` and add `_carried`: `values` aggregated over the group's prior partitions."""
    # A struct join key compares null-safely, so null groups are handled like any other.
    join_key = F.struct(*within, "_slice").alias("_part")
    partitioned, metrics = checkpoint_with_metrics(
        _range_partition(df, [*within, *order]), last=F.max("_slice")
    )
    summary = partitioned.groupBy(*within, "_slice").agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    # Each group has at most one summary row per shuffle partition, regardless of its size.
    group_window = Window.partitionBy(*within).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = summary.select(
        join_key,
        F.struct(
            *[agg_func(name).over(preceding_window).alias(name) for name in values]
        ).alias("_carried"),
        (F.row_number().over(group_window) > 1).alias("_continued"),
    )
    # Only a partition's first group can continue from an earlier partition, so this broadcast also
    # has at most one row per shuffle partition.
    carry_over = F.broadcast(preceding_aggs.filter("_continued"))
    keyed = partitioned.repartitionById((metrics["last"] or 0) + 1, "_slice").select(
        "*", join_key
    )
    return keyed.join(carry_over, "_part", "left")
