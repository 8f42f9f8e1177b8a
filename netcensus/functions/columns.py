"""General helpers for building column expressions and small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once per row.

    Predicate pushdown copies a projected expression into every filter that uses it. Catalyst does
    not do this for generators, so a one-row `inline` keeps a single copy and still supports codegen.
    """
    passthrough_cols = [name for name in input_df.columns if name not in columns]
    values_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return input_df.select(*passthrough_cols, F.inline(F.array(values_struct)))


def hash_prefixed_key(*columns: str) -> list[Column | str]:
    """Prepend a hash to the grouping columns to speed up sort-based aggregation.

    Spark's sort is fast when keys differ in their first eight bytes. MAC addresses mostly do not,
    because they share vendor prefixes.
    """
    return [F.xxhash64(*columns).alias("_hash"), *columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_literals(values: Sequence) -> Column:
    """Explode a short list of literals, producing one row per value."""
    return F.explode(F.lit(list(values)))


def build_report_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Build the Cartesian product of a report's dimensions, so empty cells can be zero-filled."""
    grid_df = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid_df = grid_df.withColumn(name, explode_literals(values))
    return grid_df.select(*dimensions)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal; a plain `0.1` would be parsed as a decimal."""
    return f"({float(value)!r}D)"
