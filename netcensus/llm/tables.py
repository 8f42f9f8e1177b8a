"""Shared DataFrame helpers for the operators: row keys, materialization and joins."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.operators.partitions import repartition_to_cores
from netcensus.workspace import new_scratch_path

# Only ASCII whitespace delimits words.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "row_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writes_lock = threading.Lock()
_active_writes: dict[SparkSession, tuple[int, str]] = {}


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def text_digest(column: str = "text") -> Column:
    """Return the binary SHA-256 hash of the text as `digest`, for exact matching."""
    return F.unhex(F.sha2(column, 256)).alias("digest")


def select_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the `ROW_KEY` columns, the sanitized `text` and any `extra_columns`."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    row_hash = F.xxhash64(doc_id, F.col("text").cast("string")).alias("row_hash")
    return docs.select(doc_id, row_hash, sanitize_text(), *extra_columns)


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Select `row.*` to unpack."""
    return F.struct("*").alias("row")


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that Catalyst cannot inline them into later filters or lambdas."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    packed_df = rows.withColumn("_once", F.array(F.struct(*aliased_columns)))
    # With a plain `inline`, Catalyst would infer a filter that evaluates the columns a second time.
    return packed_df.select("*", F.inline_outer("_once")).drop("_once")


def repartition_if_underutilized(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by `key` only if at least half the cores would otherwise be idle.

    This happens for small tables, and for tables with few row groups, where the remaining splits
    are empty. Counting the non-empty partitions does not read any columns.
    """
    num_nonempty_partitions = scan_df.select(F.spark_partition_id()).distinct().count()
    if (
        2 * num_nonempty_partitions
        > scan_df.sparkSession.sparkContext.defaultParallelism
    ):
        return scan_df
    return repartition_to_cores(scan_df, key)


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed or null, to a `lookup_df` with few rows per key.

    Null keys match each other. Null-safe equality also forces a separate shuffle for an aggregated
    `lookup_df`, without which adaptive query execution could not split skewed partitions.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last concurrent write finishes."""
    with _active_writes_lock:
        num_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = num_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            num_writes, _ = _active_writes.pop(spark)
            if num_writes > 1:
                _active_writes[spark] = num_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
