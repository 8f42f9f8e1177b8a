"""Skew-resistant joins for data in which one key holds a large share of the rows.

A table's size is always measured before it is broadcast. Tables that are too large are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from netcensus.workspace import checkpoint_with_metrics

# Session config keys: the maximum broadcast size, and the maximum rows of a single key per task.
BROADCAST_BYTES_CONF = "spark.netcensus.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.netcensus.hotKeyRows"

_CONF_DEFAULTS = {BROADCAST_BYTES_CONF: 64 * 2**20, HOT_KEY_ROWS_CONF: 100_000}
_STREAM_SALT_BUCKETS = 16

# Only salt keys with at least this fraction of all hot-key rows. Caps salted keys at 100,000.
_MIN_HOT_KEY_FRACTION = 1e-5

# Bloom filter size in 64-bit words, and the number of bits that each key sets within one word.
# With ten million keys, the false positive rate is about 5%.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4


class LookupTable:
    """A lookup table with few rows per key, for joins against DataFrames with skewed keys.

    The table is checkpointed and measured once. A small table is broadcast, so the other side is
    not shuffled. Otherwise an extra pass counts the other side's keys, each hot key is salted in
    proportion to its row count, and only the lookup rows for those keys are replicated.

    Attributes:
        table: The checkpointed table.
        size: The table's row count.
        small: Whether the table is broadcast.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table, metrics = checkpoint_with_metrics(
            table, size=F.count("*"), bytes=F.sum(_estimate_row_bytes(table))
        )
        self.keys = list(keys)
        self.size: int = metrics["size"]
        self.small = _can_broadcast(table.sparkSession, metrics["bytes"] or 0)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if small, else a merge hint, for joins without skew."""
        return self.table.hint("broadcast" if self.small else "merge")

    def join(
        self, df: DataFrame, how: str = "inner", where: str | None = None
    ) -> DataFrame:
        """Equi-join `df` to the table on the join keys and the optional SQL condition `where`.

        `how` is 'inner', 'left', 'semi' or 'anti'.
        """
        if self.small:
            return _join(df, self.hinted, self.keys, how, where)
        salted_df, replicated_table = self._salted(df)
        return _join(
            salted_df, replicated_table.hint("merge"), ["_salt", *self.keys], how, where
        ).drop("_salt")

    def _salted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `df` with one `_salt` per row, and the table replicated for each salt of a key."""
        table = self.table
        if df.isStreaming:
            # A stream's keys cannot be counted in advance, so treat every key as hot.
            num_salts = F.lit(_STREAM_SALT_BUCKETS)
        else:
            hot_keys = F.broadcast(_find_hot_keys(df, self.keys))
            df, table = (
                side.join(hot_keys, F.struct(*self.keys) == F.col("_key"), "left").drop(
                    "_key"
                )
                for side in (df, table)
            )
            num_salts = F.coalesce("_salts", F.lit(1))
        # The salt must be deterministic so that a retried task sends each row to the same partition.
        # Including the partition ID spreads out exact duplicates.
        row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
        salt = F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
        exploded_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        # Sort-merge joins sort faster when keys differ in their first eight bytes. String keys such as
        # points and addresses share prefixes, so hash them into the salt, which is the first sort key.
        string_keys = [
            key
            for key in self.keys
            if (key, "string") in {*df.dtypes} & {*table.dtypes}
        ]
        hashed_salt = F.xxhash64("_salt", *string_keys)
        return (
            df.withColumn("_salt", salt)
            .withColumn("_salt", hashed_salt)
            .drop("_salts"),
            table.withColumn("_salt", exploded_salts)
            .withColumn("_salt", hashed_salt)
            .drop("_salts"),
        )


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may be in `other_df` and rows whose `keys` are definitely not.

    Only the first DataFrame then needs to be shuffled for an exact join. The keys are broadcast as
    a Bloom filter, whose size is bounded regardless of key count. Key types must match on both sides.
    """
    word_index = F.pmod(F.xxhash64(*keys), _BLOOM_FILTER_WORDS)
    bitmask = F.lit(0)
    for seed in range(_BLOOM_BITS_PER_KEY):
        bit_index = F.pmod(F.xxhash64(*keys, F.lit(seed)), 64).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_contain).select(*df.columns), probed.filter(
        ~might_contain
    ).select(*df.columns)


def _can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcasts are enabled for the session and the size is within the limit."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and size_bytes <= _get_int_conf(
        spark, BROADCAST_BYTES_CONF
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `table` from its string and array lengths."""
    return F.expr(
        " + ".join(
            ["16L", *[_value_size_sql(f"`{f.name}`", f.dataType) for f in table.schema]]
        )
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `_key` that needs salting, with its number of salt buckets (`_salts`).

    Keys are wrapped in structs for null-safe comparison, because a null key can also be hot.
    """
    max_rows_per_task = _get_int_conf(df.sparkSession, HOT_KEY_ROWS_CONF)
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / max_rows_per_task).alias("_salts")
    )
    hot_keys, metrics = checkpoint_with_metrics(
        salt_counts.filter("_salts > 1"), total=F.sum("_salts")
    )
    keys_to_salt = hot_keys.filter(
        F.col("_salts") >= (metrics["total"] or 0) * _MIN_HOT_KEY_FRACTION
    )
    return keys_to_salt.select(F.struct(*keys).alias("_key"), "_salts")


def _value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16 + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, StructType):
        return f"(16 + {' + '.join(_value_size_sql(f'{value}.`{f.name}`', f.dataType) for f in data_type)})"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("_item", data_type.elementType)
        if "_item" in element_size:
            return f"coalesce(aggregate({value}, 24L, (total, _item) -> total + {element_size}), 8)"
        return f"coalesce(24 + bigint(array_size({value})) * {element_size}, 8)"
    return "8"


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_CONF_DEFAULTS[name])))


def _join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str | None = None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()] + (
        [f"({where})"] if where else []
    )
    joined = df.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())
