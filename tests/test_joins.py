"""Tests for the size-aware, skew-safe lookup join and the shared checkpoint directory it uses."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from netcensus.functions.columns import create_small_dataframe
from netcensus.operators.joins import BROADCAST_BYTES_CONF, LookupTable
from netcensus.operators.partitions import ensure_min_partitions
from netcensus.workspace import (
    checkpoint_with_metrics,
    run_concurrently,
    new_scratch_path,
)
from tests.support.tables import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows are duplicates with key 0, and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    return spark.range(4000, numPartitions=16).selectExpr(
        key_expr, "id % 2 * id AS value"
    )


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr("id div 2 AS key", "id AS extra")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("small", [True, False])
def test_lookup_join_matches_native_join(request, skewed, table, how, small):
    if not small:
        request.getfixturevalue("as_if_large")
    lookup = LookupTable(table, ["key"])
    assert (lookup.small, lookup.size) == (small, 600)
    assert collect_sorted_rows(lookup.join(skewed, how)) == collect_sorted_rows(
        skewed.join(table, "key", how)
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_distributed_across_partitions(as_if_large, skewed, table, hot):
    hot_key_df = skewed.withColumn("key", F.expr(f"if(key = 0, {hot}, key)"))
    joined_df = (
        LookupTable(table, ["key"])
        .join(hot_key_df, "left")
        .withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [
        size
        for _, size in joined_df.filter(f"key <=> {hot}")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure({BROADCAST_BYTES_CONF: 10_000})
    for large_value_expr in (
        "repeat('x', 20000)",
        "sequence(1, 5000)",
        "array(struct(repeat('x', 20000)))",
    ):
        assert not LookupTable(
            spark.sql(f"SELECT 1 AS key, {large_value_expr} AS value"), ["key"]
        ).small
    assert LookupTable(spark.range(100), ["id"]).small


def test_session_config_can_disable_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not LookupTable(spark.range(1), ["id"]).small


def test_checkpoint_metrics_count_each_row_once(spark):
    _, metrics = checkpoint_with_metrics(
        spark.range(100).repartitionByRange("id"), n=F.sum("id")
    )
    assert metrics == {"n": 4950}
    _, metrics = checkpoint_with_metrics(
        create_small_dataframe(spark, [], "id int"), n=F.sum("id")
    )
    assert metrics == {"n": None}


def test_task_retry_does_not_duplicate_checkpoint_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    flaky_df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    checkpointed_df, metrics = checkpoint_with_metrics(flaky_df, size=F.count("*"))
    assert (
        metrics["size"]
        == checkpointed_df.count()
        == checkpointed_df.distinct().count()
        == 100_000
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "job")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert spark.conf.get("spark.checkpoint.dir") in first_path


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_partitions(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(99, numPartitions=parallelism)
    assert ensure_min_partitions(partitioned_df, "id") is partitioned_df
