"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Job = Callable[[], Any]

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster has to name one that
    every executor can reach.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or _local_temp_dir().name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder so that plans can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(df.observe(observation, *metrics)), observation.get


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint `df` as Parquet, so that readers of wide rows benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, first_job: Job, *other_jobs: Job
) -> list[Any]:
    """Run independent Spark jobs concurrently, the first on this thread, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in other_jobs
        ]
        return [first_job(), *[future.result() for future in futures]]


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="netcensus-", ignore_cleanup_errors=True)
