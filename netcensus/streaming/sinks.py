"""Exactly-once sinks for `foreachBatch` jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcensus.functions.columns import create_small_dataframe
from netcensus.sources.files import exists, overwrite_partitions


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], folder: str
) -> DataStreamWriter:
    """Return a writer that calls `process_batch(batch_df, version)` and checkpoints under `folder`.

    Versions start at 1; version 0 is reserved for a job's initial state. After a restart, the last
    batch may be replayed with the same rows and version.
    """
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/progress")
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )


class AppendLog:
    """An append-only table partitioned by batch, so a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, version: int) -> None:
        """Write one batch's rows to the partition for `version`."""
        overwrite_partitions(df.withColumn("batch", F.lit(version)), self.path, "batch")

    def read(self, version: int | None = None) -> DataFrame:
        """Return the rows of batches up to and including `version`, or of all batches by default."""
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return (df if version is None else df.filter(F.col("batch") <= version)).drop(
            "batch"
        )
