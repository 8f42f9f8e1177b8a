"""Read, deduplicate and backfill the report stream, which lands as Parquet files in an inbox folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcensus.sources import files
from netcensus.sources.dumps import DUMP_SCHEMA

REPORT_SCHEMA = f"update_id bigint, {DUMP_SCHEMA}, received timestamp"
ARRIVAL_ORDER = ["received", "update_id"]

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_MIN_TIMESTAMP = -(2**63)


class StreamJob(Protocol):
    """A streaming job that stores its tables and checkpoint under `folder`."""

    folder: str

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and calls `start`."""

    def read(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""


def read_reports(
    spark: SparkSession, inbox_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the reports in `inbox_path` as a stream, oldest file first."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_path)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_columns`, assuming rows with the same key are identical.

    Keys never expire, so this configures the session to keep state off-heap in RocksDB, unless a
    state store provider is already set.
    """
    conf = stream_df.sparkSession.conf
    conf.set(
        STATE_STORE_PROVIDER_CONF,
        conf.get(STATE_STORE_PROVIDER_CONF, None) or ROCKSDB_PROVIDER,
    )
    return stream_df.dropDuplicates(list(key_columns))


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, as a map-side step before `deduplicate_stream`.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so all copies of a
    hot row would otherwise go to one task.
    """

    def drop_duplicate_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(drop_duplicate_rows, stream_df.schema)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(archive_df: DataFrame, job: StreamJob, num_periods: int = 3) -> None:
    """Replay archived reports to a job through `<folder>/inbox`, period by period in arrival order.

    The job processes each period fully and resumes from its checkpoint for the next, so a batch
    never mixes periods. Each period is staged and moved to the inbox only once fully written, so
    rerunning a backfill adds only the missing data.
    """
    spark = archive_df.sparkSession
    inbox_path = f"{job.folder}/inbox"
    staging_path = f"{job.folder}/deliveries"

    def publish_and_process(folder: str) -> None:
        for path in files.glob_paths(spark, folder, "*.parquet"):
            files.move_file(spark, path, f"{inbox_path}/{posixpath.basename(path)}")
        run_available_now(job.writer(read_reports(spark, inbox_path)))

    for last_staged in files.list_finished_folders(spark, staging_path)[-1:]:
        publish_and_process(f"{staging_path}/{last_staged}")
    for folder, period_df in split_pending_periods(
        archive_df, staging_path, num_periods
    ):
        period_df.write.parquet(folder)
        files.mark_finished(spark, folder)
        publish_and_process(folder)


def split_pending_periods(
    archive_df: DataFrame, progress_path: str, num_periods: int
) -> list[tuple[str, DataFrame]]:
    """Split the reports received after the last finished period into periods of similar row count.

    Each period is paired with a new folder under `progress_path`, which the caller marks finished
    after processing it. If the archive's checksum for the finished periods has changed, the whole
    archive is reprocessed: the jobs ignore duplicates, whereas a skipped report would be lost.
    """
    received_micros = F.unix_micros("received")

    def compute_checksums(*end_times: int) -> Row:
        """Return, for each end time, a checksum of the reports received up to and including it."""
        row_hash = F.pmod(F.xxhash64("update_id"), 2**20) + 1
        return archive_df.agg(
            *[F.sum(F.when(received_micros <= end, row_hash)) for end in end_times]
        ).first()

    finished_folders = files.list_finished_folders(
        archive_df.sparkSession, progress_path
    )
    start = _MIN_TIMESTAMP
    if finished_folders:
        _, end, checksum, _ = finished_folders[-1].split("_")
        start = (
            int(end)
            if (compute_checksums(int(end))[0] or 0) == int(checksum)
            else _MIN_TIMESTAMP
        )
    num_pending = max(num_periods - len(finished_folders), 1)
    quantiles = F.percentile_approx(
        received_micros, [i / num_pending for i in range(num_pending)]
    )
    boundaries, max_received = (
        archive_df.filter(received_micros > start)
        .agg(quantiles, F.max(received_micros))
        .first()
    )
    if finished_folders and not boundaries:
        return []
    # An empty archive still produces one period, so that the job's tables are created.
    end_times = sorted({*boundaries[1:], max_received}) if boundaries else [start]
    periods = enumerate(
        zip(pairwise([start, *end_times]), compute_checksums(*end_times)),
        len(finished_folders),
    )
    return [
        (
            f"{progress_path}/{index:09d}_{high}_{checksum or 0}_{uuid.uuid4().hex[:8]}",
            archive_df.filter((received_micros > low) & (received_micros <= high)),
        )
        for index, ((low, high), checksum) in periods
    ]
