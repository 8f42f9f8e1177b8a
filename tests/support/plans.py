"""Helpers for inspecting executed physical plans, including those of checkpoints and writes."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = {
    "ArrowEvalPython",
    "BatchEvalPython",
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
    "Coalesce",
}
EXCLUDED_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@contextmanager
def executed_operators(spark: SparkSession) -> Iterator[set[str]]:
    """Yield a set, filled on exit from the event log, of the operators run in this context."""
    operators = set()
    with _capture_event_log_matches(spark, rb'"nodeName":"(\w+)') as names:
        yield operators
    operators.update(name.decode() for name in names)


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit, of the input row count of each stage run in this context."""
    counts = []
    with _capture_event_log_matches(
        spark, rb'"internal.metrics.input.recordsRead","Value":(\d+)'
    ) as values:
        yield counts
    counts.extend(map(int, values))


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit, of shuffle write row counts per stage run in this context."""
    counts = []
    metric_pattern = rb'"internal.metrics.shuffle.write.recordsWritten","Value":(\d+)'
    with _capture_event_log_matches(spark, metric_pattern) as values:
        yield counts
    counts.extend(map(int, values))


@contextmanager
def _capture_event_log_matches(
    spark: SparkSession, pattern: bytes
) -> Iterator[list[bytes]]:
    (path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob("[!.]*")
    matches = []
    with open(path, "rb") as log_file:
        log_file.seek(0, 2)
        _read_event_log_until_marker(spark, log_file)
        yield matches
        matches.extend(
            re.findall(pattern, _read_event_log_until_marker(spark, log_file))
        )


def _read_event_log_until_marker(spark: SparkSession, log_file) -> bytes:
    """Run a marker query and read the log until it appears, as events are logged asynchronously."""
    marker = uuid.uuid4().hex
    events = b""
    deadline = time.monotonic() + 60
    spark.sql(f"VALUES (1) AS marker(m{marker})").collect()
    while marker.encode() not in events:
        assert time.monotonic() < deadline, "the event log is not being written"
        events += log_file.read()
        time.sleep(0.005)
    return events
