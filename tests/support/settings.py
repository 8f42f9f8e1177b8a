"""Helpers for temporarily overriding the Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from netcensus.operators.joins import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF

# Forces small tables through the large-table code paths: shuffles, salting and many partitions.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_CONF: -1,
    HOT_KEY_ROWS_CONF: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
