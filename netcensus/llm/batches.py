"""Helpers for running vectorised code in Spark tasks on Arrow batches of bounded byte size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 2**20

# Spark's 64 MB default is too large: every running task holds several copies of a batch off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 * 2**20

Columns = Mapping[str, Any]


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `limit` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_partitions_in_arrow(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns, converting them to `schema`."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def make_arrow_udf(
    spark: SparkSession, batch_fn: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `batch_fn`, which takes Arrow arrays and returns one value per row."""
    arrow_type = ddl_to_arrow_schema(f"result {return_type}").types[0]

    @F.arrow_udf(return_type)
    def run(*columns: pa.Array) -> pa.Array:
        _release_memory()
        return pa.array(batch_fn(*columns), arrow_type, size=len(columns[0]))

    _limit_arrow_batch_size(spark)
    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it for a downstream filter.
    return run.asNondeterministic()


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to batches of about `limit` bytes of `text_col`, which must not have nulls."""
    return map_partitions_in_arrow(
        df,
        lambda batches: map(batch_fn, rebatch_by_bytes(batches, text_col, limit)),
        schema,
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes of `text_col`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[text_col], limit)
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def batch_to_rows(batch: pa.RecordBatch | pa.Table, *col_names: str) -> Iterator[tuple]:
    """Iterate over the given columns as row tuples of Python values."""
    return zip(*[batch[name].to_pylist() for name in col_names])


def rows_to_columns(rows: Sequence[tuple], *col_names: str) -> Columns:
    """Transpose row tuples into a dict of columns; the inverse of `batch_to_rows`."""
    return {name: [row[index] for row in rows] for index, name in enumerate(col_names)}


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, along with their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def reduce_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type = np.float64,
) -> np.ndarray:
    """Reduce the values between consecutive `offsets` with `ufunc`. Empty segments yield 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros(len(non_empty), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


class PickledValue:
    """A wrapper for pickled bytes that deserialises to the original object when a broadcast loads."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each worker loads it once."""
    return spark.sparkContext.broadcast(PickledValue(cloudpickle.dumps(value)))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it."""
    spark.conf.set(
        _TRANSFER_SETTING, spark.conf.get(_TRANSFER_SETTING, None) or _TRANSFER_BYTES
    )


def _release_memory() -> None:
    # Workers are reused across tasks, and Arrow's memory pool would retain its peak allocation.
    pa.default_memory_pool().release_unused()
