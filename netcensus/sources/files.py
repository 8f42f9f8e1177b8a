"""Path and Parquet helpers for any file system Spark supports. None of them deletes a path."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_FINISHED_MARKER = "_FINISHED"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new Parquet table and read it back. Fails if `path` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def write_once(
    spark: SparkSession, directory: str, write_fn: Callable[[str], object]
) -> str:
    """Return the path of the finished attempt in `directory`, calling `write_fn` if there is none.

    Each attempt writes to its own path, so partial output from an interrupted one is never read.
    """
    if finished := list_finished_folders(spark, directory):
        return f"{directory}/{finished[0]}"
    path = f"{directory}/attempt-{len(glob_paths(spark, directory, 'attempt-*')) + 1}"
    write_fn(path)
    mark_finished(spark, path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted full paths under `directory` that match a glob pattern."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system. Fails if `target` exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Write a marker file indicating that `directory` is fully written."""
    write_text(spark, f"{directory}/{_FINISHED_MARKER}", "")


def list_finished_folders(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories that are marked finished."""
    return [
        path.split("/")[-2]
        for path in glob_paths(spark, directory, f"*/{_FINISHED_MARKER}")
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a job's settings, to a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, such as one written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
