"""Read and write yearly dumps: CSV files with a header, in the current or legacy schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.config import Box
from netcensus.functions.columns import union_all
from netcensus.functions.text import with_parsed_coordinates
from netcensus.sources.files import exists, overwrite_partitions
from netcensus.workspace import run_concurrently

DUMP_COLUMNS = ["id", "bssid", "lat", "lon", "updated", "data"]
DUMP_SCHEMA = (
    "id bigint, bssid string, lat string, lon string, updated string, data string"
)

# Numeric coordinate columns, stored alongside the raw strings in tables written by this library.
DEGREE_COLUMNS = {"lat": "lat_degrees", "lon": "lon_degrees"}

# One tile per whole degree of longitude from -180 to 180.
_TILES_PER_ROW = 361

# Maps legacy column names to their current names.
LEGACY_COLUMN_NAMES = {"data_source": "data"}

# Escape quotes by doubling them and preserve whitespace. Spark's defaults do neither.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def conform_schema(dump: DataFrame, source_name: str = "the dump") -> DataFrame:
    """Conform a current or legacy dump to the current schema, dropping any extra columns."""
    renamed_df = dump.withColumnsRenamed(LEGACY_COLUMN_NAMES)
    require_columns(renamed_df, DUMP_COLUMNS, source_name)
    return renamed_df.select(*DUMP_COLUMNS)


def require_columns(df: DataFrame, required: Sequence[str], source_name: str) -> None:
    """Raise a `ValueError` naming `source_name` if any required column is missing or duplicated."""
    columns = df.columns
    if invalid := [name for name in required if columns.count(name) != 1]:
        raise ValueError(
            f"{source_name} lacks or repeats the columns {invalid}; it has {columns}"
        )


def union_years(dumps: Mapping[int, DataFrame]) -> DataFrame:
    """Union the yearly DataFrames, adding a leading `year` column."""
    return union_all(
        dump.select(F.lit(year).alias("year"), "*") for year, dump in dumps.items()
    )


def with_degree_columns(dump: DataFrame) -> DataFrame:
    """Add `DEGREE_COLUMNS` and sort each partition by tile so that scans can skip Parquet pages."""
    # A single numeric sort key lets Spark sort without row-by-row comparisons.
    tile_id = F.rint(DEGREE_COLUMNS["lat"]) * _TILES_PER_ROW + F.rint(
        DEGREE_COLUMNS["lon"]
    )
    return with_parsed_coordinates(dump, **DEGREE_COLUMNS).sortWithinPartitions(tile_id)


def prefilter_by_bbox(df: DataFrame, bbox: Box | None) -> DataFrame:
    """Push a `bbox` filter down to the scan if `df` has the `DEGREE_COLUMNS`."""
    if bbox is None or not {*DEGREE_COLUMNS.values()} <= {*df.columns}:
        return df
    return df.filter(bbox.contains(**DEGREE_COLUMNS))


def read_dump_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one dump from a CSV file or directory, resolving columns by header.

    `id` is cast to long. Other fields remain unchanged strings, except that empty ones become null.
    A malformed line fails the job; use `sources.raw_dumps` for untrusted files.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    return conform_schema(reader.csv(path), path).withColumn(
        "id", F.col("id").cast("long")
    )


def write_dump_csv(dump: DataFrame, path: str) -> None:
    """Write a dump as a directory of CSV files, each with a header."""
    dump.write.options(header=True, **CSV_OPTIONS).csv(path)


def read_dump_files(
    spark: SparkSession, paths: Mapping[int, str]
) -> dict[int, DataFrame]:
    """Call `read_dump_csv` for each year. Headers are validated eagerly; rows are read lazily."""
    read_tasks = [partial(read_dump_csv, spark, path) for path in paths.values()]
    return dict(zip(paths, run_concurrently(spark, *read_tasks)))


def write_dump_table(dumps: Mapping[int, DataFrame], table_path: str) -> None:
    """Write dumps to a table partitioned by year, overwriting only the given years."""
    for year, dump in dumps.items():
        # An empty dump writes no partition, so dynamic overwrite would keep the existing one.
        if exists(dump.sparkSession, f"{table_path}/year={year}") and dump.isEmpty():
            dump.write.mode("overwrite").parquet(f"{table_path}/year={year}")
    sorted_dumps = {year: with_degree_columns(dump) for year, dump in dumps.items()}
    overwrite_partitions(union_years(sorted_dumps), table_path, "year")


def load_dumps(
    spark: SparkSession, paths: Mapping[int, str], table_path: str
) -> DataFrame:
    """Load each year's CSV dump with `write_dump_table` and return the full table."""
    write_dump_table(read_dump_files(spark, paths), table_path)
    return read_dump_table(spark, table_path)


def read_dump_table(
    spark: SparkSession, table_path: str, bbox: Box | None = None
) -> DataFrame:
    """Read the table written by `write_dump_table`, optionally filtered to `bbox`."""
    degrees_ddl = ", ".join(f"{name} double" for name in DEGREE_COLUMNS.values())
    df = spark.read.schema(f"{DUMP_SCHEMA}, {degrees_ddl}, year int").parquet(
        table_path
    )
    return prefilter_by_bbox(df, bbox).select("year", *DUMP_COLUMNS)
