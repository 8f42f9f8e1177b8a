"""Parse and store the MAC prefix (OUI) registry. Entries look like `00A0C9  (base 16)  Some Vendor`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcensus.functions.text import empty_as_null, strip
from netcensus.sources.dumps import CSV_OPTIONS

# Delimiter between an entry's prefix and its vendor.
ENTRY_MARKER = "(base 16)"


def parse_registry_entries(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines into entries with `line_no`, `oui` and `vendor` (null if empty)."""
    parts = F.split("line", re.escape(ENTRY_MARKER), limit=2)
    return (
        lines_df.filter(F.col("line").contains(ENTRY_MARKER))
        .select(
            "line_no",
            strip(F.get(parts, 0)).alias("oui"),
            empty_as_null(strip(F.get(parts, 1))).alias("vendor"),
        )
        .filter("oui != ''")
    )


def parse_registry(lines_df: DataFrame) -> DataFrame:
    """Return the `vendor` of the last entry for each `oui`, so joins on `oui` never fan out."""
    return (
        parse_registry_entries(lines_df)
        .groupBy("oui")
        .agg(F.max_by("vendor", "line_no").alias("vendor"))
    )


def write_registry_csv(registry_df: DataFrame, path: str) -> None:
    """Write the registry as a two-column CSV without a header, overwriting any existing output."""
    # Quote all fields so a byte order mark in the first prefix is not mistaken for the file's BOM.
    writer = registry_df.select("oui", "vendor").write.options(
        quoteAll=True, **CSV_OPTIONS
    )
    writer.mode("overwrite").csv(path)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry CSV. Prefixes are read as strings to preserve leading zeros."""
    return (
        spark.read.schema("oui string, vendor string").options(**CSV_OPTIONS).csv(path)
    )
