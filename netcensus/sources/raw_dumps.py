"""Validate and ingest raw dump files, which have per-file headers and may contain malformed lines.

Spark's CSV reader applies one header to all files and silently repairs bad quoting. This module
validates each line against its own file's header and records a reason for every rejected line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.functions.columns import with_columns_once
from netcensus.operators.joins import LookupTable
from netcensus.sources.dumps import DUMP_COLUMNS, LEGACY_COLUMN_NAMES
from netcensus.sources.files import write_table
from netcensus.workspace import run_concurrently

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_ID_PATTERN = r"^[0-9]{1,18}\z"


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the six dump columns as strings, plus a rejection `reason` that is null for valid lines.

    `lines_df` must have `file_name`, `line_no` and `line`. Valid headers and empty lines are
    dropped. If a file's header is invalid, all of its lines are rejected, including the header.
    """
    header_lookup = LookupTable(_parse_headers(lines_df), ["file_name"])
    body_df = header_lookup.join(
        lines_df.withColumn("text", _strip_carriage_return("line"))
    ).filter("if(line_no = header_line, header_fault IS NOT NULL, text != '')")
    fields_df = with_columns_once(body_df, fields=_fields(F.col("text")))
    value_cols = {
        name: _unquote(F.try_element_at("fields", f"{name}_at"))
        for name in DUMP_COLUMNS
    }
    reason = (
        F.when(F.isnotnull("header_fault"), F.col("header_fault"))
        .when(F.isnull("fields"), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .when(~F.col("id").rlike(_ID_PATTERN), "bad_id")
    )
    return with_columns_once(fields_df, **value_cols).select(
        "file_name", "line_no", "line", *DUMP_COLUMNS, reason.alias("reason")
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines from `validate_lines` as dump rows, with file name and line number."""
    string_exprs = [f"nullif({name}, '') AS {name}" for name in DUMP_COLUMNS[1:]]
    accepted_df = validated_df.filter("reason IS NULL")
    return accepted_df.selectExpr(
        "file_name", "line_no", "try_cast(id AS bigint) AS id", *string_exprs
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines from `validate_lines`, unchanged, with their rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "line", "reason"
    )


def ingest_lines(lines_df: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Write valid rows to `table` and rejected lines to `quarantine_table`; return the valid rows."""
    validated_df = validate_lines(lines_df)
    accepted_df, _ = run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(accepted_rows(validated_df), table),
        lambda: write_table(rejected_lines(validated_df), quarantine_table),
    )
    return accepted_df


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number, field count, header error and column positions."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line")).alias("header")
    )
    rename_map = F.create_map(
        *[F.lit(name) for pair in LEGACY_COLUMN_NAMES.items() for name in pair]
    )
    raw_names = F.transform(_fields(_strip_carriage_return("header.line")), _unquote)
    names = F.transform(raw_names, lambda name: F.coalesce(rename_map[name], name))
    is_valid_sql = " AND ".join(
        f"size(filter(names, n -> n = '{name}')) = 1" for name in DUMP_COLUMNS
    )
    return with_columns_once(headers_df, names=names).selectExpr(
        "file_name",
        "header.line_no AS header_line",
        "size(names) AS width",
        f"""CASE WHEN names IS NULL THEN 'unreadable_header'
                 WHEN NOT ({is_valid_sql}) THEN 'missing_or_repeated_column' END AS header_fault""",
        *[
            f"int(nullif(array_position(names, '{name}'), 0)) AS {name}_at"
            for name in DUMP_COLUMNS
        ],
    )


def _strip_carriage_return(col_name: str) -> Column:
    return F.expr(
        rf"if(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def _fields(text: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes; return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
