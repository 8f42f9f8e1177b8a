"""Strict parsers for raw text. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.functions.columns import with_columns_once

# A cast alone would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"^[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+[ \t]*+\z"
)
_UNIX_SECONDS_PATTERN = r"^[0-9]{1,10}\z"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PADDING_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def with_parsed_coordinates(
    rows: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Parse the string columns `lat` and `lon` as doubles, into the given output columns.

    Anything other than a finite decimal number becomes null, and negative zero becomes zero.
    """
    parsed_df = with_columns_once(
        rows, **{lat: _parse_decimal("lat"), lon: _parse_decimal("lon")}
    )
    finite_template = "if(abs({0}) < double('inf'), {0} + 0D, NULL)"
    return parsed_df.withColumns(
        {name: F.expr(finite_template.format(name)) for name in (lat, lon)}
    )


def parse_unix_seconds(col_name: str) -> Column:
    """Parse a Unix timestamp of up to ten digits; null for anything else, such as milliseconds."""
    return F.when(
        F.col(col_name).rlike(_UNIX_SECONDS_PATTERN), F.col(col_name).try_cast("long")
    )


def strip(text: Column) -> Column:
    """Remove Unicode whitespace from both ends. Spark's `trim` removes only plain spaces."""
    return F.regexp_replace(text, _PADDING_PATTERN, "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def _parse_decimal(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(_DECIMAL_PATTERN), F.col(col_name).try_cast("double")
    )
