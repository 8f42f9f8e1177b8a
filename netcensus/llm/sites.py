"""Helpers for URL parsing and per-site aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.operators.joins import LookupTable

# Optional scheme and userinfo, host (group 1), optional port, then path and query (group 2).
_URL_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"

# Domain label, an optional common second-level domain under a ccTLD (e.g. co.uk), and the TLD.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host. Bare hostnames are accepted; a null URL yields an empty string."""
    return F.lower(_extract_url_part(url_col, 1)).alias("host")


def extract_path(url_col: str = "url") -> Column:
    """Return the path and query string with UTM tracking parameters removed."""
    return F.regexp_replace(_extract_url_part(url_col, 2), r"[?&]utm_[^&]*", "").alias(
        "path"
    )


def extract_section(url_col: str = "url") -> Column:
    """Return the first directory of the path, or an empty string if there is none."""
    return F.regexp_extract(_extract_url_part(url_col, 2), r"^/([^/?]+)/", 1).alias(
        "section"
    )


def extract_domain(url_col: str = "url") -> Column:
    """Return the host without subdomains."""
    return F.regexp_extract(extract_host(url_col), _DOMAIN_PATTERN, 1).alias("domain")


def extract_tld(url_col: str = "url") -> Column:
    """Return the top-level domain, or an empty string if the host has no dot."""
    return F.regexp_extract(extract_host(url_col), r"\.([^.]+)$", 1).alias("suffix")


def elementwise_sum(column: str, size: int) -> Column:
    """Return an aggregate expression that sums numeric arrays of length `size` element-wise."""
    sums = ", ".join(f"coalesce(sum({column}[{i}]), 0D)" for i in range(size))
    return F.expr(f"array({sums})")


def build_group_totals_lookup(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> LookupTable:
    """Build a lookup table of named per-group aggregates for joining to rows with skewed keys."""
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return LookupTable(df.groupBy(*keys).agg(*agg_columns), keys)


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col(url_col).cast("string"), F.lit("")), _URL_PATTERN, group
    )
