"""Distances in metres on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.functions.columns import with_columns_once, sql_double

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Added to Euclidean distance bounds, so that floating-point error never prunes a true match.
TOLERANCE_M = 1e-6

_EARTH_RADIUS_SQL = sql_double(EARTH_RADIUS_M)


def haversine_distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the great-circle distance by the haversine formula; exactly 0 for equal positions."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return F.expr(f"2 * {_EARTH_RADIUS_SQL} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def with_cartesian(df: DataFrame) -> DataFrame:
    """Add Earth-centred Cartesian coordinates `x`, `y` and `z`, in metres, from `lat` and `lon`.

    Euclidean distance ranks pairs in the same order as great-circle distance, and needs no special
    handling at the poles or the antimeridian.
    """
    return with_columns_once(
        df,
        x=F.expr(f"{_EARTH_RADIUS_SQL} * cos(radians(lat)) * cos(radians(lon))"),
        y=F.expr(f"{_EARTH_RADIUS_SQL} * cos(radians(lat)) * sin(radians(lon))"),
        z=F.expr(f"{_EARTH_RADIUS_SQL} * sin(radians(lat))"),
    )


def bounding_box_aggregates() -> list[Column]:
    """Return the aggregate expressions `min_x` to `max_z` for the output of `with_cartesian`."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in AXES
    ]


def distance_to_box() -> Column:
    """Compute the Euclidean distance from `x`, `y`, `z` to a box from `bounding_box_aggregates`."""
    squared_gaps = [
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D), 2)"
        for axis in AXES
    ]
    return F.expr(f"sqrt({' + '.join(squared_gaps)})")


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
