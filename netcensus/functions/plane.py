"""Planar geometry in degrees, with x as longitude and y as latitude.

A point is a `struct<x, y>` and a segment a `struct<x1, y1, x2, y2>`. The formulas take and return
SQL strings, so they can be nested and applied to the lambda variables of higher-order functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# SIRGAS 2000, the coordinate reference system (CRS) of the dumps and the census map.
DEFAULT_CRS = "EPSG:4674"
RINGS_TYPE = "array<array<struct<x: double, y: double>>>"


def make_point(lon: str = "lon", lat: str = "lat", crs: str = DEFAULT_CRS) -> Column:
    """Build a `point` column with its CRS in the metadata. Coordinates are not reprojected."""
    return F.expr(f"struct({lon} AS x, {lat} AS y)").alias(
        "point", metadata={"crs": crs}
    )


def format_wkt_point(lon: str = "lon", lat: str = "lat", decimals: int = 8) -> Column:
    """Format a position as well-known text (WKT), such as `POINT (-70.65000000 -33.45000000)`."""
    x, y = (_format_decimal(col_name, decimals) for col_name in (lon, lat))
    wkt = F.concat(F.lit("POINT ("), x, F.lit(" "), y, F.lit(")"))
    return F.when(F.isnotnull(lon) & F.isnotnull(lat), wkt)


def side_of_segment(seg: str, x: str, y: str) -> str:
    """Return the point's orientation: positive if left of `seg`, negative if right, 0 if collinear."""
    return f"(({seg}.x2 - {seg}.x1) * ({y} - {seg}.y1) - ({seg}.y2 - {seg}.y1) * ({x} - {seg}.x1))"


def length(seg: str) -> str:
    """Return the length of the segment."""
    return f"hypot({seg}.x2 - {seg}.x1, {seg}.y2 - {seg}.y1)"


def projection_fraction(seg: str, x: str, y: str) -> str:
    """Project the point onto the segment, as a fraction clamped between 0 (start) and 1 (end)."""
    dx = f"({seg}.x2 - {seg}.x1)"
    dy = f"({seg}.y2 - {seg}.y1)"
    dot_product = f"({x} - {seg}.x1) * {dx} + ({y} - {seg}.y1) * {dy}"
    return (
        f"least(1D, greatest(0D, try_divide({dot_product}, {dx} * {dx} + {dy} * {dy})))"
    )


def distance_to_segment(seg: str, x: str, y: str) -> str:
    """Return the distance from a point to the nearest point on the segment."""
    t = projection_fraction(seg, x, y)
    return f"hypot({x} - {seg}.x1 - {t} * ({seg}.x2 - {seg}.x1), {y} - {seg}.y1 - {t} * ({seg}.y2 - {seg}.y1))"


def segments_cross(seg_a: str, seg_b: str) -> str:
    """Whether two segments meet in a single point that is interior to both."""
    return f"({_separates_endpoints(seg_a, seg_b)} AND {_separates_endpoints(seg_b, seg_a)})"


def distance_between_segments(seg_a: str, seg_b: str) -> str:
    """Return the minimum distance between two segments."""
    endpoint_distances = [
        distance_to_segment(seg, f"{other}.x{endpoint}", f"{other}.y{endpoint}")
        for seg, other in ((seg_a, seg_b), (seg_b, seg_a))
        for endpoint in (1, 2)
    ]
    return f"if({segments_cross(seg_a, seg_b)}, 0D, least({', '.join(endpoint_distances)}))"


def bounds_within_distance(seg_a: str, seg_b: str, max_distance: str) -> str:
    """Check whether two segments' bounding boxes are within `max_distance`, as a cheap prefilter."""
    return " AND ".join(
        f"least({seg}.{axis}1, {seg}.{axis}2) - greatest({other}.{axis}1, {other}.{axis}2) <= {max_distance}"
        for seg, other in ((seg_a, seg_b), (seg_b, seg_a))
        for axis in "xy"
    )


def signed_area(rings: str) -> str:
    """Return the shoelace area of rings, positive if anticlockwise. Open rings are treated as closed.

    Vertices are taken relative to the ring's first vertex to avoid catastrophic cancellation.
    """
    term_template = (
        "(p.x - r[0].x) * ({0}.y - r[0].y) - ({0}.x - r[0].x) * (p.y - r[0].y)"
    )
    terms = f"transform(r, (p, i) -> {term_template.format('r[(i + 1) % size(r)]')})"
    return f"(aggregate(flatten(transform({rings}, r -> {terms})), 0D, (a, b) -> a + b) / 2)"


def close_ring(ring: str) -> str:
    """Append the ring's first vertex to its end, unless the ring is already closed."""
    is_closed = f"size({ring}) > 1 AND {ring}[0] = element_at({ring}, -1)"
    return f"if({is_closed}, {ring}, concat({ring}, slice({ring}, 1, 1)))"


def is_degenerate_ring(ring: str) -> str:
    """Check for fewer than three distinct vertices, avoiding the quadratic `array_distinct`."""
    without_first = f"array_remove({ring}, get({ring}, 0))"
    return f"coalesce(array_size(array_remove({without_first}, get({without_first}, 0))), 0) = 0"


def _format_decimal(col_name: str, decimals: int) -> Column:
    """Format a double as a string with a fixed number of decimal places.

    Casting a decimal to a string is much faster than `format_string`, which is only the fallback for
    values near zero (which would lose their sign or get an exponent) and those with too many digits.
    """
    fixed_point = _round_to_fixed_point(col_name, decimals)
    unit = Decimal(1).scaleb(-decimals)
    use_fast_path = F.abs(col_name).between(max(float(unit), 1e-5), 1e14 * float(unit))
    decimal_string = (fixed_point.cast("long") * F.lit(unit)).cast("string")
    return F.when(use_fast_path, decimal_string).otherwise(
        F.format_string(f"%.{decimals}f", fixed_point / 10.0**decimals)
    )


def _round_to_fixed_point(col_name: str, decimals: int) -> Column:
    """Scale a double by `10**decimals` and round it to a whole number.

    This rounds the exact binary value, as C and Python do; the JVM would round its printed digits.
    The value is split into high and low parts, each with few enough bits to be scaled exactly.
    """
    scale, value = 10.0**decimals, F.col(col_name)
    high = value.cast("float").cast("double")
    nearest_even = 2 * F.rint(high * scale / 2)
    return nearest_even + F.rint(high * scale - nearest_even + (value - high) * scale)


def _separates_endpoints(seg: str, other: str) -> str:
    start_side, end_side = (
        side_of_segment(seg, f"{other}.x{endpoint}", f"{other}.y{endpoint}")
        for endpoint in (1, 2)
    )
    return f"sign({start_side}) * sign({end_side}) < 0"
