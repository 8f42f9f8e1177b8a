"""Parse the coordinate reference system (CRS) in a `.prj` file and reproject points to degrees.

Geographic coordinates and transverse Mercator projections, such as UTM, are supported on the
GRS 1980 and WGS 84 ellipsoids, whose datums agree to about a metre. Older datums would require a
datum shift and are rejected.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from netcensus.functions.columns import sql_double

# GRS 1980 ellipsoid: equatorial radius in metres and inverse flattening.
_EQUATORIAL_RADIUS_M = 6_378_137.0
_INVERSE_FLATTENING = 298.257222101

# Krueger series to third order in the third flattening, accurate to a millimetre within a zone.
_THIRD_FLATTENING = 1 / (2 * _INVERSE_FLATTENING - 1)
_RECTIFYING_RADIUS_M = (
    _EQUATORIAL_RADIUS_M
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)
_TO_SPHERE_COEFFS = (
    _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 37 * _THIRD_FLATTENING**3 / 96,
    _THIRD_FLATTENING**2 / 48 + _THIRD_FLATTENING**3 / 15,
    17 * _THIRD_FLATTENING**3 / 480,
)
_TO_GEODETIC_COEFFS = (
    2 * _THIRD_FLATTENING - 2 * _THIRD_FLATTENING**2 / 3 - 2 * _THIRD_FLATTENING**3,
    7 * _THIRD_FLATTENING**2 / 3 - 8 * _THIRD_FLATTENING**3 / 5,
    56 * _THIRD_FLATTENING**3 / 15,
)
_TO_RECTIFYING_COEFFS = (
    -3 * _THIRD_FLATTENING / 2 + 9 * _THIRD_FLATTENING**3 / 16,
    15 * _THIRD_FLATTENING**2 / 16,
    -35 * _THIRD_FLATTENING**3 / 48,
)

_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?"


class UnsupportedCRSError(ValueError):
    """Raised when a CRS cannot be parsed or converted to degrees."""


@dataclass(frozen=True)
class Projection:
    """A transverse Mercator projection. Angles are in degrees, and offsets in units of `unit_m`."""

    central_meridian: float
    latitude_of_origin: float
    scale_factor: float
    false_easting: float
    false_northing: float
    unit_m: float

    def to_degrees(self, point: str) -> str:
        """Return a SQL expression that converts the projected `point` to longitude and latitude."""
        scale = sql_double(self.unit_m / (self.scale_factor * _RECTIFYING_RADIUS_M))
        origin_lat = math.radians(self.latitude_of_origin)
        origin_lat += sum(
            c * math.sin(2 * j * origin_lat)
            for j, c in enumerate(_TO_RECTIFYING_COEFFS, 1)
        )
        northing = f"(({point}.y - {sql_double(self.false_northing)}) * {scale} + {sql_double(origin_lat)})"
        easting = f"(({point}.x - {sql_double(self.false_easting)}) * {scale})"
        xi = f"({northing} - {_series_sql(_TO_SPHERE_COEFFS, sin=northing, cosh=easting)})"
        eta = f"({easting} - {_series_sql(_TO_SPHERE_COEFFS, cos=northing, sinh=easting)})"
        conformal_lat = f"asin(sin({xi}) / cosh({eta}))"
        lon = f"{sql_double(self.central_meridian)} + degrees(atan2(sinh({eta}), cos({xi})))"
        lat = f"degrees({conformal_lat} + {_series_sql(_TO_GEODETIC_COEFFS, sin=conformal_lat)})"
        return f"named_struct('x', {lon}, 'y', {lat})"


def parse_crs(wkt: str) -> Projection | None:
    """Parse well-known text (WKT) into a `Projection`, or return None for a geographic CRS."""
    crs_match = re.match(r"[\s\ufeff]*(geogcs|projcs)\s*\[", wkt := wkt.lower())
    spheroids = _find_wkt_elements(wkt, "spheroid")
    units = _find_wkt_elements(wkt, "unit")
    if not (crs_match and spheroids and units) or wkt.count("[") != wkt.count("]"):
        raise UnsupportedCRSError(
            "its coordinate system is not readable as well-known text"
        )
    name, (radius, inverse_flattening) = spheroids[0]
    if (
        radius != _EQUATORIAL_RADIUS_M
        or abs(inverse_flattening - _INVERSE_FLATTENING) > 1e-5
    ):
        raise UnsupportedCRSError(f"the ellipsoid {name} would need a shift of datum")
    if any(numbers[0] for _, numbers in _find_wkt_elements(wkt, "primem")):
        raise UnsupportedCRSError("its longitudes do not count from Greenwich")
    if not math.isclose(units[0][1][0], math.radians(1), rel_tol=1e-6):
        raise UnsupportedCRSError(f"its angles are in {units[0][0]} and not in degrees")
    if crs_match[1] == "geogcs":
        return None

    methods = [name for name, _ in _find_wkt_elements(wkt, "projection")]
    if methods not in (["transverse_mercator"], ["gauss_kruger"]):
        raise UnsupportedCRSError(
            f"the projection {', '.join(methods)} is not supported"
        )
    parameters = {
        name: numbers[0] for name, numbers in _find_wkt_elements(wkt, "parameter")
    }
    parameters["unit_m"] = units[-1][1][0] if len(units) > 1 else 0.0
    if {*parameters} != {*Projection.__annotations__}:
        raise UnsupportedCRSError(
            f"its projection has the parameters {sorted(parameters)}"
        )
    if min(parameters["unit_m"], parameters["scale_factor"]) <= 0:
        raise UnsupportedCRSError("its projection lacks a unit or a scale")
    return Projection(**parameters)


def _find_wkt_elements(wkt: str, keyword: str) -> list[tuple[str, list[float]]]:
    """Return the name and first two numbers (0 if absent) of each WKT element with `keyword`."""
    pattern = rf'\b{keyword}\s*\[\s*"([^"]*)"' + 2 * rf"(?:\s*,\s*({_NUMBER_PATTERN}))?"
    matches = re.findall(pattern, wkt)
    return [
        (name, [float(number or 0) for number in numbers]) for name, *numbers in matches
    ]


def _series_sql(coefficients: tuple[float, ...], **angles: str) -> str:
    """Return SQL for the series whose j-th term is coefficient j times each `func(2j * angle)`."""
    terms = []
    for j, coefficient in enumerate(coefficients, 1):
        factors = [f"{func}({2 * j} * {angle})" for func, angle in angles.items()]
        terms.append(" * ".join([sql_double(coefficient), *factors]))
    return f"({' + '.join(terms)})"
