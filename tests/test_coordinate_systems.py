"""Tests for reading shapefiles in the coordinate reference system (CRS) of their `.prj` file."""

from __future__ import annotations

import math

import numpy as np
import pytest

from netcensus.analytics.block_geometry import count_rows_per_polygon
from netcensus.functions.columns import create_small_dataframe
from netcensus.sources.census_map import Shapefiles, read_census_map
from netcensus.sources.coordinate_systems import (
    Projection,
    UnsupportedCRSError,
    parse_crs,
)
from tests.support import shapefiles
from tests.support.tables import collect_sorted_rows

# WKT definitions of EPSG:4674 and EPSG:31979.
GEOGRAPHIC_WKT = """GEOGCS["SIRGAS 2000", DATUM["SIRGAS_2000", SPHEROID["GRS 1980", 6378137, 298.257222101,
    AUTHORITY["EPSG", "7019"]]], PRIMEM["Greenwich", 0], UNIT["degree", 0.0174532925199433]]"""
UTM_WKT = f"""PROJCS["SIRGAS 2000 / UTM zone 19S", {GEOGRAPHIC_WKT}, PROJECTION["Transverse_Mercator"],
    PARAMETER["latitude_of_origin", 0], PARAMETER["central_meridian", -69],
    PARAMETER["scale_factor", 0.9996], PARAMETER["false_easting", 500000],
    PARAMETER["false_northing", 1E7], UNIT["metre", 1]]"""


def project_transverse_mercator(
    lon: float, lat: float, projection: Projection
) -> tuple[float, float]:
    """Return the reference easting and northing, using the meridian arc at a complex latitude."""
    flattening = 1 / 298.257222101
    e = math.sqrt(flattening * (2 - flattening))

    def isometric_latitude(phi: complex) -> complex:
        return np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi))

    def meridian_arc(phi: complex) -> complex:
        nodes, weights = np.polynomial.legendre.leggauss(20)
        radii = (1 - e**2) * (1 - (e * np.sin((nodes + 1) * phi / 2)) ** 2) ** -1.5
        return 6378137 * phi / 2 * (weights @ radii)

    phi = complex(math.radians(lat))
    target = isometric_latitude(phi) + 1j * math.radians(
        lon - projection.central_meridian
    )
    for _ in range(30):
        phi -= (isometric_latitude(phi) - target) * np.cos(phi)
    offset = (
        meridian_arc(phi) - meridian_arc(math.radians(projection.latitude_of_origin))
    ) * projection.scale_factor
    offset /= projection.unit_m
    return (
        projection.false_easting + offset.imag,
        projection.false_northing + offset.real,
    )


@pytest.mark.parametrize(
    "system", [parse_crs(UTM_WKT), Projection(-70, 40, 0.9999, 9e5, 5e4, unit_m=0.3048)]
)
def test_projection_round_trip_is_accurate_to_one_centimetre(spark, system):
    points = [
        (lon, lat)
        for lon in (-72, -70.6, -69, -66.5)
        for lat in (-80, -33.4, 0, 45, 83)
    ]
    projected_df = create_small_dataframe(
        spark,
        [project_transverse_mercator(*p, system) for p in points],
        "x double, y double",
    )
    actual_df = projected_df.selectExpr("struct(x, y) AS p").selectExpr(
        f"{system.to_degrees('p')} AS p"
    )
    np.testing.assert_allclose(
        [row.p for row in actual_df.collect()], points, rtol=0, atol=2e-8
    )


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("unknown", "not readable"),
        (UTM_WKT[:-30], "not readable"),
        (
            UTM_WKT.replace("Transverse_Mercator", "Lambert_Conformal_Conic"),
            "lambert_conformal_conic",
        ),
        (UTM_WKT.replace("scale_factor", "azimuth"), "has the parameters"),
        (
            GEOGRAPHIC_WKT.replace("6378137, 298.257222101", "6378388, 297"),
            "shift of datum",
        ),
        (GEOGRAPHIC_WKT.replace('"Greenwich", 0', '"Paris", 2.337'), "Greenwich"),
        (
            GEOGRAPHIC_WKT.replace('"degree", 0.0174532925199433', '"grad", 0.0157'),
            "in grad",
        ),
    ],
)
def test_unsupported_crs_raises_with_reason(text, reason):
    with pytest.raises(UnsupportedCRSError, match=reason):
        parse_crs(text)


def test_each_layer_is_read_in_its_own_crs(spark, tmp_path):
    square = [
        (-70.61, -33.41),
        (-70.61, -33.4),
        (-70.6, -33.4),
        (-70.6, -33.41),
        (-70.61, -33.41),
    ]
    utm_square = [
        project_transverse_mercator(*point, parse_crs(UTM_WKT)) for point in square
    ]
    layers = [
        (square, GEOGRAPHIC_WKT),
        (utm_square, UTM_WKT),
        (utm_square, "?"),
        (square, None),
    ]
    for name, (ring, crs_wkt) in zip("abcd", layers):
        shapefiles.write(tmp_path, shapefiles.build_layer(name, [{"rings": [ring]}]))
        if crs_wkt:
            (tmp_path / f"{name}.prj").write_text(crs_wkt)

    reader = Shapefiles(spark, str(tmp_path))
    assert list(reader.refused) == ["c"]
    inside = ("-33.405", "-70.605")
    outside = ("-33.405", "-70.5")
    dump_df = create_small_dataframe(spark, [inside, outside], "lat string, lon string")
    counts_df = count_rows_per_polygon(
        dump_df, reader.polygons().select("layer", "rings")
    )
    assert collect_sorted_rows(counts_df.select("layer", "row_count")) == [
        ("a", 1),
        ("b", 1),
        ("d", 1),
    ]
    assert Shapefiles(spark, f"{tmp_path}/c.shp").polygons().isEmpty()
    with pytest.raises(
        UnsupportedCRSError, match="'c': 'its coordinate system is not readable"
    ):
        read_census_map(spark, str(tmp_path))
