"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from netcensus.analytics.networks import filter_to_box, normalise_addresses
from netcensus.config import SANTIAGO, Box, Study
from netcensus.functions import addresses, plane, sphere, text
from netcensus.functions.columns import build_report_grid, create_small_dataframe
from tests.support.tables import collect_sorted_rows


def evaluate_column(spark, column, values) -> dict:
    df = create_small_dataframe(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", column).collect())


def test_coordinate_parsing_accepts_only_finite_decimals(spark):
    valid = {"-33.5": -33.5, " -33.5\t": -33.5, "-335E-1": -33.5, "+.5": 0.5, "5.": 5.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "-Infinity",
        "1e400",
        "-33,5",
        "1d",
        "0x1p3",
        "1\n",
        "٣",
    ]
    df = create_small_dataframe(
        spark,
        [(value, value) for value in [*valid, *invalid]],
        "lat string, lon string",
    )
    parsed_df = text.with_parsed_coordinates(df, lat="y", lon="x")
    assert dict(parsed_df.select("lat", "x").collect()) == valid | dict.fromkeys(
        invalid
    )


def test_coordinate_parsing_normalises_negative_zero(spark):
    df = create_small_dataframe(spark, [("-0", "-0.0e3")], "lat string, lon string")
    assert [
        math.copysign(1, value) for value in text.with_parsed_coordinates(df).first()
    ] == [1, 1]


def test_bounding_box_filter_is_inclusive(spark):
    corners = [("-33.65", "-70.81"), ("-33.28", "-70.50")]
    excluded = [
        ("-33.650001", "-70.6"),
        ("-33.4", "-70.499999"),
        ("abc", "-70.6"),
        (None, "-70.6"),
    ]
    df = create_small_dataframe(spark, corners + excluded, "lat string, lon string")
    assert collect_sorted_rows(filter_to_box(df, SANTIAGO)) == [
        (-33.65, -70.81),
        (-33.28, -70.5),
    ]


def test_oui_and_device_id_are_extracted_without_validation(spark):
    expected = {
        "020003ABCDEF": ["020003", "ABCDEF"],
        "20003ABCDEF": ["20003", "BCDEF"],
        "02:00:03:AB:CD:EF": ["02:00:03:AB", "03:AB:CD:EF"],
        "ABCD": ["", ""],
        None: [None, None],
    }
    address_parts = F.array(
        addresses.extract_oui("value"), addresses.extract_device_id("value")
    )
    assert evaluate_column(spark, address_parts, expected) == expected


def test_normalise_addresses_leaves_invalid_addresses_unchanged(spark):
    raw_bssids = ["02:00:03:ab:cd:ef", "0200.03AB.CDEF ", "02-00-03", None]
    df = create_small_dataframe(
        spark, [(bssid,) for bssid in raw_bssids], "bssid string"
    )
    assert collect_sorted_rows(normalise_addresses(df)) == [
        (None,),
        ("02-00-03",),
        *[("020003ABCDEF",)] * 2,
    ]


def test_parse_unix_seconds_accepts_only_one_to_ten_digits(spark):
    expected = {"0": 0, "9999999999": 9999999999} | dict.fromkeys(
        ["", "+1", " 1", "1" * 11, "x"]
    )
    assert (
        evaluate_column(spark, text.parse_unix_seconds("value"), expected) == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t\u00a0a \t b\u3000\r": "a \t b", " \t": "", "a": "a"}
    assert evaluate_column(spark, text.strip(F.col("value")), expected) == expected


def test_wkt_point_defaults_to_eight_decimals(spark):
    df = create_small_dataframe(
        spark, [(-70.65, 0.000000126), (None, 1.0)], "lon double, lat double"
    )
    assert collect_sorted_rows(df.select(plane.format_wkt_point())) == [
        (None,),
        ("POINT (-70.65000000 0.00000013)",),
    ]


@pytest.mark.parametrize("decimals", [0, 3, 8])
def test_wkt_point_avoids_scientific_notation(spark, decimals):
    magnitudes = [
        0.0,
        1e-12,
        1e-8,
        9.9e-7,
        1e-5,
        0.0004,
        0.001,
        0.999999999,
        1.0,
        180.0,
        1e6,
        1e15,
    ]
    points = [(magnitude, 0 - magnitude) for magnitude in magnitudes]
    df = create_small_dataframe(spark, points, "lon double, lat double")
    rounded_sql = ", ".join(
        f"rint({name} * 1e{decimals}) / 1e{decimals}" for name in df.columns
    )
    expected_df = df.selectExpr(
        f"format_string('POINT (%.{decimals}f %.{decimals}f)', {rounded_sql})"
    )
    assert collect_sorted_rows(
        df.select(plane.format_wkt_point(decimals=decimals))
    ) == collect_sorted_rows(expected_df)


def test_wkt_point_rounds_ties_like_python(spark):
    rng = random.Random(1)
    near_ties = [float(f"{rng.uniform(-180, 180):.8f}5") for _ in range(3000)]
    points = [(lon, -33 - i / 512) for i, lon in enumerate(near_ties)]
    wkt_df = create_small_dataframe(spark, points, "lon double, lat double").select(
        plane.format_wkt_point()
    )
    assert collect_sorted_rows(wkt_df) == sorted(
        (f"POINT ({lon:.8f} {lat:.8f})",) for lon, lat in points
    )


@pytest.mark.parametrize(
    ("ends", "degrees"),
    [
        ((-33.5, -70.6, -33.5, -70.6), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((12, 30, -12, -150), 180),
    ],
)
def test_great_circle_distances(spark, ends, degrees):
    df = create_small_dataframe(spark, [ends], "a double, b double, c double, d double")
    (distance_m,) = df.select(sphere.haversine_distance_m(*"abcd")).first()
    assert distance_m == pytest.approx(
        math.radians(degrees) * 6_371_000, rel=1e-7, abs=0
    )


@pytest.mark.parametrize(
    ("other", "gap"),
    [
        pytest.param((2, -1, 2, 1), 0, id="crossing"),
        pytest.param((2, 0, 2, 1), 0, id="touching"),
        pytest.param((1, 2, 3, 2), 2, id="parallel"),
        pytest.param((7, 4, 7, 4), 5, id="a single point"),
        pytest.param((6, 0, 8, 0), 2, id="collinear"),
    ],
)
def test_distance_between_segments(spark, other, gap):
    segment_type = "struct<x1: double, y1: double, x2: double, y2: double>"
    df = create_small_dataframe(
        spark, [((0, 0, 4, 0), other)], f"a {segment_type}, b {segment_type}"
    )
    assert df.selectExpr(plane.distance_between_segments("a", "b")).first()[0] == gap


def test_report_grid_is_cartesian_product(spark):
    assert collect_sorted_rows(build_report_grid(spark, a=[1, 2], b="xy")) == [
        (1, "x"),
        (1, "y"),
        (2, "x"),
        (2, "y"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"years": (2019,)},
        {"years": (2019, 2018)},
        {"target": "other"},
        {"vendors": {"cisco": "A", "b": "A"}},
        {"vendors": {"cisco": "A", "not a name": "B"}},
    ],
)
def test_invalid_study_config_is_rejected(settings):
    with pytest.raises(ValueError):
        Study(**settings)


def test_empty_bounding_box_is_rejected():
    with pytest.raises(ValueError, match="empty"):
        Box(south=1, north=0, west=0, east=1)
