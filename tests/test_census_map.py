"""Tests for shapefile parsing and census block geometry repair."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from netcensus.analytics import block_repair
from netcensus.analytics.block_geometry import flag_geometry_errors, summarize_outlines
from netcensus.analytics.networks import filter_to_box
from netcensus.config import SANTIAGO
from netcensus.functions.columns import create_small_dataframe
from netcensus.operators.containment import PolygonIndex
from netcensus.plans.geography import repair_block_geometry
from netcensus.plans.inputs import InputTables
from netcensus.sources import census_map
from netcensus.workspace import checkpoint
from tests.support import odd_town, shapefiles
from tests.support.brute_force import contains
from tests.support.tables import assert_tables_equal, run_query, collect_sorted_rows


def test_reads_layer_from_raw_bytes(spark, tmp_path):
    zero = "0000000000000000"
    three = "0000000000000840"
    four = "0000000000001040"
    header = "0000270a" + "00" * 20 + "{:08x}" + "e8030000" + "05000000" + "00" * 64
    polygon = "05000000" + "00" * 32 + "01000000" + "04000000" + "00000000"
    points = zero + zero + zero + three + four + zero + zero + zero
    fields = [(b"DES_COMU", b"C", 4), (b"COD_ZON", b"N", 2), (b"COD_ENT", b"N", 3)]
    descriptors = [
        n.ljust(11, b"\0") + t + bytes(4) + bytes([w]) + bytes(15) for n, t, w in fields
    ]
    layer = {
        "layer": "one",
        "shp": bytes.fromhex(
            header.format(110) + "00000001" + "00000038" + polygon + points
        ),
        "shx": bytes.fromhex(header.format(54) + "00000032" + "00000038"),
        "dbf": bytes.fromhex("03000000" + "01000000" + "8100" + "0a00" + "00" * 20)
        + b"".join(descriptors)
        + b"\r \xd1u   7 12\x1a",
        "cpg": None,
    }
    polygons_df = census_map.read_shapefiles(spark, shapefiles.write(tmp_path, layer))
    assert collect_sorted_rows(polygons_df) == [
        ("one", 1, "Ñu", 7, 12, [[(0, 0), (0, 3), (4, 0), (0, 0)]])
    ]
    assert collect_sorted_rows(summarize_outlines(polygons_df))[0][5:] == (
        1,
        4,
        0,
        0,
        4,
        3,
        12,
    )


@pytest.mark.parametrize("run_size", [1, 2, 1000])
def test_handles_deleted_null_and_blank_records(spark, tmp_path, town_dir, run_size):
    records = odd_town.build_revised_records()
    expected = [
        ("a", 2, None, -2, None, records["a"][1]["rings"]),
        ("b", 1, "Ñuñoa", 1, None, records["b"][0]["rings"]),
        ("b", 2, None, None, 2, None),
        ("b", 3, "Norte", None, 3, records["b"][2]["rings"]),
    ]
    layers = [*odd_town.build_revised_layers(), shapefiles.build_layer("empty", [])]
    shapefile_dir = shapefiles.write(tmp_path / "región 13", *layers)
    assert (
        collect_sorted_rows(
            census_map.read_shapefiles(spark, shapefile_dir, run_size=run_size)
        )
        == expected
    )
    assert (
        collect_sorted_rows(census_map.read_shapefiles(spark, f"{shapefile_dir}/b.shp"))
        == expected[1:]
    )
    layers_df = InputTables(spark, town_dir).table("map_layers")
    assert (
        collect_sorted_rows(census_map.decode_layers(layers_df, run_size=run_size))
        == expected
    )


def test_full_map_round_trip_preserves_every_vertex(spark, tmp_path, sample_dir):
    blocks = (
        pq.read_table(f"{sample_dir}/census_blocks.parquet").sort_by("fid").to_pylist()
    )
    records = [
        {name.upper(): value for name, value in block.items()}
        | {
            "rings": block["rings"]
            and [[(p["x"], p["y"]) for p in r] for r in block["rings"]]
        }
        for block in blocks
    ]
    shapefile_dir = shapefiles.write(
        tmp_path / "map", shapefiles.build_layer("all", records, "UTF-8")
    )
    stored_df = census_map.load_shapefiles(spark, shapefile_dir, f"{tmp_path}/table")
    original_rows = collect_sorted_rows(InputTables(spark, sample_dir).polygons())
    assert [row[2:] for row in collect_sorted_rows(stored_df)] == [
        row[1:] for row in original_rows
    ]


@pytest.mark.parametrize(
    ("layer", "message"),
    [
        (
            shapefiles.build_layer("x", [{"rings": [[(0, 0)]], "shape_type": 3}]),
            "shape type 3",
        ),
        (
            shapefiles.build_layer(
                "x", [{"rings": None}], fields=shapefiles.DBF_FIELDS[1:]
            ),
            "COD_ENT",
        ),
    ],
)
def test_unsupported_layers_raise_descriptive_errors(spark, tmp_path, layer, message):
    with pytest.raises(Exception, match=message):
        census_map.read_shapefiles(spark, shapefiles.write(tmp_path, layer)).collect()


def test_missing_files_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no shapefile"):
        census_map.read_shapefiles(spark, str(tmp_path))
    (tmp_path / "x.shp").touch()
    with pytest.raises(FileNotFoundError, match="x.dbf"):
        census_map.read_shapefiles(spark, str(tmp_path))


def test_repair_assigns_each_point_to_lowest_containing_fid(spark, town_dir):
    repaired_rows = repair_block_geometry(spark, town_dir).collect()
    outcomes = {row.fid: row.outcome for row in repaired_rows}
    assert len(outcomes) == len(odd_town.BLOCKS)
    assert [outcomes[fid] for fid in (-4, 1, 8, 12)] == [
        "whole",
        "trimmed",
        "covered",
        "no_area",
    ]

    rng = random.Random(8)
    for _ in range(400):
        point = odd_town.grid_to_lon_lat(rng.uniform(-1, 25), rng.uniform(-1, 25))
        containing_fids = sorted(
            fid for fid, *_, rings in odd_town.BLOCKS if contains(rings, *point)
        )
        assert [
            row.fid for row in repaired_rows if contains(row.rings, *point)
        ] == containing_fids[:1]


def test_unclosed_ring_is_reported(spark):
    schema = "segment struct<x1: double, y1: double, x2: double, y2: double>, side int, owner long"
    segments_df = create_small_dataframe(
        spark, [((0, 0, 0, 1), -1, 7), ((0, 1, 1, 1), -1, 7)], schema
    )
    assert collect_sorted_rows(block_repair._assemble_rings(segments_df)) == [
        (7, 1, [[(0, 0), (0, 1), (1, 1), (0, 0)]])
    ]


def test_repaired_map_is_valid_and_preserves_point_coverage(spark, sample_dir):
    repaired_df = checkpoint(repair_block_geometry(spark, sample_dir))
    error_condition = "open_ring OR short_ring OR crossing OR duplicate_of IS NOT NULL"
    assert (
        collect_sorted_rows(flag_geometry_errors(repaired_df).filter(error_condition))
        == []
    )
    assert repaired_df.filter("open_chains > 0").isEmpty()

    positions_df = (
        filter_to_box(InputTables(spark, sample_dir).dumps(), SANTIAGO)
        .select("lat", "lon")
        .distinct()
    )
    min_fid_query = """
        SELECT y AS lat, x AS lon, min(fid) AS fid
        FROM contained_positions SEMI JOIN parsed_rows USING (x, y) GROUP BY ALL
    """
    matches_df = PolygonIndex(repaired_df.select("fid", "rings")).join(positions_df)
    assert_tables_equal(matches_df, run_query(sample_dir, min_fid_query))
