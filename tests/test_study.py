"""End-to-end tests for the study pipeline, starting from raw files, and for the CLI."""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from netcensus import cli
from netcensus.plans.catalog import all_jobs
from tests.support import odd_town, shapefiles
from tests.support.tables import assert_tables_equal, query_definition

DUMP_TABLES = ("wifi_2017", "wifi_2018", "wifi_2019")


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    """Write the test town's tables, replacing empty strings in the dumps with null to match a CSV round trip."""
    tables = odd_town.generate_tables()
    dumps = {
        name: [[None if v == "" else v for v in row] for row in tables[name]]
        for name in DUMP_TABLES
    }
    return odd_town.write(tmp_path_factory.mktemp("tables"), **dumps)


@pytest.fixture
def raw(tables_dir, tmp_path):
    """Write the test town as CSV dumps, an OUI registry text file and a shapefile, and return the directory."""
    raw_dir = tmp_path / "raw"
    field_names = ("fid", "DES_COMU", "COD_ZON", "COD_ENT", "rings")
    records = [dict(zip(field_names, block)) for block in odd_town.BLOCKS]
    shapefiles.write(raw_dir / "census_blocks", shapefiles.build_layer("town", records))
    oui_lines = pq.read_table(f"{tables_dir}/oui_lines.parquet").sort_by("line_no")[
        "line"
    ]
    (raw_dir / "oui.txt").write_bytes(
        "\n".join(oui_lines.drop_null().to_pylist()).encode()
    )
    for name in DUMP_TABLES:
        dump = pq.read_table(f"{tables_dir}/{name}.parquet")
        with open(raw_dir / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [dump.column_names, *map(dict.values, dump.to_pylist())]
            )
    return raw_dir


def test_cli_runs_job_and_saves_result(spark, town_dir, tmp_path):
    cli.main(
        ["block_neighbours", "--data-dir", town_dir, "--save-as", f"{tmp_path}/result"]
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        query_definition(town_dir, "block_neighbours"),
    )


def test_cli_applies_and_validates_study_options(spark, town_dir, capsys):
    study_args = "--years 2017 2018 --vendor other NULL --box -34 -33 -71 -70".split()
    cli.main(["block_vendor_matrix", "--data-dir", town_dir, *study_args])
    assert "count2017_other|count2018_other" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["block_vendor_matrix", "--data-dir", town_dir, "--target", "nobody"])
    assert "'nobody' is not among" in capsys.readouterr().err


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", jobs_doc, re.MULTILINE) == list(all_jobs())
