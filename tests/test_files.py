"""Tests for file format round trips and updates to stored tables."""

from __future__ import annotations

import csv
import random

import pytest

from netcensus.functions.columns import create_small_dataframe
from netcensus.operators.joins import LookupTable
from netcensus.sources import dumps, files, raw_dumps, registry
from netcensus.sources.keyed_table import KeyedTable
from tests.support.tables import collect_sorted_rows

CSV_HEADER = "id,bssid,lat,lon,updated,data"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def generate_csv_edge_cases(count: int) -> list[str]:
    """Generate random strings from characters that CSV readers and writers often mishandle."""
    rng = random.Random(2)
    tokens = [*"\"\\, \t#'añ\0\u00a0\u2028\ufeff", "NULL", '""', "\U0001f4f6"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(count)]


def test_dump_csv_round_trip(spark, tmp_path):
    values = [None, "x" * 100_000, *generate_csv_edge_cases(3000)]
    rows = [(i, *values[i : i + 5]) for i in range(len(values) - 5)]
    dumps.write_dump_csv(
        create_small_dataframe(spark, rows, dumps.DUMP_SCHEMA), f"{tmp_path}/dump"
    )
    assert collect_sorted_rows(dumps.read_dump_csv(spark, f"{tmp_path}/dump")) == rows


def test_registry_csv_round_trip_uses_standard_quoting(spark, tmp_path):
    values = generate_csv_edge_cases(2000)
    entries = [
        ("\ufeff000001", "NULL"),
        ("0E1000", None),
        *zip(values, reversed(values)),
    ]
    df = create_small_dataframe(spark, entries, "oui string, vendor string")
    for _ in range(2):
        registry.write_registry_csv(df, f"{tmp_path}/registry")
    assert collect_sorted_rows(
        registry.read_registry_csv(spark, f"{tmp_path}/registry")
    ) == collect_sorted_rows(df)

    lines_per_file = [
        part_file.read_text().split("\n")[:-1]
        for part_file in tmp_path.glob("registry/*.csv")
    ]
    csv_reader_rows = [
        tuple(entry) for lines in lines_per_file for entry in csv.reader(lines)
    ]
    assert sorted(csv_reader_rows) == sorted(
        (oui, vendor or "") for oui, vendor in entries
    )


def test_reloading_a_year_overwrites_only_that_year(spark, tmp_path):
    def load(**csv_by_year: str):
        paths = {int(name[1:]): tmp_path / f"{name}.csv" for name in csv_by_year}
        for path, csv_text in zip(paths.values(), csv_by_year.values()):
            path.write_text(csv_text)
        input_paths = {year: str(path) for year, path in paths.items()}
        return collect_sorted_rows(
            dumps.load_dumps(spark, input_paths, f"{tmp_path}/table")
        )

    legacy_schema_csv = (
        "range,data_source,updated,created,lon,lat,bssid,id\n9,d,u,c,x,y,a,1\n"
    )
    row_2017 = (2017, 1, "a", "y", "x", "u", "d")
    row_2018 = (2018, 2, " b", "1.0", None, None, 'q"')
    current_schema_csv = f'{CSV_HEADER}\n2, b,1.0,,"","q"""\n'
    assert load(y2017=legacy_schema_csv, y2018=current_schema_csv) == [
        row_2017,
        row_2018,
    ]
    assert load(y2018=current_schema_csv) == [row_2017, row_2018]
    assert load(y2018=f"{CSV_HEADER}\n3,,,,,\n") == [row_2017, (2018, 3, *[None] * 5)]
    assert load(y2018=f"{CSV_HEADER}\n") == [row_2017]


def test_dump_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("id,bssid,lat,updated,data\n")
    with pytest.raises(
        ValueError, match=r"dump.csv lacks or repeats the columns \['lon'\]"
    ):
        dumps.load_dumps(spark, {2019: f"{tmp_path}/dump.csv"}, f"{tmp_path}/table")
    assert not (tmp_path / "table").exists()


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic (file name, line, quarantine reason) cases. Each malformed line has one defect.
    cases = [
        ("good", CSV_HEADER, None),
        ("good", '007,"a,""b""", 1,,"",x\r', None),
        ("good", "", None),
        ("good", '1,a"b,1,2,3,4', "bad_quoting"),
        ("good", "1,a,1,2,3", "wrong_field_count"),
        ("good", CSV_HEADER, "bad_id"),
        ("good", f"{10**18},a,1,2,3,4", "bad_id"),
        ("short", "id,bssid", "missing_or_repeated_column"),
        ("short", "1,a", "missing_or_repeated_column"),
        ("torn", f'"{CSV_HEADER}', "unreadable_header"),
    ]
    numbered_cases = [
        (file_name, line_no, *rest) for line_no, (file_name, *rest) in enumerate(cases)
    ]
    lines_df = create_small_dataframe(
        spark, [case[:3] for case in numbered_cases], LINES_SCHEMA
    )
    valid_df = raw_dumps.ingest_lines(
        lines_df, f"{tmp_path}/rows", f"{tmp_path}/quarantine"
    )
    assert collect_sorted_rows(valid_df) == [
        ("good", 1, 7, 'a,"b"', " 1", None, None, "x")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        case for case in numbered_cases if case[-1]
    ]


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    files.write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="already exists"):
        files.write_table(spark.range(1), f"{tmp_path}/table")


def test_write_once_commits_only_first_successful_attempt(spark, tmp_path):
    output_dir = f"{tmp_path}/run [1]"

    def write_partial_and_fail(path: str) -> None:
        files.write_text(spark, f"{path}/note", "half")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        files.write_once(spark, output_dir, write_partial_and_fail)
    committed_path = files.write_once(
        spark, output_dir, lambda path: files.write_text(spark, f"{path}/note", "all")
    )
    assert files.write_once(spark, output_dir, write_partial_and_fail) == committed_path
    assert files.read_text(spark, f"{committed_path}/note") == "all"


def test_keyed_table_upserts_match_dict_at_every_version(spark, tmp_path):
    schema = "value int, key int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], changes_per_snapshot=2)
    even_keys = LookupTable(spark.range(0, 20, 2).selectExpr("int(id) AS key"), ["key"])
    rng, expected_states = random.Random(4), [{}]
    for version in range(1, 7):
        updates = dict.fromkeys(
            rng.sample(range(20), 6), version if version % 3 else None
        )
        expected_states.append(expected_states[-1] | updates)
        table.upsert(
            create_small_dataframe(
                spark, [item[::-1] for item in updates.items()], schema
            ),
            version,
        )
        table.upsert(create_small_dataframe(spark, [(-1, 0)], schema), version)

    assert len(list(tmp_path.glob("*-snapshot"))) == 2
    for version, state in enumerate(expected_states):
        assert collect_sorted_rows(
            table.read(version).select("key", "value")
        ) == sorted(state.items())
        even_key_rows = sorted(item for item in state.items() if item[0] % 2 == 0)
        assert (
            collect_sorted_rows(
                table.read_keys(even_keys, version).select("key", "value")
            )
            == even_key_rows
        )


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], changes_per_snapshot=2
    )
    table.replace(spark.range(50_000).selectExpr("id", "0 AS value"), version=0)
    for version in range(1, 7):
        table.upsert(
            spark.range(version, 7).selectExpr("id", f"{version} AS value"), version
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert table.read().count() == 50_000
    assert collect_sorted_rows(table.read().filter("value > 0")) == [
        (n, n) for n in range(1, 7)
    ]
    assert collect_sorted_rows(table.read(4).filter("value > 0")) == [
        (n, min(n, 4)) for n in range(1, 7)
    ]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(2), version=0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"), 1
        )
    assert (table.version(), table.read().count()) == (0, 2)
    table.upsert(spark.range(9), 1)
    assert (table.version(), table.read().count()) == (1, 9)
