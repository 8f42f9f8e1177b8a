"""Helpers for comparing tables and running the SQL definitions on a data directory in DuckDB."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netcensus.plans.sql import resolve_dependencies, read_statement

Table = DataFrame | pa.Table


def run_query(data_dir: str, query: str) -> pa.Table:
    """Query the tables in `data_dir` and the SQL definitions, materializing each definition once."""
    connection = _get_connection(data_dir)
    for name in resolve_dependencies(query):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {name} AS {read_statement(name)}"
        )
    return connection.sql(query).to_arrow_table()


def query_definition(data_dir: str, name: str) -> pa.Table:
    """Return the result of the SQL definition `name` for the tables in `data_dir`."""
    return run_query(data_dir, f"SELECT * FROM {name}")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual: Table, expected: Table, slack: float = 0) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9 and an absolute tolerance of `slack`.
    """
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names, actual.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=slack, err_msg=name
            )
        else:
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert (
                not mismatches
            ), f"{name} differs on {len(mismatches)} rows, such as {mismatches[0]}"


def _sort_table(table: Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection
