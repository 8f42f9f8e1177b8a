"""Tests that compare the range-partitioned window operators with Spark's native window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from netcensus.operators.ordering import (
    with_row_number,
    with_running_totals,
    with_previous_row,
)
from tests.support.tables import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def groups(spark):
    """Return rows with one group spanning several partitions, many small groups and a null group."""
    group_expr = "if(id % 4 > 0, 20, nullif(id % 41, 3)) AS g"
    return spark.range(1000).selectExpr(
        "id", group_expr, "id * 37 % 1009 AS at", "id % 9 - 3 AS n"
    )


def test_row_number_matches_native_window(groups):
    order_by = [F.desc("g"), "at"]
    expected_df = groups.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by))
    )
    assert collect_sorted_rows(
        with_row_number(groups, order_by, "rank")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("size", [0, 1])
def test_row_number_with_fewer_rows_than_partitions(spark, size):
    assert (
        collect_sorted_rows(with_row_number(spark.range(size), ["id"], "rank", start=0))
        == [(0, 0)] * size
    )


@pytest.mark.parametrize("within", [[], ["g"]])
def test_running_totals_match_native_window(groups, within):
    expected_df = groups.withColumn(
        "sum", F.sum("n").over(Window.partitionBy(*within).orderBy("at"))
    )
    assert collect_sorted_rows(
        with_running_totals(groups, ["at"], {"sum": F.col("n")}, within)
    ) == collect_sorted_rows(expected_df)


def test_previous_row_matches_native_lag(groups):
    previous_row = F.lag(F.struct("at", "n")).over(
        Window.partitionBy("g").orderBy("at")
    )
    expected_df = groups.withColumn("previous", previous_row)
    assert collect_sorted_rows(
        with_previous_row(groups, ["at"], ["n"], ["g"])
    ) == collect_sorted_rows(expected_df)
