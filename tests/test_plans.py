"""Tests for physical query plans. Jobs with a SQL definition are also checked in `test_definitions`."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from netcensus.plans.inputs import InputTables
from tests.support.plans import UNSCALABLE_OPERATORS, executed_operators


def test_detects_nested_loop_join_inside_checkpoint(spark):
    with executed_operators(spark) as operators:
        spark.sql(
            "SELECT a.id FROM range(3) a JOIN range(3) b ON a.id < b.id"
        ).checkpoint()
    assert operators & UNSCALABLE_OPERATORS


def test_detects_row_at_a_time_udf_with_arrow_enabled(spark):
    with executed_operators(spark) as operators:
        spark.range(3).select(F.udf(abs, "long", useArrow=True)("id")).collect()
    assert operators & UNSCALABLE_OPERATORS


@pytest.mark.parametrize("table", [InputTables.networks, InputTables.tracks])
def test_spatial_join_of_large_dumps_uses_one_shuffle(
    spark, sample_dir, configure, capsys, table
):
    configure({"spark.sql.files.maxPartitionBytes": 100_000})
    table(InputTables(spark, sample_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        plan.count("ReadSchema: struct<id:bigint,bssid:string,lat:string,lon:string>")
        == 3
    )
