"""Tests that each job with a SQL definition returns the same result as that definition."""

from __future__ import annotations

from concurrent.futures import Future
from typing import NamedTuple

import pytest

from netcensus.plans.catalog import all_jobs
from netcensus.plans.sql import list_definitions, build_query
from tests.support.settings import LARGE_SCALE_CONF
from tests.support.tables import assert_tables_equal, query_definition, run_query

JOBS = {name: job for name, job in all_jobs().items() if name in list_definitions()}
SCENARIOS = {
    "odd_rows": ("town_dir", {}),
    "odd_rows_as_if_large": ("town_dir", LARGE_SCALE_CONF),
    "no_rows": ("deserted_dir", {}),
    "sample": ("sample_dir", {}),
}


class JobResult(NamedTuple):
    data_dir: str
    results: dict[str, Future]
    operators: set[str]


def test_build_query_returns_self_contained_sql(town_dir):
    name = "vendor_territories"
    assert_tables_equal(
        run_query(town_dir, build_query(name)), query_definition(town_dir, name)
    )
