"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from netcensus import build_session
from tests.support import odd_town, plans
from tests.support.settings import LARGE_SCALE_CONF, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(plans.EXCLUDED_EVENTS),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Use four cores and retry a failed task once.
    return build_session("local[4,2]", conf)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_large(configure):
    """Force small tables through the code paths used for large tables."""
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of about 40,000 dump rows with the full registry and census map."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a 10x larger sample, big enough to evaluate models on held-out rows."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory) -> str:
    """Write a small synthetic town dataset covering edge cases and return its path."""
    return odd_town.write(tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="session")
def deserted_dir(tmp_path_factory) -> str:
    """Write the synthetic town dataset with empty dump and report tables and return its path."""
    empty_tables = ("wifi_2017", "wifi_2018", "wifi_2019", "wifi_updates", "dump_lines")
    return odd_town.write(
        tmp_path_factory.mktemp("deserted"), **dict.fromkeys(empty_tables, ())
    )


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
