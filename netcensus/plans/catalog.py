"""Catalog of the available jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from netcensus.plans import (
    areas,
    comparison,
    forecasts,
    geography,
    ingest,
    market,
    quality,
    streams,
    world,
)

_JOB_MODULES = (
    ingest,
    comparison,
    areas,
    market,
    geography,
    forecasts,
    quality,
    world,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name, in module order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
