"""Discover the predefined jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallwise.plans import (
    cleaning,
    forecasts,
    ingest,
    insights,
    maps,
    quality,
    reports,
    reviews,
    sales,
)

_JOB_MODULES = (
    ingest,
    quality,
    cleaning,
    sales,
    reports,
    insights,
    maps,
    reviews,
    forecasts,
)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public jobs whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
