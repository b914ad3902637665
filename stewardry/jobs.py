"""Registry of all jobs and reports, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stewardry.plans import (
    changes,
    checks,
    dashboard,
    ingest,
    insights,
    models,
    questions,
    refresh,
)
from stewardry.streaming import edit_feed, uploads

Job = Callable[..., DataFrame]

MODULES = (
    refresh,
    ingest,
    changes,
    uploads,
    edit_feed,
    checks,
    dashboard,
    questions,
    insights,
    models,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find public functions defined in `module` that take `spark` first and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and function.__annotations__["return"] == "DataFrame"
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
