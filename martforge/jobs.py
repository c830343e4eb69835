"""The catalogue of jobs that run on a folder of tables: every package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "migration",
    "reconcile",
    "history",
    "maintenance",
    "analytics",
    "identity",
    "learning",
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Each job by name. All take a session and a data folder; any further setting is optional."""
    modules = (import_module(f"martforge.{area}.queries") for area in JOB_PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
