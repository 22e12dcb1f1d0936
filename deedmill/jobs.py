"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

JOB_PACKAGES = ("deedmill.plans", "deedmill.streaming", "deedmill.models")

_job_registry: dict[str, Job] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function taking ``(spark, data_dir, **options)`` and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
