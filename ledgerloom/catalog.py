"""Catalog of filing and financial-statement jobs, keyed by name.

A job is a function `run_<name>(spark, data_dir, ...)` defined in the same module as the
transformation it runs.
"""

from __future__ import annotations

import importlib
import inspect
import itertools
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PREFIX = "run_"
_PACKAGES = (
    "audits",
    "ingest",
    "models",
    "normalize",
    "peers",
    "periods",
    "plans",
    "reports",
    "streaming",
    "tags",
    "warehouse",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    package_paths = {
        name: importlib.import_module(f"ledgerloom.{name}").__path__
        for name in _PACKAGES
    }
    for module_info in itertools.chain.from_iterable(
        pkgutil.iter_modules(path, f"ledgerloom.{name}.")
        for name, path in package_paths.items()
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(_JOB_PREFIX) and function.__module__ == module_info.name:
                jobs[name.removeprefix(_JOB_PREFIX)] = function
    return jobs


def get_job_package(job: Job) -> str:
    return job.__module__.split(".")[1]


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
