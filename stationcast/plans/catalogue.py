"""Discover jobs and look up their SQL reference queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

from stationcast.plans import (
    archive,
    diagnostics,
    exports,
    feed,
    requests,
    scoring,
    startup,
    steps,
    streams,
    training,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    startup,
    exports,
    feed,
    archive,
    training,
    requests,
    scoring,
    diagnostics,
    streams,
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that take `spark` and `tables_dir` and return a DataFrame."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def writes_tables(job: Job) -> bool:
    """Return whether the job has an `output_dir` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def get_sql_statement(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def _is_job(member: object, module: ModuleType) -> bool:
    is_module_function = (
        inspect.isfunction(member) and member.__module__ == module.__name__
    )
    if not is_module_function or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "tables_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"
