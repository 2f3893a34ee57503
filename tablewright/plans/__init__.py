"""Spark jobs that read tables from a data directory, compose library components and return a DataFrame.

A job is a function that takes `(spark, data_dir)`. Jobs that also write reports, tables or models take an
optional `output_dir`. Where a job can be expressed in plain SQL, `sql/<job>.sql` contains the equivalent
DuckDB query, and the tests validate the job's result against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files


def all_jobs() -> dict[str, Callable]:
    """Return all job functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql(job_name: str) -> str:
    """Return the SQL query that computes the same result as the given job."""
    return (
        files(__name__).joinpath("sql", f"{job_name}.sql").read_text(encoding="utf-8")
    )
