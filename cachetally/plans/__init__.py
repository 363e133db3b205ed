"""Predefined plans: each takes a SparkSession and a data folder, and returns a DataFrame.

A data folder contains the tables listed in `cachetally.sources.datasets`. Plans treat it as
read-only. Plans that run a job write to their own scratch tables and return the job's output.

Where a plan's result can be expressed in SQL, the adjacent `<NAME>_SQL` constant holds a DuckDB
reference query, written for clarity rather than scale. The tests compare the two results.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans (the public functions of this package's modules), keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: plan
        for module in modules
        for name, plan in getmembers(module, isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
