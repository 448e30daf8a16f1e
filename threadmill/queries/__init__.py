"""Expose every job and report as a function of ``(spark, data_dir)`` over a folder of input tables.

Queries that write output use a new scratch folder, which lasts until the application ends; call the jobs in
:mod:`threadmill.plans` and :mod:`threadmill.streaming` to choose the output path. Where a result can be specified
exactly, the query is followed by a constant with the equivalent DuckDB SQL, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all modules in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
