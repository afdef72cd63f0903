"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that wrap a job run it for all sites and write to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        if not module.__name__.endswith("_sql")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
