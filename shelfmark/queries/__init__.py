"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write tables or an index use a new scratch folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide DuckDB equivalents for the queries that can be expressed in SQL.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in this package's modules that return a DataFrame, keyed by name."""
    modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }
