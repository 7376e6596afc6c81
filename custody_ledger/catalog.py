"""Catalog of the library's named queries and the reference SQL available for some of them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "capture",
    "history",
    "loading",
    "plans",
    "reports",
    "linkage",
    "models",
    "streaming",
    "sharing",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = (import_module(f"custody_ledger.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_queries() -> dict[str, str]:
    """Load the reference SQL from each area's ``sql`` directory, keyed by query name.

    The statements run on DuckDB against views named after the tables and favor clarity over scalability.
    The tests compare each query's output with that of its reference SQL.
    """
    sql_dirs = (resources.files(f"custody_ledger.{area}") / "sql" for area in AREAS)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
