"""Predefined queries that take a session and a directory of landed tables and return a DataFrame.

Queries that modify tables use their own warehouse in the shared checkpoint directory, leaving the
landed tables unchanged. Where a query can be expressed in plain SQL, reference SQL (for DuckDB,
over views named after the tables) is defined next to it, and the tests compare their results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's queries by name: public functions taking `spark, data_dir` first."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
