"""Built-in queries. Each takes a SparkSession and a folder of landing tables, and returns a DataFrame.

Queries that write tables use an isolated warehouse in scratch space. Where a result can be expressed in
plain SQL, a ``.sql`` file next to the query provides the reference implementation that tests compare against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of each subpackage."""
    packages = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: query
        for package in packages
        for name, query in public_functions(package).items()
    }


def public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__ and name[0] != "_"
    }
