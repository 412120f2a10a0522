"""Named queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Queries that write output use a scratch folder; the underlying jobs accept any output folder.
If a query can be expressed in SQL, the adjacent `<NAME>_SQL` constant holds its DuckDB equivalent, and the
tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
