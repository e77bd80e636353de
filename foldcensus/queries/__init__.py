"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job in
:mod:`foldcensus.plans` to choose the location. A ``<NAME>_SQL`` constant next to a query is an
independent reference implementation in DuckDB SQL, and the tests compare their results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
