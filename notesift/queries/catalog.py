"""Discovery and lookup of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import notesift.queries

QueryFn = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, QueryFn]:
    """Return this package's public functions that take `spark` and `data_dir`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        notesift.queries.__path__, "notesift.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_query_sql(query: QueryFn) -> str | None:
    """Return the query's equivalent SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
