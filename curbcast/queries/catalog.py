"""Discover built-in queries and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbcast.queries import (
    dashboard,
    demand,
    history,
    ingestion,
    monitoring,
    serving,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    demand,
    history,
    training,
    serving,
    monitoring,
    dashboard,
    streams,
)
_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__annotations__ == _QUERY_SIGNATURE
    }


def find_query(name: str) -> Query:
    """Return the named query, or raise a ``ValueError`` listing the available queries."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
