"""Discover queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outfall.plans import audit, combined, costs, detection, features, response, traffic

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (costs, traffic, combined, features, detection, response, audit)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against the raw tables in ``data_dir``."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query called {name!r}. Choose from: {', '.join(queries)}"
        )
    return queries[name](spark, data_dir)
