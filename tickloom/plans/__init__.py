"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries that write tables use a new scratch warehouse and return the data they read back. Where a
result can be expressed in SQL, a constant next to the query holds the equivalent DuckDB SQL, over
views named after the datasets. The tests compare each query against its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "feed",
    "topics",
    "ingest",
    "candles",
    "streams",
    "market",
    "indicators",
    "monitoring",
    "models",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions defined in the ``AREAS`` modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
