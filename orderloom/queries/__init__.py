"""Query entry points that run the jobs and reports on a directory of exported datasets.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` is the source directory described in
``orderloom.sources.datasets``, and returns a DataFrame. Queries that write data use a new scratch
directory, timestamp rows with the nightly clock, and do not modify their input.

The ``*_SQL`` constant next to a query is the equivalent DuckDB SQL, used as a reference in tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_TOPICS = (
    "landing",
    "cleaning",
    "runs",
    "sales",
    "diagnostics",
    "history",
    "transactions",
    "upkeep",
    "streams",
    "estimates",
    "models",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by function name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in _TOPICS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
