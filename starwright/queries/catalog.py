"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.queries import (
    learning,
    preparation,
    profiling,
    quality,
    reports,
    staging,
    streaming,
    warehouse,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules."""
    modules = (
        preparation,
        staging,
        profiling,
        quality,
        warehouse,
        reports,
        streaming,
        learning,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
