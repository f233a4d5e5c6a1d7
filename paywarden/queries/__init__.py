"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory is never modified. A query that runs a job gives it a new output directory under
``spark.checkpoint.dir`` and returns what the job wrote there.

Each ``<QUERY>_SQL`` constant holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "features",
    "profiling",
    "sampling",
    "training",
    "evaluation",
    "scoring",
    "streams",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
