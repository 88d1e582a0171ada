"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that run a job or a stream write to a new directory under ``spark.checkpoint.dir``, then read
back and return the output. The ``*_sql`` modules provide DuckDB SQL equivalents of some queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "ranking",
    "chart_history",
    "catalog",
    "enrichment",
    "transcription",
    "text",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in ``AREAS`` order."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
