"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratecraft.plans import (
    evaluation,
    ingestion,
    models,
    prediction,
    quality,
    recommendation,
    statistics,
    streams,
    structure,
)

QUERY_MODULES = (
    ingestion,
    quality,
    statistics,
    prediction,
    evaluation,
    recommendation,
    models,
    structure,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function with its one-line description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function defined in the query modules, keyed by name."""
    return {
        name: Query(
            function, function.__doc__, getattr(module, f"{name.upper()}_SQL", None)
        )
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
