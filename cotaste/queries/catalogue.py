"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotaste.queries import (
    evaluation,
    files,
    graph,
    maintenance,
    models,
    recommender,
    serving,
    similarity,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            recommender,
            files,
            serving,
            similarity,
            maintenance,
            streams,
            evaluation,
            graph,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
