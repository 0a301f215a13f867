"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitmill.plans import (
    fraud_scoring,
    fraud_training,
    ingest,
    payment_preparation,
    round_trips,
    streams,
    tree_scoring,
    tree_training,
    trip_preparation,
    whole_jobs,
)

_QUERY_MODULES = (
    whole_jobs,
    ingest,
    payment_preparation,
    trip_preparation,
    fraud_training,
    fraud_scoring,
    tree_training,
    tree_scoring,
    round_trips,
    streams,
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
