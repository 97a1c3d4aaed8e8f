"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rampwise.plans import (
    destinations,
    drivers,
    estimates,
    features,
    jobs,
    maintenance,
    models,
    network,
    operations,
    quality,
    rollups,
    scores,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    rollups,
    features,
    scores,
    operations,
    destinations,
    drivers,
    network,
    estimates,
    models,
    maintenance,
    jobs,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
