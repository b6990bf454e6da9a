"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edpulse.queries import (
    activity,
    journal,
    layers,
    linkage,
    occupancy,
    patients,
    predictions,
    quality,
    staff,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    layers,
    journal,
    linkage,
    patients,
    activity,
    occupancy,
    staff,
    quality,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
