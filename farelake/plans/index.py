"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import (
    demand,
    feed,
    flow,
    gold,
    history,
    ingest,
    loading,
    predictions,
    quality,
    routes,
    silver,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order, from upstream to downstream.
JOB_MODULES = (
    loading,
    ingest,
    quality,
    silver,
    gold,
    history,
    feed,
    flow,
    upkeep,
    demand,
    routes,
    predictions,
)


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
