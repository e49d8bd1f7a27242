"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuecast.plans import (
    cleaning,
    drift,
    evaluation,
    features,
    listings,
    matching,
    profiling,
    sampling,
    serving,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        cleaning,
        listings,
        matching,
        sampling,
        features,
        profiling,
        drift,
        evaluation,
        serving,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
