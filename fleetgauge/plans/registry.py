"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans import (
    availability,
    hosts,
    replication,
    retention,
    storage,
    transactions,
    waits,
)

_MODULES = (
    availability,
    hosts,
    replication,
    retention,
    storage,
    transactions,
    waits,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
