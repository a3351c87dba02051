"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subtally.plans import (
    accounts,
    audits,
    exploration,
    ingestion,
    layers,
    reporting,
    star_schema,
    streams,
    subscriptions,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    layers,
    reporting,
    exploration,
    audits,
    star_schema,
    subscriptions,
    accounts,
    updates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
