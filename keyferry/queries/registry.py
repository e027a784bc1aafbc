"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keyferry.queries import (
    copying,
    migration,
    monitoring,
    reconcile,
    replay,
    streams,
    writes,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (migration, copying, replay, reconcile, writes, monitoring, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
