"""Registry that maps query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from upkeep.queries import dashboard, jobs, loads, models, quality, reliability, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (models, dashboard, reliability, quality, loads, jobs, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
