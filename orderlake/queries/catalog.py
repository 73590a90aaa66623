"""Registry of built-in queries: the public functions of the query modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import (
    analysis,
    audits,
    dashboard,
    gold,
    predictions,
    silver,
    streams,
    updates,
    workbooks,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        silver,
        workbooks,
        gold,
        audits,
        dashboard,
        analysis,
        updates,
        streams,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
