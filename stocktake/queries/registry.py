"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stocktake.queries import catalog, downloads, migration, reports, sheets, usage

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sheets, downloads, catalog, reports, usage, migration)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
