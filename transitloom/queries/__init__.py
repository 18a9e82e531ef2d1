"""Predefined queries over a folder of stored tables; see `transitloom.sources.tables` for its layout.

Each query takes a SparkSession and the data folder, and returns a DataFrame. Date-dependent queries take
the date as a third argument. Queries that write output use a new folder in shared scratch storage and
return the data read back from it.
"""

from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

DEFAULT_RUN_DATE = date(2026, 10, 26)

_QUERY_MODULES = (
    "runs",
    "catalog",
    "archives",
    "lines",
    "timetable",
    "quality",
    "supply",
    "network",
    "estimates",
)


def find_query(name: str) -> Callable[..., DataFrame]:
    """Look up a query function by name across all query modules."""
    for module_name in (f"{__name__}.{module}" for module in _QUERY_MODULES):
        query = getattr(import_module(module_name), name, None)
        if getattr(query, "__module__", None) == module_name and not name.startswith(
            "_"
        ):
            return query
    raise LookupError(f"There is no query named {name}.")
