"""Query registry. Each query takes a SparkSession and an input directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingest",
    "marts",
    "plans",
    "forecasting",
    "quality",
    "insights",
    "risk",
    "history",
    "comovement",
    "intraday",
    "streaming",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = importlib.import_module(f"betaline.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
