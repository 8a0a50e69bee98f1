"""Catalog of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickflow.plans import (
    dashboard,
    indicators,
    ingest,
    models,
    processing,
    signals,
    storage,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            processing,
            storage,
            signals,
            indicators,
            dashboard,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
