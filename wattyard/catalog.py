"""Discover the named queries in each package for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "warehouse",
    "delivery",
    "quality",
    "operations",
    "billing",
    "sessions",
    "zones",
    "geo",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Find all public DataFrame-returning functions in the ``queries`` modules, keyed by name."""
    modules = (import_module(f"wattyard.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }
