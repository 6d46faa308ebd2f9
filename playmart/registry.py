"""Registry of built-in queries. Each takes a SparkSession and a landing directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "maintenance.queries",
    "quality.queries",
    "matching.queries",
    "reports.queries",
    "behaviour.queries",
    "streaming.queries",
    "sketches.queries",
    "discovery.queries",
    "models.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (import_module(f"playmart.{name}") for name in _QUERY_MODULES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
