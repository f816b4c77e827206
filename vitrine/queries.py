"""The ready-made queries of all packages. Each is a function of a session and a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "models",
    "load",
    "ingest",
    "quality",
    "analytics",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's `queries` module, by name."""
    modules = [import_module(f"vitrine.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
