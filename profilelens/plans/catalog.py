"""Discover predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from profilelens import plans

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's functions whose first parameters are `spark` and `tables`, by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(importlib.import_module(module.name))
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def is_stateful(query: Query) -> bool:
    """Return whether a query takes a `folder` parameter for persisting state or models."""
    return "folder" in inspect.signature(query).parameters
