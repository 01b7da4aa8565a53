"""Predefined jobs for an agency warehouse. Each takes a SparkSession and a folder of input tables.

The jobs apply the library's operators to specific fields, date ranges and funnels. Jobs that write
use their own copy in the session's shared scratch folder and never modify the input tables.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined jobs, keyed by name."""
    subpackages = (
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, subpackages)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
