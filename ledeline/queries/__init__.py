"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Site configuration is read from the folder's ``site.json``, if present. Job output is written to a new scratch path
in the shared folder; to choose the output path, call the job directly or use the CLI.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledeline.queries import harvest, labels, pages, steps, storage, studies


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (harvest, pages, labels, storage, studies, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
