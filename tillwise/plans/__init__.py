"""Predefined queries over a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or reports also take
an ``output_dir``, which defaults to a scratch directory that lasts for the lifetime of the application.
The ``sql`` directory holds independent SQL implementations that the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "deliverables",
    "loading",
    "customers",
    "insights",
    "dashboards",
    "lifecycle",
    "retention",
    "merchandising",
    "predictions",
    "streams",
    "steps",
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``TOPICS`` modules, keyed by name and in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
