"""Discover the named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import (
    balancing,
    cleaning,
    evaluation,
    features,
    files,
    serving,
    streams,
    training,
)

QUERY_MODULES = (
    files,
    cleaning,
    features,
    balancing,
    training,
    serving,
    evaluation,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
