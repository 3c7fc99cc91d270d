"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import (
    conversion,
    enrichment,
    estimates,
    loading,
    maintenance,
    primitives,
    quality,
    reporting,
    streams,
    synthetic,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    enrichment,
    conversion,
    words,
    maintenance,
    quality,
    reporting,
    streams,
    estimates,
    synthetic,
    primitives,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name, in definition order."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
