"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourmill.plans import (
    audits,
    batches,
    estimates,
    loads,
    marts,
    payloads,
    reports,
    schedules,
    streams,
    transfers,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    marts,
    payloads,
    batches,
    schedules,
    audits,
    reports,
    estimates,
    transfers,
    upkeep,
    streams,
)


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
