"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotefolio.plans import (
    estimates,
    feeds,
    load_steps,
    loads,
    market,
    model_steps,
    portfolio,
    quality,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loads,
    feeds,
    portfolio,
    quality,
    market,
    estimates,
    streams,
    load_steps,
    model_steps,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
