"""Registry of built-in queries by name. Each query takes a Spark session and a dataset folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corkboard.audience import queries as audience
from corkboard.feed import queries as feed
from corkboard.jobs import queries as jobs
from corkboard.learning import queries as learning
from corkboard.plans import queries as plans
from corkboard.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (jobs, plans, audience, feed, streaming, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
