"""Registry of all queries that run on a directory of study tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prodrome.analysis import queries as analysis
from prodrome.graph import queries as graph
from prodrome.models import queries as models
from prodrome.operators import queries as operators
from prodrome.operators import step_queries as steps
from prodrome.plans import queries as plans
from prodrome.quality import queries as quality
from prodrome.sources import queries as sources
from prodrome.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        sources,
        operators,
        steps,
        quality,
        analysis,
        streaming,
        graph,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
