"""Registry of built-in queries by name. Each takes a session and the input data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringup.audits import queries as audits
from ringup.jobs import queries as jobs
from ringup.linking import queries as linking
from ringup.models import queries as models
from ringup.operators import queries as preparation
from ringup.plans import queries as matching
from ringup.plans import trace
from ringup.reports import queries as reports
from ringup.sources import queries as sources
from ringup.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        matching,
        sources,
        preparation,
        trace,
        jobs,
        streams,
        reports,
        audits,
        linking,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
