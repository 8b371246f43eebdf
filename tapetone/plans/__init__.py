"""Named queries: each takes a SparkSession and an input directory and returns a DataFrame.

The input directory is read-only. A query that runs a job gives it a new output location under
the shared ``spark.checkpoint.dir`` directory and returns the job's output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapetone.plans import (
    analysis,
    features,
    headlines,
    prediction,
    streams,
    training,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    modules = (features, headlines, analysis, prediction, training, upkeep, streams)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
