"""Registry of all batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.plans import (
    catalogue,
    end_to_end,
    evaluation,
    factorisation,
    ingest,
    item_neighbourhood,
    preparation,
    profiling,
    refresh,
    serving,
    sessions,
    user_neighbourhood,
)
from matinee.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    preparation,
    profiling,
    catalogue,
    item_neighbourhood,
    user_neighbourhood,
    factorisation,
    evaluation,
    serving,
    sessions,
    refresh,
    end_to_end,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
