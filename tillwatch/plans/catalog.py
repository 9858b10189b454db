"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    cards,
    end_to_end,
    intake,
    layers,
    merchants,
    models,
    profiling,
    quality,
    reports,
    streams,
)

_MODULES = (
    intake,
    streams,
    layers,
    end_to_end,
    quality,
    profiling,
    reports,
    merchants,
    cards,
    models,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
