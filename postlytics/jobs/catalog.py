"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postlytics.jobs import (
    authors,
    cleaning,
    countries,
    hashtags,
    ingest,
    lexicon,
    live,
    maintenance,
    models,
    networks,
    rankings,
    reporting,
    sentiment,
    stages,
    timeline,
)

_MODULES = (
    ingest,
    cleaning,
    rankings,
    sentiment,
    countries,
    reporting,
    stages,
    lexicon,
    hashtags,
    timeline,
    authors,
    maintenance,
    live,
    networks,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(job: Callable[..., DataFrame]) -> str | None:
    """Return the job's DuckDB reference query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
