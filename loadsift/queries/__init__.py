"""Entry points for all jobs and reports, each taking a Spark session and the input tables directory.

Queries that write output accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Rerunning with the same `output_dir` resumes the earlier work or overwrites its output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loadsift.queries import (
    builds,
    dashboards,
    errors,
    history,
    issues,
    live,
    result_files,
    runs,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (
            runs,
            builds,
            dashboards,
            live,
            result_files,
            errors,
            issues,
            history,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
