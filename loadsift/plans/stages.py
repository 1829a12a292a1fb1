"""Concurrent execution of a job's independent stages, so that no stage blocks or fails another."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class StagesFailed(RuntimeError):
    """Raised when one or more stages fail. All other stages have completed; rerun the job to finish the remaining work."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(f"Failed stages: {', '.join(failures)}")
        self.failures = dict(failures)


def run_stages[Result](
    spark: SparkSession, stages: Mapping[str, Callable[[], Result]]
) -> list[Result]:
    """Run the stages concurrently and return their results. `StagesFailed` is raised only after all have finished."""
    with ThreadPoolExecutor(len(stages)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(stage))
            for name, stage in stages.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in failures.items():
        log.error("Stage %r failed", name, exc_info=error)
    if failures:
        raise StagesFailed(failures) from next(iter(failures.values()))
    return [future.result() for future in futures.values()]
