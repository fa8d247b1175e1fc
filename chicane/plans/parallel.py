"""Submit independent Spark actions concurrently, so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

_MAX_CONCURRENCY = 8


def run_parallel(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        # Each thread needs its own copy of the caller's job properties and context.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_parallel(
    spark: SparkSession, names: Collection[Name], action: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Apply ``action`` to each name with :func:`run_parallel` and return the results by name."""
    return dict(
        zip(names, run_parallel(spark, *(partial(action, name) for name in names)))
    )
