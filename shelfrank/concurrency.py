"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Task = TypeVar("Task")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    at_once: int = 4,
) -> list[Result]:
    """Apply ``func`` to each task in a thread pool and return the results in input order.

    Concurrent jobs use the cores that a single job leaves idle between stages. They inherit the caller's job group
    and scratch scope. A failure cancels the tasks that haven't started.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func), t)
            for t in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs with :func:`map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs, at_once=len(jobs))
