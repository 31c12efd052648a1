"""Concurrent execution of independent Spark actions or file operations."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfwise.session import job_settings

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small tables do not underuse the cluster.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    with job_settings(spark), ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item so each call gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in input order."""
    return parallel_map(spark, call, actions)
