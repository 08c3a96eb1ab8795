"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run the actions in a thread pool and return their results in input order.

    Their Spark jobs inherit the caller's job group, so they are cancelled with it. If an action
    fails, its exception is raised only after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
