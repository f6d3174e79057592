"""Submit independent Spark jobs concurrently so that short jobs do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply ``action`` to each item on up to ``max_workers`` threads, preserving input order.

    The jobs inherit the caller's job group and scheduler pool, so cancelling the caller cancels
    them too. On failure, items that have not started are cancelled and the error is re-raised.
    """
    items = list(items)
    if max_workers <= 1 or len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(max_workers, len(items))) as pool:
        # Each call needs its own copy of the local properties, as Spark mutates them while it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
