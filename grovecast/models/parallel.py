"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Number of models fitted, and therefore held in memory, at once. Does not affect results.
PARALLELISM = 8


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Apply ``func`` to the items on up to ``parallelism`` threads and return results in order.

    Threads inherit the caller's job group and tags. A failure cancels any pending items.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        # Wrap the function per item so each gets its own copy of the Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
