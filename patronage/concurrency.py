"""Run independent Spark actions concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    *,
    at_once: int = 4,
) -> list[Result]:
    """Apply ``action`` to ``items`` in a thread pool and return the results in input order.

    All items are attempted before an error is raised. Threads inherit the caller's job group and scratch scope,
    so cancellation and cleanup also apply to them.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
