"""Run independent Spark actions concurrently to improve core utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` in threads and return their results in order.

    Each thread inherits the caller's job group and scratch scope.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(wrap_target(copy_context().run), action) for action in actions
        ]
        return [future.result() for future in futures]
