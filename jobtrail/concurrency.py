"""Helpers for running independent Spark actions concurrently to improve core utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results. Errors are raised after all actions finish.

    The threads inherit the caller's job group, so stopping a streaming query cancels their jobs too.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply `action` to each item using `run_concurrently`. Intended for a small number of items."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
