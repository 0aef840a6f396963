"""Submit independent Spark actions concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 16


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run actions concurrently, in the caller's job group and context, and return their results.

    If an action fails, its exception is raised only after all actions have finished, so no writes
    are left in flight.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
