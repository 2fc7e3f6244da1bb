"""Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run each action in its own thread and return the results keyed by name.

    The threads inherit the caller's job group and scheduler pool. An exception propagates only
    after all actions have finished, so none is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


class ResourceLimiter:
    """Weighted semaphore that limits the combined resource usage of concurrent actions."""

    def __init__(self) -> None:
        self._used = 0
        self._changed = Condition()

    @contextmanager
    def take(self, amount: int, limit: int) -> Iterator[None]:
        """Reserve ``amount``, blocking until it fits in ``limit``. Oversized requests run alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: self._used == 0 or self._used + amount <= limit
            )
            self._used += amount
        try:
            yield
        finally:
            with self._changed:
                self._used -= amount
                self._changed.notify_all()
