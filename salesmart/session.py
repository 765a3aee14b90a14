"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Lets a task write accepted and quarantined rows without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to the launcher's value."""
    builder = SparkSession.builder.appName("salesmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


class MemoryBudget:
    """A weighted semaphore that caps the total memory reserved by concurrent jobs at `size`."""

    def __init__(self, size: int):
        self._size = self._free = size
        self._released = threading.Condition()

    @contextmanager
    def holding(self, amount: int) -> Iterator[None]:
        """Block until `amount` is free and reserve it until exit. An oversized job runs alone."""
        amount = min(amount, self._size)
        with self._released:
            self._released.wait_for(lambda: self._free >= amount)
            self._free -= amount
        try:
            yield
        finally:
            with self._released:
                self._free += amount
                self._released.notify_all()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run `job` for each item in a thread pool and return the results in input order.

    This keeps a job that underutilizes the cluster from blocking the others. The jobs inherit
    the caller's job group and scheduler pool, so they can be cancelled together.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
