"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    # Fact table joins rely on adaptive query execution to split skewed keys across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 16
_SMALL_SPLIT_SIZE = "16m"


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with default ``SETTINGS``, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("flightcase")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input partition size, unless the caller has configured one.

    A default-sized partition can hold ten million rows, too many to sort or hash in one task.
    """
    key = "spark.sql.files.maxPartitionBytes"
    return temporary_settings(
        spark, {} if spark.conf.get(key, None) else {key: _SMALL_SPLIT_SIZE}
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle.

    Results are returned in submission order. Failures are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
