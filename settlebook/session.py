"""Create and configure the Spark session, and share it among concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import RLock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. `master` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("settlebook").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for unset session settings. They affect performance, never results."""
    defaults = {
        # Parquet keeps usable minimum and maximum statistics for this encoding, not for INT96.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Split a skewed join even if the downstream aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A small batch may touch hundreds of daily partitions; write its files in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # List partition folders with one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a block.

    A lock serializes these blocks so that no thread restores another thread's temporary values.
    """
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the executors.

    Returns their results in order. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item concurrently."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
