"""Spark session setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

# Runtime SQL settings that the jobs rely on in every session.
SQL_SETTINGS = {
    # Split skewed join keys even when the next step groups by the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that a skewed partition rarely reaches the default of 5x the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The default encoding has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Valid JSON may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A sync cycle generates more classes than the default cache holds, and would recompile them on every poll.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("reelsync").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply ``SQL_SETTINGS`` and ``extra_settings`` without overriding values already set on the session."""
    for key, value in {**SQL_SETTINGS, **(extra_settings or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def register_pickle_by_value() -> None:
    """Pickle this package's code by value, so it does not have to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def run_concurrently(
    spark: SparkSession, func: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run ``func`` on the items concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
