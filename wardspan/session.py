"""SparkSession setup for the study jobs, with helpers for concurrency and temporary settings."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed joins even if a downstream stage could have reused their partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The main job alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it.

    The recommended settings only affect performance; results are the same in any session.
    """
    builder = SparkSession.builder.appName("wardspan")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small Spark jobs don't leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first failed step's error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
