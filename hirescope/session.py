"""SparkSession configuration and concurrent execution of independent actions."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Jobs have more stages than the default codegen cache holds, and streams rerun them each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, opening and listing files is cheap and inputs are small.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process to set permissions on every new file.
    LOCAL_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's SparkSession, using local mode if `local_cores` is set."""
    builder = SparkSession.builder.appName("hirescope").config(map=SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors.

    Results are returned in input order. Exceptions propagate only after all actions have finished.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
    return [future.result() for future in futures]
