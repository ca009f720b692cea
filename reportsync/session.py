"""Spark session helpers."""

from __future__ import annotations

import contextvars
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode: skip checksum files and avoid launching Spark jobs just to list local directories.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Cluster mode: store streaming state on disk instead of on the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

MAX_CONCURRENT_ACTIONS = 8

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_METHOD_BYTES = 8000

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("reportsync")
    if master:
        builder = builder.master(master)
    deployment_settings = (
        LOCAL_SETTINGS if master and master.startswith("local") else CLUSTER_SETTINGS
    )
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **deployment_settings, **(settings or {})}
    ).getOrCreate()


def configure_codegen_limit(spark: SparkSession) -> None:
    """Limit whole-stage codegen to methods the JVM can JIT-compile, unless a limit is already configured.

    A few operators over a record with dozens of cells can exceed the limit. This does not affect results.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD_BYTES)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a block and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small tables do not leave the cluster idle.

    All actions run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, action: Callable[[], T]
) -> Iterator[Callable[[], T]]:
    """Run an action in a background thread and yield a function that waits for its result or raises its error.

    The action runs to completion even if the ``with`` block fails.
    """
    with ThreadPoolExecutor(1) as pool:
        future = _submit(spark, pool, action)
        yield future.result
    future.result()


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], T]
) -> Future[T]:
    """Submit an action with its own copy of the thread-local properties Spark uses to track the running query."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(action)
    )
