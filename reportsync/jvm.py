"""Py4J wrappers for Spark and Hadoop features that have no PySpark API."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_row_bytes(rows: DataFrame) -> int:
    """Return the planner's estimated row size in bytes."""
    return rows._jdf.schema().defaultSize()


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether the optimized plan contains an aggregation, join or window rather than just a scan."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    tree_pattern = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(
        plan.containsPattern(tree_pattern.withName(name))
        for name in ("AGGREGATE", "JOIN", "WINDOW")
    )


def count_without_shuffle(rows: DataFrame) -> int:
    """Count the rows of a scan in a single job. ``DataFrame.count`` needs two jobs and a shuffle."""
    return rows.select()._jdf.queryExecution().toRdd().count()


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = hadoop_path(spark, location)
    fs.mkdirs(path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob pattern. Glob characters in ``folder`` are escaped."""
    fs, path = hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, path = hadoop_path(spark, source)
    if not fs.rename(path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualified(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves identically in Spark's catalog and on every executor."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()
