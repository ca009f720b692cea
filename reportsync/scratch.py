"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reportsync.errors import InvalidConfiguration
from reportsync.jvm import hadoop_path

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet reads batches of thousands of rows, but never across row groups, so small row groups prevent
# megabyte-sized rows from exhausting task memory. Check the size after every row: by default, the writer
# can estimate from a small first row that thousands more will fit and buffer them without checking.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise InvalidConfiguration(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reportsync-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    scratch_path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"

    def cleanup() -> None:
        filesystem, path = hadoop_path(spark, scratch_path)
        filesystem.delete(path, True)

    register_cleanup(cleanup)
    return scratch_path


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing :func:`scratch_scope` exits. No-op outside a scope."""
    if (scope := _current_scope.get()) is not None:
        scope.callback(callback)


def parquet_options(
    bulky: bool = False, unsearched: Iterable[str] = ()
) -> dict[str, object]:
    """Build Parquet writer options. ``unsearched`` columns skip statistics, which cost two comparisons per value."""
    options = {
        f"parquet.column.statistics.enabled#{name}": "false" for name in unsearched
    }
    if options:
        options["parquet.size.statistics.enabled"] = "false"
    return (LARGE_ROW_PARQUET_OPTIONS if bulky else {}) | options


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    bulky: bool = False,
    unsearched: Iterable[str] = (),
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, so they are computed only once.

    Besides truncating lineage, this enables downstream column pruning and gives the planner the actual
    result size, so it is broadcast exactly when it is small. Set ``bulky`` for rows that contain entire files.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.options(**parquet_options(bulky, unsearched)).partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write: Callable[[DataFrame], T], rows: DataFrame, **metrics: Column
) -> tuple[T, dict]:
    """Return the result of ``write(rows)`` and the metrics observed during the write, avoiding a second job."""
    observation = Observation()
    result = write(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    Use one scope per job in a long-running application. DataFrames built inside it must not be used after exit.
    """
    with ExitStack() as scope:
        token = _current_scope.set(scope)
        try:
            yield
        finally:
            _current_scope.reset(token)
