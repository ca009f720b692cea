"""Per-run log tables for job status, audit records and rejected input."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reportsync.functions.literals import small_frame
from reportsync.functions.times import timestamp_literal
from reportsync.sources.warehouse import Table, Warehouse

log = logging.getLogger("reportsync")

STATUS_TABLE = "job_status"

_RUN_KEY_TIME_FORMAT = "%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class Run:
    """A job run, identified by job name and timestamp. ``part`` distinguishes runs that share both.

    If ``clocked`` is false, the key omits the timestamp, so a later rerun with the same ``part`` is the same run.
    """

    job: str
    at: datetime
    part: str = ""
    clocked: bool = True

    @classmethod
    def unique(cls, job: str, at: datetime) -> Run:
        """Create a run with a random key suffix, so it is never treated as a rerun."""
        return cls(job, at, uuid.uuid4().hex[:12])

    @classmethod
    def from_key(cls, key: str) -> Run:
        job, at, *part = key.split("-", 2)
        return cls(job, datetime.strptime(at, _RUN_KEY_TIME_FORMAT), *part)

    @property
    def key(self) -> str:
        return "-".join(
            filter(
                None,
                [
                    self.job,
                    self.clocked and self.at.strftime(_RUN_KEY_TIME_FORMAT),
                    self.part,
                ],
            )
        )


def run_time() -> Column:
    """Extract the timestamp from ``run_key``. Filtering on it enables partition pruning on log tables."""
    return F.to_timestamp_ntz(
        F.split_part("run_key", F.lit("-"), F.lit(2)), F.lit("yyyyMMdd'T'HHmmss")
    )


def get_log_table(warehouse: Warehouse, name: str) -> Table | None:
    """Return a log table covering all runs, or None if no run has written to it yet."""
    schema = warehouse.stored_schema(name)
    return None if schema is None else Table(warehouse, name, schema, "run_key")


def list_logged_runs(warehouse: Warehouse, name: str) -> list[Run]:
    """List the runs that have rows in a log table, oldest first. All run keys must include a timestamp."""
    table = get_log_table(warehouse, name)
    return sorted(
        map(Run.from_key, table.partitions() if table else []),
        key=lambda run: (run.at, run.key),
    )


@dataclass(frozen=True)
class Journal:
    """Reads and writes one run's partition of each log table. A rerun overwrites that partition."""

    warehouse: Warehouse
    run: Run

    def write(self, name: str, df: DataFrame, bulky: bool = False) -> DataFrame:
        """Write rows with the run's job name and timestamp, and return them read back from storage."""
        log_df = df.withColumns(
            {"run_job": F.lit(self.run.job), "run_at": timestamp_literal(self.run.at)}
        )
        schema = StructType([*log_df.schema, StructField("run_key", StringType())])
        table = Table(self.warehouse, name, schema, "run_key", bulky=bulky)
        table.overwrite_partition(self.run.key, log_df)
        return table.read([self.run.key]).select(*df.columns)

    def read(self, name: str) -> DataFrame | None:
        """Return this run's rows from a log table, or None if there are none."""
        table = get_log_table(self.warehouse, name)
        if table is None or self.run.key not in table.partitions():
            return None
        return table.read([self.run.key]).drop("run_job", "run_at", "run_key")

    def write_once(
        self, name: str, compute: Callable[[], DataFrame], bulky: bool = False
    ) -> DataFrame:
        """Return the rows logged by a previous attempt of this run, or else write and return ``compute()``.

        Jobs use this as a write-ahead log: after a crash, planned changes may no longer be derivable from the tables.
        """
        existing_df = self.read(name)
        return (
            self.write(name, compute(), bulky) if existing_df is None else existing_df
        )

    def status(
        self,
        state: str,
        cinemas: DataFrame | None = None,
        deleted_rows: int | None = None,
    ) -> None:
        """Record the run's state as one row for the whole job, or one row per cinema if ``cinemas`` is given."""
        detail = "" if deleted_rows is None else f", {deleted_rows} records deleted"
        log.info("%s at %s: %s%s", self.run.job, self.run.at, state, detail)
        if cinemas is None:
            cinemas = small_frame(self.warehouse.spark, [[None]], "cinema_id bigint")
        status_df = cinemas.select(
            "cinema_id",
            F.lit(state).alias("state"),
            F.lit(deleted_rows).cast("bigint").alias("deleted_rows"),
            F.current_timestamp().alias("written_at"),
        )
        self.write(STATUS_TABLE, status_df)
