"""Queue each job's changes in an outbox, so that hosted tables can be synced incrementally instead of in full."""

from __future__ import annotations

import hashlib
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.literals import small_frame
from reportsync.operators.batching import InsertOrder, build_change_batches
from reportsync.operators.changes import union_with_missing_columns
from reportsync.operators.selection import HOSTED_TABLE_KEY, RECORD_KEY
from reportsync.periods import Period, yesterday
from reportsync.plans import append, refresh
from reportsync.plans.loading import get_known_cinemas, plan_periods, build_scope_filter
from reportsync.plans.timetable import needed_between
from reportsync.scratch import materialize, write_with_metrics, scratch_scope
from reportsync.sources.exports import ExportArchive, requested_as_of
from reportsync.sources.journal import Journal, Run, list_logged_runs
from reportsync.sources.outbox import CANCEL, FIRST_DELIVERY, Outbox
from reportsync.sources.records import (
    RecordChange,
    HostedTableRegistry,
    RecordTable,
    table_name,
    with_lineage_columns,
)
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import TICKETS, ReportSpec

FINISHED_JOBS_TABLE = "queued_jobs"
JOB_ARGUMENTS_TABLE = "job_arguments"


@dataclass(frozen=True)
class _PreparedJob:
    """A job that is ready to run, with a filter for the requests it may load and the insert order of its new records."""

    scope: Column
    perform: Callable[[Warehouse, ExportArchive], object]
    order: InsertOrder | None = None


def _wrap_scheduled_job(
    job: Callable[[Warehouse, ExportArchive, datetime], object],
) -> Callable[..., _PreparedJob]:
    return lambda archive, run: _PreparedJob(
        needed_between(run.at, run.at), partial(job, now=run.at)
    )


def _expire_tickets(
    warehouse: Warehouse, archive: ExportArchive, now: datetime
) -> None:
    refresh.expire_rows(warehouse, now.date(), spec=archive.spec(TICKETS.category))


def _prepare_backfill(archive: ExportArchive, run: Run) -> _PreparedJob:
    plan = [
        request
        for requests in append.build_backfill_plan(
            archive.specs, run.at.date()
        ).values()
        for request in requests
    ]
    return _PreparedJob(
        build_scope_filter(plan) & requested_as_of(run.at),
        partial(append.backfill, now=run.at),
    )


def _prepare_load_periods(
    archive: ExportArchive,
    run: Run,
    label: str,
    run_ids: Sequence[int] = (),
    run_kind: str | None = None,
) -> _PreparedJob:
    scope = F.col("run_id").isin(*run_ids) | (F.col("run_kind") == run_kind)
    load = partial(
        append.load_requests,
        requests=archive.requests.filter(scope),
        label=label,
        now=run.at,
        run=run,
    )
    return _PreparedJob(scope, load, InsertOrder(section="run_id", rank="position"))


def _prepare_upload_periods(
    archive: ExportArchive, run: Run, category: str, label: str, periods: Sequence[str]
) -> _PreparedJob:
    parsed_periods = [Period.parse(text) for text in periods]

    def upload(warehouse: Warehouse, assessed_archive: ExportArchive) -> None:
        cinemas_df = get_known_cinemas(warehouse, assessed_archive)
        append.upload_periods(
            warehouse,
            assessed_archive,
            cinemas_df,
            category,
            parsed_periods,
            label,
            run.at,
            run=run,
        )

    scope = build_scope_filter(
        plan_periods(archive.spec(category), parsed_periods)
    ) & requested_as_of(run.at)
    return _PreparedJob(scope, upload, InsertOrder(rank="position"))


def _prepare_slide_window(
    archive: ExportArchive, run: Run, category: str, label: str
) -> _PreparedJob:
    scope = build_scope_filter(
        plan_periods(archive.spec(category), [yesterday(run.at.date())])
    ) & requested_as_of(run.at)
    return _PreparedJob(
        scope,
        partial(
            refresh.slide_window, category=category, label=label, now=run.at, run=run
        ),
    )


SYNC_JOBS = {
    "append_yesterday": _wrap_scheduled_job(append.append_yesterday),
    "refresh_schedule": _wrap_scheduled_job(refresh.refresh_schedule),
    "expire_rows": _wrap_scheduled_job(_expire_tickets),
    "refresh_open_day": _wrap_scheduled_job(refresh.refresh_open_day),
}
LOAD_JOBS = {
    "backfill_all": _prepare_backfill,
    "load_periods": _prepare_load_periods,
    "upload_periods": _prepare_upload_periods,
    "slide_window": _prepare_slide_window,
}
JOBS = SYNC_JOBS | LOAD_JOBS


def run_and_queue(
    warehouse: Warehouse,
    archive: ExportArchive,
    job: str,
    now: datetime,
    *,
    create_tables: bool = True,
    **job_args,
) -> None:
    """Run one of :data:`JOBS`, queueing its table creations, deletes and inserts before it modifies a table.

    ``load_periods`` takes a ``label`` and ``run_ids`` or a ``run_kind``; ``upload_periods`` a ``category``, a
    ``label`` and ``periods``; ``slide_window`` a ``category`` and a ``label``. Disable ``create_tables`` for a
    gateway that creates missing tables automatically.

    Any job that was interrupted after queueing changes is resumed first, with its original run time, arguments
    and exports. As a result, each change is queued exactly once, regardless of when the restart happens.
    Repeating a completed call is a no-op.
    """
    _validate_job(job, job_args)
    outbox_names = (table_name(spec, "outbox") for spec in archive.specs.values())
    started_runs = dict.fromkeys(
        run
        for name in outbox_names
        for run in list_logged_runs(warehouse, name)
        if run.job in JOBS
    )
    finished_runs = set(list_logged_runs(warehouse, FINISHED_JOBS_TABLE))
    args_json = json.dumps(job_args, sort_keys=True)
    current_run = Run(
        job,
        now.replace(microsecond=0),
        hashlib.sha256(args_json.encode()).hexdigest()[:12] if job_args else "",
    )
    for run, run_args_json in (started_runs | {current_run: args_json}).items():
        if run not in finished_runs:
            with scratch_scope(warehouse.spark):
                _execute_run(
                    Journal(warehouse, run), archive, run_args_json, create_tables
                )


def sync_and_queue(
    warehouse: Warehouse,
    archive: ExportArchive,
    now: datetime,
    jobs: Sequence[str] = tuple(SYNC_JOBS),
    create_tables: bool = True,
) -> None:
    """Call :func:`run_and_queue` for each job in order. The jobs must not require arguments."""
    for job in jobs:
        _validate_job(job, {})
    for job in jobs:
        run_and_queue(warehouse, archive, job, now, create_tables=create_tables)


def build_outbox_warehouse(
    journal: Journal, order: InsertOrder | None = None, create_tables: bool = True
) -> Warehouse:
    """Wrap the journal's warehouse so that record tables queue every change under its run. Each table may change once."""

    def on_change(change: RecordChange) -> None:
        queue_change(
            journal, change if create_tables else replace(change, targets=None), order
        )

    return journal.warehouse.watched_by(on_change)


def queue_change(
    journal: Journal, change: RecordChange, order: InsertOrder | None = None
) -> None:
    """Append a change's batches to its category's outbox, in a single write and at most once per run.

    A target table is created unless it was imported or already has outbox entries. Records are deleted by hosted id.
    If a record's insert is still pending, the insert is cancelled instead; if it was never queued, the delete is skipped.
    After an interrupted delivery, a change that would cancel an insert is rejected before it modifies the table.
    """
    warehouse, spec = journal.warehouse, change.spec
    outbox, order = Outbox(warehouse, [spec]), order or InsertOrder.closed_first(
        journal.run.at.date()
    )

    def build_entries() -> DataFrame:
        imported_df = (
            HostedTableRegistry(warehouse).read([spec.category]).filter("imported")
        )
        table_dfs = [
            imported_df.selectExpr(
                *HOSTED_TABLE_KEY,
                "0 AS batch_no",
                "cast(NULL AS array<string>) AS header",
            ),
            outbox.entries().select(*HOSTED_TABLE_KEY, "batch_no"),
            *([] if change.targets is None else [change.targets]),
        ]
        if (deleted_df := _log_pending_deletes(journal, outbox, change)) is None:
            return build_change_batches(
                spec, union_with_missing_columns(table_dfs), None, change.added, order
            )
        cancellations_df = _build_cancellations(deleted_df)
        if outbox.in_flight.stopped() and not cancellations_df.isEmpty():
            outbox.in_flight.require_none()
        batches_df = build_change_batches(
            spec,
            union_with_missing_columns(table_dfs),
            deleted_df.dropna(subset="hosted_id"),
            change.added,
            order,
        )
        return union_with_missing_columns([batches_df, cancellations_df])

    if any(df is not None for df in (change.deleted, change.added, change.targets)):
        journal.write_once(table_name(spec, "outbox"), build_entries, bulky=True)


def queue_table(
    warehouse: Warehouse,
    spec: ReportSpec,
    records: DataFrame,
    requests: DataFrame,
    now: datetime,
) -> None:
    """Queue a full table: a delete for each record that matches a delete request, and an insert for every other record.

    This is a category's initial delivery. Subsequent calls queue nothing, regardless of ``now``.
    """
    if any(
        logged_run.job == FIRST_DELIVERY
        for logged_run in list_logged_runs(warehouse, table_name(spec, "outbox"))
    ):
        return
    delete_keys_df = requests.select(*RECORD_KEY).distinct()
    cells_df = RecordTable(warehouse, spec).as_cells(
        with_lineage_columns(records).withColumn("business_date", spec.day())
    )
    deletes_df, inserts_df = (
        cells_df.join(delete_keys_df, RECORD_KEY, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    queue_change(
        Journal(warehouse, Run(FIRST_DELIVERY, now)),
        RecordChange(spec, deletes_df, inserts_df),
    )


def _validate_job(job: str, job_args: dict) -> None:
    if job not in JOBS:
        raise InvalidRequest(f"there is no job named {job}")
    try:
        inspect.signature(JOBS[job]).bind(archive=None, run=None, **job_args)
    except TypeError as error:
        raise InvalidRequest(f"{job}: {error}") from None


def _execute_run(
    journal: Journal, archive: ExportArchive, args_json: str | None, create_tables: bool
) -> None:
    """Start or resume a run. ``args_json`` is only required when starting a run that takes arguments."""
    warehouse, run = journal.warehouse, journal.run
    if run.part:
        build_args_df = partial(
            small_frame, warehouse.spark, [[args_json]], "arguments string"
        )
        args_json = (
            journal.write_once(JOB_ARGUMENTS_TABLE, build_args_df).first().arguments
        )
    prepared_job = JOBS[run.job](archive, run, **json.loads(args_json or "{}"))
    # Sync jobs with the same run time share the same assessed exports.
    assessment_journal = (
        Journal(warehouse, Run("sync", run.at)) if run.job in SYNC_JOBS else journal
    )
    assessed_df = assessment_journal.write_once(
        "queued_exports", partial(archive.assess, prepared_job.scope)
    )
    prepared_job.perform(
        build_outbox_warehouse(journal, prepared_job.order, create_tables),
        replace(archive, verdicts=assessed_df),
    )
    journal.write(
        FINISHED_JOBS_TABLE, small_frame(warehouse.spark, [[run.job]], "job string")
    )


def _log_pending_deletes(
    journal: Journal, outbox: Outbox, change: RecordChange
) -> DataFrame | None:
    """Log the records about to be deleted, which the service may retain much longer, and look up their hosted ids."""
    if change.deleted is None:
        return None
    deleted_df = change.deleted.select(
        *RECORD_KEY, "loaded_at", "request_id", "file_no", "row_no", "cells"
    )
    write_log = partial(journal.write, table_name(change.spec, "removed"))
    first_loaded_at = F.min(
        F.when(F.col("request_id").isNotNull(), F.col("loaded_at"))
    ).cast("string")
    _, metrics = write_with_metrics(
        write_log, deleted_df, count=F.count("*"), first_load=first_loaded_at
    )
    if not metrics["count"]:
        return None
    loaded_since = (
        datetime.fromisoformat(metrics["first_load"])
        if metrics["first_load"]
        else journal.run.at
    )
    num_sort_cells = max(change.spec.time_index, change.spec.second_index or 0, 0) + 1
    # The log stores all cells in one column, whereas the table can be pruned to the few needed to sort the deletes.
    sort_cells_expr = (
        f"array({', '.join(f'get(cells, {index})' for index in range(num_sort_cells))})"
    )
    pruned_df = deleted_df.withColumns(
        {"category": F.lit(change.spec.category), "cells": F.expr(sort_cells_expr)}
    )
    return materialize(
        outbox.with_hosted_ids(pruned_df, loaded_since.replace(microsecond=0))
    )


def _build_cancellations(deleted_df: DataFrame) -> DataFrame:
    """Build a cancellation entry for each pending insert batch that contains deleted records."""
    pending_df = deleted_df.dropna(subset="pending_batch")
    return pending_df.groupBy(
        *HOSTED_TABLE_KEY,
        F.col("pending_batch").alias("batch_no"),
        F.lit(CANCEL).alias("action"),
    ).agg(
        F.count("*").cast("int").alias("item_count"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
    )
