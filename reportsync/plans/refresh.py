"""Jobs that replace or evict days: the open ticket day, the show schedule and rolling windows.

Every job validates its exports before deleting anything, so a failed download does not leave a gap in the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.operators.selection import (
    HOSTED_TABLE_KEY,
    filter_on_first_date,
    with_event_time,
)
from reportsync.periods import Period, next_days, yesterday
from reportsync.plans.loading import (
    SKIPPED_EXPORTS_TABLE,
    PlannedRequest,
    get_known_cinemas,
    load_exports,
    plan_periods,
    require_non_blank,
    same_dates,
    select_exports,
    get_target_tables,
)
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.exports import ExportArchive, is_day_request_for
from reportsync.sources.journal import Journal, Run
from reportsync.sources.records import HostedTableRegistry, RecordTable, is_loaded_by
from reportsync.sources.snapshots import Snapshot
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import SCREENINGS, TICKETS, ReportSpec

RETENTION_DAYS = 14
SCHEDULE_DAYS = 30


def refresh_open_day(
    warehouse: Warehouse,
    archive: ExportArchive,
    now: datetime,
    today: date | None = None,
) -> RecordTable:
    """Replace today's ticket records with each cinema's latest snapshot.

    Corrected sales are updated and withdrawn ones are deleted. An empty export clears the day; a cinema without
    a valid export keeps its records and is logged as skipped. ``today`` defaults to the calendar date of
    ``now``; :func:`reportsync.plans.timetable.refresh_business_days` uses the business day instead.
    """
    today = today or now.date()
    journal = Journal(warehouse, Run("refresh", now, today.isoformat()))
    plan = plan_periods(archive.spec(TICKETS.category), [Period.day(today)])
    selection = select_exports(
        archive, plan, get_known_cinemas(warehouse, archive), now
    )
    snapshot = Snapshot(selection.exports, archive.rows(selection.exports))
    table, _ = run_concurrently(
        warehouse.spark,
        [
            partial(replace_open_day, warehouse, archive, snapshot, today, journal.run),
            partial(journal.write, SKIPPED_EXPORTS_TABLE, selection.skipped),
        ],
    )
    journal.status("done")
    return table


def replace_open_day(
    warehouse: Warehouse,
    archive: ExportArchive,
    snapshot: Snapshot,
    today: date,
    run: Run,
) -> RecordTable:
    """For each cinema in the snapshot, replace all records from the start of ``today`` onward with its export."""
    table = RecordTable(warehouse, archive.spec(TICKETS.category))
    open_days = {today, *table.days_after(today)}
    label = F.lit(table.spec.label(today))
    exports_df, rows_df = (
        df.withColumn("table_label", label) for df in (snapshot.exports, snapshot.rows)
    )
    records_df = table.new_records(rows_df, run)
    targets_df = get_target_tables(archive, table.spec, exports_df)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                table.replace,
                open_days,
                exports_df.select("cinema_id"),
                records_df,
                targets_df,
                snapshot.staged,
            ),
            partial(HostedTableRegistry(warehouse).create, exports_df),
        ],
    )
    return table


def refresh_days(
    warehouse: Warehouse,
    archive: ExportArchive,
    days: Sequence[date],
    run: Run,
    as_of: datetime,
) -> RecordTable:
    """Replace the tickets for the given business days, across all labels, with each cinema's latest exports.

    An empty export clears its day. A cinema's day without a valid export is left unchanged and logged as skipped.
    """
    journal = Journal(warehouse, run)
    table = RecordTable(warehouse, archive.spec(TICKETS.category))
    plan = plan_periods(table.spec, map(Period.day, days))
    selection = select_exports(
        archive, plan, get_known_cinemas(warehouse, archive), as_of
    )
    delete_keys_df = selection.exports.select(
        "cinema_id", F.col("period_start").alias("business_date")
    )
    records_df = table.new_records(archive.rows(selection.exports), run)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                table.replace,
                days,
                delete_keys_df,
                records_df,
                get_target_tables(archive, table.spec, selection.exports),
            ),
            partial(HostedTableRegistry(warehouse).create, selection.exports),
            partial(journal.write, SKIPPED_EXPORTS_TABLE, selection.skipped),
        ],
    )
    journal.status("done")
    return table


def get_retention_start(today: date, retention_days: int = RETENTION_DAYS) -> date:
    """Return the oldest business day within the retention period."""
    if retention_days < 0:
        raise InvalidRequest(f"the retention cannot be {retention_days} days")
    return today - timedelta(days=retention_days)


def expire_rows(
    warehouse: Warehouse,
    today: date,
    retention_days: int = RETENTION_DAYS,
    spec: ReportSpec = TICKETS,
) -> RecordTable:
    """Delete records dated more than ``retention_days`` business days before ``today``. Undated records are kept.

    Expired days are whole partitions, so they are dropped without rewriting any data.
    """
    table = RecordTable(warehouse, spec)
    expired_days = table.days_before(get_retention_start(today, retention_days))
    deleted_count = table.read(expired_days).count()
    table.expire(expired_days)
    Journal(warehouse, Run.unique("expire", spec.day_start(today))).status(
        "done", deleted_rows=deleted_count
    )
    return table


def slide_window(
    warehouse: Warehouse,
    archive: ExportArchive,
    category: str,
    label: str,
    now: datetime,
    run: Run | None = None,
) -> RecordTable:
    """Evict the oldest calendar date from each cinema's table and append yesterday's export.

    A cinema without a valid export is left unchanged and logged as skipped. Each call evicts one more date, but calls
    with the same ``run`` are idempotent: a retry only completes the earlier attempt.
    """
    require_non_blank(category, "category")
    require_non_blank(label, "table label")
    journal = Journal(warehouse, run or Run.unique("slide", now))
    table = RecordTable(warehouse, archive.spec(category))
    period = yesterday(now.date())
    plan = plan_periods(table.spec, [period], label)
    selection = select_exports(
        archive, plan, get_known_cinemas(warehouse, archive), now
    )

    def find_oldest_records() -> DataFrame:
        existing_df = table.labelled(label).filter(~is_loaded_by(journal.run))
        oldest_df = filter_on_first_date(
            existing_df, table.spec, selection.exports.select(*HOSTED_TABLE_KEY)
        )
        return oldest_df.select(*HOSTED_TABLE_KEY, "record_id", "business_date")

    evicted_df = (
        journal.write_once("evicted_records", find_oldest_records)
        if run
        else materialize(find_oldest_records())
    )
    affected_days = table.partitions_of(evicted_df) | {period.start}
    records_df = table.new_records(archive.rows(selection.exports), journal.run)
    if run:
        records_df = table.unwritten(records_df, run, [period.start])
    targets_df = get_target_tables(archive, table.spec, selection.exports)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                table.replace,
                affected_days,
                evicted_df.drop("business_date"),
                records_df,
                targets_df,
            ),
            partial(HostedTableRegistry(warehouse).create, selection.exports),
            partial(journal.write, SKIPPED_EXPORTS_TABLE, selection.skipped),
        ],
    )
    return table


def build_schedule_plan(
    archive: ExportArchive, today: date, days_ahead: int = SCHEDULE_DAYS
) -> list[PlannedRequest]:
    """Plan yesterday's actuals and the upcoming days of the show schedule, all targeting this year's table."""
    spec = archive.spec(SCREENINGS.category)
    return plan_periods(
        spec, [yesterday(today), *next_days(today, days_ahead)], spec.label(today)
    )


def refresh_schedule(
    warehouse: Warehouse,
    archive: ExportArchive,
    now: datetime,
    days_ahead: int = SCHEDULE_DAYS,
) -> RecordTable:
    """Replace yesterday's shows and those scheduled for the next ``days_ahead`` days.

    Cancelled shows are deleted. A date without a valid export is left unchanged and logged as skipped.
    """
    journal = Journal(warehouse, Run("schedule", now))
    plan = build_schedule_plan(archive, now.date(), days_ahead)
    selection = select_exports(
        archive, plan, get_known_cinemas(warehouse, archive), now
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                load_exports,
                warehouse,
                archive,
                selection.exports,
                journal.run,
                replacing=same_dates,
            ),
            partial(journal.write, SKIPPED_EXPORTS_TABLE, selection.skipped),
        ],
    )
    return RecordTable(warehouse, archive.spec(SCREENINGS.category))


def get_latest_ticket_snapshots(archive: ExportArchive, now: datetime) -> DataFrame:
    """Return each cinema's latest valid ticket snapshot for today."""
    return archive.current(
        is_day_request_for(TICKETS) & (F.col("period_start") == now.date()), now
    )


def with_deleted_flag(
    stored_df: DataFrame,
    exports_df: DataFrame,
    today: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Add a ``deleted`` flag for the rows that a refresh or retention would remove, by cinema and ``business_date``."""
    business_date = F.col("business_date")
    refreshed_df = exports_df.select("cinema_id", F.lit(True).alias("refreshed"))
    is_deleted = (business_date < get_retention_start(today, retention_days)) | (
        F.col("refreshed") & (business_date >= today)
    )
    return (
        stored_df.join(refreshed_df, "cinema_id", "left")
        .withColumn("deleted", is_deleted.eqNullSafe(True))
        .drop("refreshed")
    )


def audit_refresh(
    warehouse: Warehouse,
    archive: ExportArchive,
    tickets_df: DataFrame,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Log how many rows a refresh and retention at ``now`` would keep, delete and insert, per cinema and day."""
    group_keys = ["cinema_id", "business_date"]
    exports_df = get_latest_ticket_snapshots(archive, now)
    stored_counts_df = with_deleted_flag(
        with_event_time(tickets_df, TICKETS).groupBy(*group_keys).count(),
        exports_df,
        now.date(),
        retention_days,
    )
    inserted_counts_df = exports_df.filter(F.col("row_count") > 0).select(
        "cinema_id", F.col("period_start").alias("business_date"), "row_count"
    )
    audit_df = (
        stored_counts_df.unionByName(inserted_counts_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            or_zero(F.sum(F.when(~F.col("deleted"), F.col("count")))).alias(
                "kept_rows"
            ),
            or_zero(F.sum(F.when(F.col("deleted"), F.col("count")))).alias(
                "deleted_rows"
            ),
            or_zero(F.sum("row_count")).alias("inserted_rows"),
        )
    )
    return Journal(warehouse, Run("audit", now)).write("refresh_audit", audit_df)
