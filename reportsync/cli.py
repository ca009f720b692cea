"""Command-line interface: ``python -m reportsync --inputs DIR --warehouse DIR COMMAND``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.analytics import (
    health,
    ledgers,
    margins,
    members,
    shows,
    snapshots,
    takings,
)
from reportsync.errors import InvalidConfiguration, InvalidRequest, SchemaMismatch
from reportsync.functions.times import timestamp_literal
from reportsync.operators.routing import EVENT_DATE_BASIS, RUN_DATE_BASIS
from reportsync.periods import Period, yesterday
from reportsync.plans import (
    append,
    cycle,
    dead_letters,
    delivery,
    download,
    evolution,
    mirror,
    outbox,
    publish,
    refresh,
    repair,
    timetable,
)
from reportsync.scratch import scratch_scope
from reportsync.session import build_session
from reportsync.sources.csv_files import CsvFolder
from reportsync.sources.exports import ExportArchive
from reportsync.sources.inputs import HOSTED_SPECS, Inputs
from reportsync.sources.landing_area import LandingArea
from reportsync.sources.outbox import BATCH_KEY, Outbox
from reportsync.sources.raw_files import RawFolder
from reportsync.sources.records import (
    RecordTable,
    import_hosted,
    count_records_by_table,
)
from reportsync.sources.service import RecordedService, Service, drop_folder
from reportsync.sources.warehouse import TARGET_FILE_BYTES, Warehouse
from reportsync.specs import (
    GOODS,
    RECHARGES,
    SCREENINGS,
    SPENDING,
    STOCK,
    TICKETS,
    ReportSpec,
    Routing,
)
from reportsync.streaming import ingest, landing, monitors
from reportsync.streaming.running import run_available, table_stream


@dataclass(frozen=True)
class CommandContext:
    """The inputs, warehouse and current time passed to every command."""

    inputs: Inputs
    warehouse: Warehouse
    now: datetime

    @property
    def cinemas(self) -> DataFrame:
        return self.inputs.table("cinemas")

    @property
    def hourly_archive(self) -> ExportArchive:
        """The export archive used by commands that run many times a day."""
        return self.inputs.archive.remembering(self.warehouse)

    def spec(self, category: str) -> ReportSpec:
        return self.inputs.archive.spec(category)

    def service(self, gateway: str | None, replay: bool) -> Service:
        """Return a service that sends batches through a gateway's drop folder or replays recorded responses."""
        if replay == bool(gateway):
            raise InvalidRequest("name either a gateway's folder or --replay")
        if replay:
            return RecordedService(self.inputs.table("service_replies"))
        return drop_folder(RawFolder.at(self.warehouse.spark, gateway))

    def records(self, report: ReportSpec) -> DataFrame:
        return RecordTable(self.warehouse, report).read()

    def tables(self, *reports: ReportSpec) -> list[tuple[ReportSpec, DataFrame]]:
        return [(report, self.records(report)) for report in reports]


_COMMANDS: dict[str, tuple[Callable[..., DataFrame | None], dict[str, dict]]] = {}

_MAX_DISPLAY_ROWS = 2**31 - 1

_CATEGORY_ARG = {"help": "a report category, such as C02"}
_LABEL_ARG = {"help": "the name of the hosted table"}


def period(text: str) -> Period:
    """Parse a period argument. ``argparse`` includes this function's name in its error for an invalid value."""
    return Period.parse(text)


_PERIODS_ARG = {"nargs": "+", "type": period, "help": "days (Y-M-D) and months (Y-M)"}
_CSV_FOLDER_ARG = {"help": "where the CSV files go"}
_FLAG_ARG = {"action": "store_true"}
_TIME_RANGE_ARGS = {
    "first": {"type": datetime.fromisoformat, "help": "the first clock time"},
    "last": {
        "type": datetime.fromisoformat,
        "nargs": "?",
        "help": "the last; by default the last that is due",
    },
}
_LANDING_ARG = {"help": "the landing area"}
_GATEWAY_ARG = {"help": "the drop folder of the service's gateway"}
_REPLAY_ARG = _FLAG_ARG | {
    "help": "take the answers from service_replies instead of using a gateway"
}

# These commands may run concurrently with a writer, so they skip recovery of incomplete writes.
_READ_ONLY_COMMANDS = {"report", "tables", "dead-letters", "backlog"}


def _command(name: str, arguments: dict[str, dict] | None = None) -> Callable:
    """Register a command handler, which is called with a :class:`CommandContext` and its arguments by keyword."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, arguments or {}
        return handler

    return register


@_command("import")
def _import(call: CommandContext) -> None:
    """Initialize an empty warehouse from the hosted table dumps."""
    import_hosted(call.warehouse, call.inputs.tables(*HOSTED_SPECS.values()))


@_command("backfill")
def _backfill(call: CommandContext) -> None:
    """Backfill the tables from the exports through yesterday."""
    append.backfill(call.warehouse, call.inputs.archive, call.now)


def _run_and_summarize_ticks(
    call: CommandContext,
    run_ticks: Callable[..., DataFrame],
    first: datetime,
    last: datetime | None,
) -> DataFrame:
    is_new = F.col("tick_at") > timestamp_literal(
        timetable.last_finished_tick(call.warehouse)
    )
    ticks = run_ticks(first, last or call.now - timetable.EXPORT_WAIT)
    return (
        ticks.filter(is_new)
        .groupBy("tick_at", "job", "status")
        .count()
        .orderBy("tick_at", "status")
    )


@_command("run", _TIME_RANGE_ARGS)
def _run(call: CommandContext, first: datetime, last: datetime | None) -> DataFrame:
    """Run the hourly and daily jobs that are due and have not run yet."""
    run_ticks = partial(
        timetable.run_due_jobs, call.warehouse, call.hourly_archive, call.cinemas
    )
    return _run_and_summarize_ticks(call, run_ticks, first, last)


@_command(
    "mirror", _TIME_RANGE_ARGS | {"--gateway": _GATEWAY_ARG, "--replay": _REPLAY_ARG}
)
def _mirror(
    call: CommandContext,
    first: datetime,
    last: datetime | None,
    gateway: str | None,
    replay: bool,
) -> DataFrame:
    """Run the jobs that are due and deliver each job's changes to the hosted tables."""
    service = call.service(gateway, replay)
    run_ticks = partial(
        mirror.run_and_deliver,
        call.warehouse,
        call.hourly_archive,
        call.cinemas,
        service,
    )
    return _run_and_summarize_ticks(call, run_ticks, first, last)


@_command(
    "requests",
    {
        "job": {"choices": list(timetable.TIMETABLE)},
        "folder": {"help": "a new folder for the list"},
    },
)
def _requests(call: CommandContext, job: str, folder: str) -> None:
    """Write each cinema's signed export requests for the hourly or daily job as Parquet."""
    timetable.tick_requests(
        call.cinemas, call.inputs.specs, timetable.Tick(call.now, job)
    ).write.parquet(folder)


@_command("sync", {"jobs": {"nargs": "+", "choices": list(outbox.SYNC_JOBS)}})
def _sync(call: CommandContext, jobs: list[str]) -> None:
    """Run sync jobs and queue their changes for delivery."""
    outbox.sync_and_queue(call.warehouse, call.hourly_archive, call.now, jobs)


@_command(
    "load",
    {
        "job": {"choices": list(outbox.LOAD_JOBS)},
        "--category": _CATEGORY_ARG,
        "--label": _LABEL_ARG,
        "--periods": {"nargs": "+", "help": _PERIODS_ARG["help"]},
        "--run-ids": {"nargs": "+", "type": int},
        "--run-kind": {"help": "take all logged runs of this kind"},
    },
)
def _load(call: CommandContext, job: str, **options: object) -> None:
    """Run an initial load, upload or sliding-window update and queue its changes for delivery."""
    job_options = {name: value for name, value in options.items() if value is not None}
    outbox.run_and_queue(
        call.warehouse, call.inputs.archive, job, call.now, **job_options
    )


@_command("daily")
def _daily(call: CommandContext) -> DataFrame:
    """Run the daily job: six appends, the schedule refresh and ticket retention."""
    audit = cycle.run_daily_cycle(
        call.warehouse, call.inputs.archive, call.cinemas, call.now
    )
    return (
        audit.groupBy("step_no", "category", "status")
        .count()
        .orderBy("step_no", "status")
    )


@_command(
    "refresh",
    {
        "--day": {
            "type": date.fromisoformat,
            "help": "the business day; today by default",
        }
    },
)
def _refresh(call: CommandContext, day: date | None) -> None:
    """Overwrite the open business day's tickets with the latest snapshots."""
    refresh.refresh_open_day(call.warehouse, call.hourly_archive, call.now, day)


@_command("refresh-night")
def _refresh_night(call: CommandContext) -> None:
    """Refresh tickets by business day from the night log, for the tick at the start of the current hour."""
    timetable.refresh_business_days(
        call.warehouse, call.inputs.night_archive, call.now.replace(minute=0, second=0)
    )


@_command(
    "refresh-schedule", {"--days": {"type": int, "default": refresh.SCHEDULE_DAYS}}
)
def _refresh_schedule(call: CommandContext, days: int) -> None:
    """Overwrite yesterday's shows and the shows scheduled for the upcoming days."""
    refresh.refresh_schedule(call.warehouse, call.inputs.archive, call.now, days)


@_command("expire", {"--days": {"type": int, "default": refresh.RETENTION_DAYS}})
def _expire(call: CommandContext, days: int) -> None:
    """Delete ticket records older than the retention period."""
    refresh.expire_rows(
        call.warehouse, call.now.date(), days, call.spec(TICKETS.category)
    )


@_command("slide", {"category": _CATEGORY_ARG, "label": _LABEL_ARG})
def _slide_window(call: CommandContext, category: str, label: str) -> None:
    """Evict a table's oldest date and append yesterday's data."""
    refresh.slide_window(call.warehouse, call.inputs.archive, category, label, call.now)


@_command("append")
def _append(call: CommandContext) -> None:
    """Append yesterday's goods, card, coupon and stock reports."""
    append.append_yesterday(call.warehouse, call.inputs.archive, call.now)


@_command("catch-up", {"--days": {"type": int, "default": refresh.RETENTION_DAYS}})
def _catch_up(call: CommandContext, days: int) -> DataFrame:
    """Load recent days that are missing from the daily tables."""
    missing = append.load_missing_days(
        call.warehouse, call.inputs.archive, call.cinemas, call.now, days
    )
    return missing.groupBy("category", "status").count().orderBy("category", "status")


@_command(
    "upload",
    {
        "category": _CATEGORY_ARG,
        "label": _LABEL_ARG,
        "periods": _PERIODS_ARG,
        "--by-quarter": _FLAG_ARG,
    },
)
def _upload(
    call: CommandContext,
    category: str,
    label: str,
    periods: list[Period],
    by_quarter: bool,
) -> None:
    """Atomically append the given days and months to a named table, in order."""
    archive = call.inputs.archive
    append.upload_periods(
        call.warehouse,
        archive,
        call.cinemas,
        category,
        periods,
        label,
        call.now,
        by_quarter,
    )


@_command("upload-runs", {"label": _LABEL_ARG, "run_ids": {"nargs": "+", "type": int}})
def _upload_runs(call: CommandContext, label: str, run_ids: list[int]) -> None:
    """Append the exports of logged runs to a named table, atomically per run."""
    requests = call.inputs.archive.requests.filter(F.col("run_id").isin(run_ids))
    append.load_requests(call.warehouse, call.inputs.archive, requests, label, call.now)


@_command("upload-year", {"category": _CATEGORY_ARG, "--by-quarter": _FLAG_ARG})
def _upload_year(call: CommandContext, category: str, by_quarter: bool) -> None:
    """Load a category's year-to-date data."""
    routing = Routing.QUARTERLY if by_quarter else Routing.YEARLY
    label = call.spec(category).base_label
    append.load_year_to_date(
        call.warehouse,
        call.inputs.archive,
        call.cinemas,
        category,
        label,
        call.now,
        routing,
    )


@_command("upload-added")
def _upload_added(call: CommandContext) -> None:
    """Load the categories whose spec lists no columns."""
    append.load_unconfigured(call.warehouse, call.inputs.archive, call.now)


@_command("evolve")
def _evolve_schema(call: CommandContext) -> None:
    """Load all exports, evolving table schemas to include new columns from drifted headers."""
    evolution.evolve_schema(call.warehouse, call.inputs.archive, call.now)


@_command(
    "widen",
    {
        "category": _CATEGORY_ARG,
        "names": {"nargs": "+", "help": "the new names at the header's end"},
    },
)
def _add_columns(call: CommandContext, category: str, names: list[str]) -> None:
    """Add columns to a category's table. Run this before adding them to its row in report_specs."""
    spec = call.spec(category)
    evolution.widen_table(call.warehouse, spec, [*spec.header_names, *names], call.now)


@_command("land", {"folder": _LANDING_ARG})
def _land(call: CommandContext, folder: str) -> None:
    """Write the request log and its files to a new landing area, partitioned by category and period."""
    landing_area = LandingArea(call.warehouse.spark, folder)
    archive = call.inputs.archive
    landing_area.land_files(archive.files, archive.requests)
    landing_area.land_requests(archive.requests)


@_command(
    "scan",
    {
        "folder": _LANDING_ARG,
        "category": _CATEGORY_ARG,
        "periods": _PERIODS_ARG,
        "result": {"help": "a new folder"},
    },
)
def _scan(
    call: CommandContext, folder: str, category: str, periods: list[Period], result: str
) -> None:
    """Write a landing area's cleaned rows for the given periods as Parquet. Input files may be of any size."""
    archive = LandingArea(call.warehouse.spark, folder).archive_of(
        category, periods, call.inputs.specs
    )
    period_texts = [p.text for p in periods]
    download.read_periods(
        call.warehouse, archive, category, period_texts, call.now
    ).write.parquet(result)


@_command(
    "download",
    {"category": _CATEGORY_ARG, "periods": _PERIODS_ARG, "folder": _CSV_FOLDER_ARG},
)
def _download(
    call: CommandContext, category: str, periods: list[Period], folder: str
) -> DataFrame:
    """Write one CSV file per given day or month, stopping at each cinema's first failure."""
    outcomes, _ = download.download_periods(
        call.warehouse,
        call.inputs.archive,
        call.cinemas,
        category,
        periods,
        CsvFolder(folder),
        call.now,
    )
    return outcomes.groupBy("period", "status").count().orderBy("period", "status")


@_command("export", {"folder": _CSV_FOLDER_ARG})
def _export(call: CommandContext, folder: str) -> None:
    """Write every current export as a cleaned, sorted CSV file."""
    download.export_periods(
        call.warehouse, call.inputs.archive, CsvFolder(folder), call.now
    )


@_command(
    "export-runs", {"run_ids": {"nargs": "+", "type": int}, "folder": _CSV_FOLDER_ARG}
)
def _export_runs(call: CommandContext, run_ids: list[int], folder: str) -> None:
    """Merge the extracts of logged runs into one CSV file per run and category."""
    download.merge_runs(
        call.warehouse,
        call.inputs.archive,
        F.col("run_id").isin(run_ids),
        CsvFolder(folder),
        call.now,
    )


@_command("validate")
def _validate(call: CommandContext) -> DataFrame:
    """Validate every export and quarantine the invalid ones."""
    validation_results = download.quarantine_exports(
        call.warehouse, call.inputs.archive, call.now
    )
    return validation_results.groupBy("status").count().orderBy("status")


@_command("merge", {"category": _CATEGORY_ARG})
def _merge(call: CommandContext, category: str) -> DataFrame:
    """Merge the current daily exports into a table using the minimal set of changes."""
    return (
        repair.merge_changed_rows(
            call.warehouse, call.inputs.archive, call.now, category
        )
        .groupBy("action")
        .count()
    )


@_command("dedupe", {"category": _CATEGORY_ARG})
def _dedupe(call: CommandContext, category: str) -> DataFrame:
    """Delete records that were duplicated by a later load."""
    return (
        repair.deduplicate_loads(call.warehouse, call.spec(category), call.now)
        .groupBy()
        .count()
    )


@_command("delete", {"category": _CATEGORY_ARG})
def _delete(call: CommandContext, category: str) -> None:
    """Apply the delete requests."""
    repair.delete_by_ids(
        call.warehouse,
        call.spec(category),
        call.inputs.table("delete_requests"),
        call.now,
    )


@_command("drop", {"category": _CATEGORY_ARG, "label": _LABEL_ARG})
def _drop(call: CommandContext, category: str, label: str) -> None:
    """Drop the named table for every cinema."""
    repair.drop_hosted_tables(call.warehouse, call.spec(category), label, call.now)


@_command("restore")
def _restore(call: CommandContext) -> None:
    """Rebuild hosted tables from the dumped pages."""
    repair.restore_from_pages(
        call.warehouse, call.inputs.table("record_pages"), call.inputs.specs, call.now
    )


@_command(
    "refile",
    {
        "category": _CATEGORY_ARG,
        "--basis": {
            "choices": [EVENT_DATE_BASIS, RUN_DATE_BASIS],
            "default": EVENT_DATE_BASIS,
        },
    },
)
def _publish_by_period(call: CommandContext, category: str, basis: str) -> None:
    """Publish a category's records to yearly or quarterly tables."""
    table = RecordTable(call.warehouse, call.spec(category))
    publish.reroute_records(call.warehouse, table.read(), table.spec, basis)


@_command("publish")
def _publish(call: CommandContext) -> None:
    """Publish the typed ticket table and its quarantine table."""
    table = RecordTable(call.warehouse, call.spec(TICKETS.category))
    publish.publish_typed(
        call.warehouse, table.read(), table.spec, publish.TICKET_NUMERIC_COLUMNS
    )


@_command(
    "compact",
    {
        "category": _CATEGORY_ARG,
        "periods": _PERIODS_ARG | {"nargs": "*"},
        "--target-bytes": {"type": int, "default": TARGET_FILE_BYTES},
    },
)
def _compact(
    call: CommandContext, category: str, periods: list[Period], target_bytes: int
) -> None:
    """Compact small files for the given days or months, or for the whole table if none are given."""
    days = [day for p in periods for day in p.dates]
    RecordTable(call.warehouse, call.spec(category)).compact(days or None, target_bytes)


@_command("queue-table", {"category": _CATEGORY_ARG})
def _queue_table(call: CommandContext, category: str) -> None:
    """Queue a category's requested deletes and all its other records for an initial delivery."""
    spec = call.spec(category)
    outbox.queue_table(
        call.warehouse,
        spec,
        call.records(spec),
        call.inputs.table("delete_requests"),
        call.now,
    )


@_command(
    "deliver",
    {
        "category": _CATEGORY_ARG,
        "gateway": _GATEWAY_ARG | {"nargs": "?"},
        "--replay": _REPLAY_ARG,
    },
)
def _deliver(
    call: CommandContext, category: str, gateway: str | None, replay: bool
) -> DataFrame:
    """Send the queued batches that the service has not accepted, including dead letters."""
    outcomes = delivery.deliver(
        call.warehouse, [call.spec(category)], call.service(gateway, replay)
    )
    return outcomes.groupBy("action", "status").count()


@_command("dead-letters")
def _list_dead_letters(call: CommandContext) -> DataFrame:
    """List the failed batches that are still blocking delivery to their tables."""
    queue = Outbox(call.warehouse, call.inputs.specs.values())
    blocking = queue.dead_letters().read().join(queue.unsent(), BATCH_KEY, "left_semi")
    agg_exprs = F.count("*").alias("attempts"), F.sort_array(
        F.collect_set("error")
    ).alias("errors")
    return blocking.groupBy(*BATCH_KEY, "action").agg(*agg_exprs).orderBy(*BATCH_KEY)


@_command("backlog")
def _list_backlog(call: CommandContext) -> DataFrame:
    """List the hosted tables with a delivery backlog, showing what is pending and why."""
    backlog = dead_letters.summarize_backlog(
        Outbox(call.warehouse, call.inputs.specs.values())
    )
    return backlog.orderBy("category", "cinema_id", "table_label")


@_command(
    "abandon",
    {
        "category": _CATEGORY_ARG,
        "--attempts": {"type": int, "default": dead_letters.MAX_ATTEMPTS},
    },
)
def _abandon_batches(call: CommandContext, category: str, attempts: int) -> DataFrame:
    """Abandon batches that have reached the limit of failed delivery attempts, unblocking later batches."""
    return dead_letters.abandon_failed_batches(
        call.warehouse, call.spec(category), call.now, attempts
    ).orderBy(*BATCH_KEY)


REPORTS: dict[str, Callable[[CommandContext], DataFrame]] = {
    "freshness": lambda call: health.table_freshness(
        call.cinemas, call.inputs.archive.requests, call.now
    ),
    "retries": lambda call: health.find_periods_to_retry(call.inputs.archive, call.now),
    "gaps": lambda call: health.find_coverage_gaps(
        call.tables(TICKETS, GOODS, SCREENINGS)
    ),
    "month-end": lambda call: health.reconcile_with_monthly_exports(
        call.inputs.archive, call.tables(GOODS, RECHARGES, SPENDING), call.now
    ),
    "late-sales": lambda call: health.find_missed_late_sales(call.inputs.archive),
    "revenue": lambda call: takings.revenue_rollup(
        call.tables(TICKETS, GOODS, RECHARGES), call.cinemas
    ),
    "films": lambda call: takings.rank_films(call.records(TICKETS)),
    "refunds": lambda call: takings.match_refunds(call.records(TICKETS)),
    "coupons": lambda call: takings.coupon_subsidies(call.inputs.archive, call.now),
    "hall-conflicts": lambda call: shows.find_hall_conflicts(call.records(SCREENINGS)),
    "occupancy": lambda call: shows.occupancy_by_slot(
        call.records(SCREENINGS), yesterday(call.now.date()).start
    ),
    "presales": lambda call: snapshots.presale_progress(call.inputs.archive),
    "card-balances": lambda call: ledgers.check_card_balances(
        call.records(RECHARGES), call.records(SPENDING)
    ),
    "card-settlement": lambda call: ledgers.compute_card_settlements(
        call.records(RECHARGES), call.records(SPENDING)
    ),
    "card-payments": lambda call: ledgers.reconcile_card_payments(
        *map(call.records, (TICKETS, GOODS, SPENDING))
    ),
    "members": lambda call: members.member_profiles(
        *map(call.records, (TICKETS, GOODS, RECHARGES))
    ),
    "stock": lambda call: ledgers.reconcile_stock_balances(call.records(STOCK)),
    "margins": lambda call: margins.goods_margins(
        call.records(GOODS), call.records(STOCK)
    ),
    "card-cohorts": lambda call: members.card_cohorts(
        call.inputs.archive, call.records(SPENDING), call.records(RECHARGES), call.now
    ),
    "deletes": lambda call: repair.preview_deletes(
        call.warehouse, TICKETS, call.inputs.table("delete_requests")
    ),
    "sync-states": lambda call: mirror.record_states(
        call.warehouse, call.inputs.specs.values()
    ),
}


@_command(
    "report",
    {
        "name": {"choices": list(REPORTS)},
        "folder": {"help": "a new folder for the result"},
    },
)
def _write_report(call: CommandContext, name: str, folder: str) -> None:
    """Run a report on the stored tables and write the result as Parquet."""
    REPORTS[name](call).write.parquet(folder)


@_command("tables")
def _list_tables(call: CommandContext) -> DataFrame:
    """List the tables with their cinema and record counts."""
    grouped_counts = count_records_by_table(
        call.warehouse, list(call.inputs.specs.values())
    ).groupBy("category", "table_label")
    totals = grouped_counts.agg(
        F.count("*").alias("cinemas"), F.sum("records").alias("records")
    )
    return totals.orderBy("category", "table_label")


@_command(
    "stream",
    {"name": {"choices": ["snapshots", "files", "completion", "takings", "outages"]}},
)
def _stream(call: CommandContext, name: str) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    inputs, warehouse = call.inputs, call.warehouse

    def read_stream(table: str) -> DataFrame:
        return table_stream(inputs, table)

    writers = {
        "snapshots": lambda: ingest.refresh_snapshots(
            warehouse,
            inputs,
            read_stream("export_requests"),
            lambda: call.now,
            files=read_stream("export_files"),
        ),
        "files": lambda: ingest.append_files(
            warehouse, inputs, read_stream("export_files"), lambda: call.now
        ),
        "completion": lambda: monitors.track_completion(
            warehouse, *map(read_stream, ["export_requests", "export_files"])
        ),
        "takings": lambda: monitors.track_takings(
            warehouse, read_stream("ticket_records")
        ),
        "outages": lambda: monitors.track_outages(
            warehouse, read_stream("export_requests")
        ),
    }
    run_available(writers[name](), warehouse.path(f"_streams/{name}"))


@_command("follow", {"folder": _LANDING_ARG})
def _follow(call: CommandContext, folder: str) -> DataFrame:
    """Load the exports completed in a landing area since the last run, and count those still pending."""
    landing_area = LandingArea(call.warehouse.spark, folder)
    requests = table_stream(call.inputs, "export_requests")
    writer = landing.follow_landing_area(
        call.warehouse, landing_area, call.inputs.specs, requests, lambda: call.now
    )
    run_available(writer, call.warehouse.path("_streams/landing"))
    return (
        landing.waiting_list(call.warehouse)
        .read([landing.REQUEST])
        .groupBy("category")
        .count()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reportsync", description="Keep report tables current from landed exports."
    )
    parser.add_argument(
        "--inputs", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the clock time; this machine's by default",
    )
    parser.add_argument(
        "--master",
        help="a Spark master, such as local[*]; leave it to spark-submit on a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 2 if it failed validation before making any changes."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reportsync").setLevel(logging.INFO)
    spark = build_session(arguments.pop("master"))
    command = arguments.pop("command")
    warehouse = Warehouse(
        spark, arguments.pop("warehouse"), recover=command not in _READ_ONLY_COMMANDS
    )
    inputs = Inputs(
        spark, arguments.pop("inputs"), partial(evolution.named_as_stored, warehouse)
    )
    call = CommandContext(
        inputs, warehouse, arguments.pop("now") or datetime.now().replace(microsecond=0)
    )
    handler, _ = _COMMANDS[command]
    try:
        with scratch_scope(spark):
            if (summary := handler(call, **arguments)) is not None:
                summary.show(_MAX_DISPLAY_ROWS, truncate=False)
    except (InvalidRequest, InvalidConfiguration, SchemaMismatch) as error:
        print(f"reportsync: {error}", file=sys.stderr)
        return 2
    return 0
