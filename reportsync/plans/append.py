"""Jobs that append periods to tables: the daily append, initial backfills, catch-up loads and on-demand loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.functions.literals import explode_literal_rows
from reportsync.operators.changes import union_all
from reportsync.operators.joins import skew_join
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.periods import Period, last_days, year_to_date, yesterday
from reportsync.plans.loading import (
    SKIPPED_EXPORTS_TABLE,
    PlannedRequest,
    ExportSelection,
    covered_periods,
    expand_plan_by_cinema,
    with_period_seq,
    get_known_cinemas,
    load_exports,
    plan_periods,
    require_periods,
    require_non_blank,
    same_period,
    select_exports,
    select_requested_exports,
)
from reportsync.plans.refresh import RETENTION_DAYS
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.exports import (
    EXPORT_KEY,
    VALID_STATUS,
    ExportArchive,
    good,
    requested_as_of,
    get_latest_exports,
    in_categories,
    get_rejected_exports,
)
from reportsync.sources.journal import Journal, Run
from reportsync.sources.records import REGISTRY_KEY, RecordTable, count_records_by_table
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import (
    CARD_ISSUES,
    COUPONS,
    GOODS,
    RECHARGES,
    SCREENINGS,
    SPENDING,
    STOCK,
    TICKETS,
    ReportSpec,
    Routing,
)

DAILY_APPEND_SPECS = (GOODS, CARD_ISSUES, RECHARGES, SPENDING, COUPONS, STOCK)
YEARLY_BACKFILL_SPECS = (GOODS, CARD_ISSUES, RECHARGES, SPENDING, STOCK, SCREENINGS)


def build_yesterday_plan(archive: ExportArchive, today: date) -> list[PlannedRequest]:
    """Plan a request for yesterday for each daily category, in order, labelled by the run date."""
    return [
        PlannedRequest(spec.category, yesterday(today), spec.label(today))
        for spec in archive.configured(DAILY_APPEND_SPECS)
    ]


def append_yesterday(
    warehouse: Warehouse, archive: ExportArchive, now: datetime
) -> None:
    """Append yesterday's goods, card, coupon and stock reports. Reruns are idempotent."""
    selection = select_exports(
        archive,
        build_yesterday_plan(archive, now.date()),
        get_known_cinemas(warehouse, archive),
        now,
    )
    _load_once(Journal(warehouse, Run("append", now)), archive, selection)


def build_backfill_plan(
    specs: Mapping[str, ReportSpec], today: date
) -> dict[str, list[PlannedRequest]]:
    """Plan the initial backfill by category: the retention window for tickets, year to date for the others."""
    periods = {TICKETS.category: last_days(today, RETENTION_DAYS)}
    periods.update(
        {report.category: year_to_date(today) for report in YEARLY_BACKFILL_SPECS}
    )
    return {
        category: plan_periods(specs[category], periods[category])
        for category in periods
        if category in specs
    }


def build_backfill_requests(
    cinemas: DataFrame, specs: Mapping[str, ReportSpec], *run_dates: date
) -> DataFrame:
    """Build each cinema's backfill requests for the given run dates, numbered by ``seq`` within each category."""
    requests = explode_literal_rows(
        (
            (
                run_date,
                category,
                seq,
                request.period.span,
                request.period.text,
                request.table_label,
            )
            for run_date in run_dates
            for category, plan in build_backfill_plan(specs, run_date).items()
            for seq, request in enumerate(plan, start=1)
        ),
        "run_date date, category string, seq int, span string, period string, table_label string",
    )
    return cinemas.select("cinema_id", requests)


def backfill(warehouse: Warehouse, archive: ExportArchive, now: datetime) -> None:
    """Backfill the tables through yesterday. After an interruption, a rerun loads only what is still missing."""
    plan = [
        request
        for requests in build_backfill_plan(archive.specs, now.date()).values()
        for request in requests
    ]
    selection = select_exports(
        archive, plan, get_known_cinemas(warehouse, archive), now
    )
    _load_once(
        Journal(warehouse, Run("backfill", now)),
        archive,
        selection,
        covered_periods,
        EXPORT_KEY,
    )


def load_year_to_date(
    warehouse: Warehouse,
    archive: ExportArchive,
    cinemas: DataFrame,
    category: str,
    base_label: str,
    now: datetime,
    routing: Routing = Routing.QUARTERLY,
) -> DataFrame:
    """Load one category's year-to-date exports, routing each period to the table for its quarter or year.

    Returns one row per cinema and planned period, with its stored row count and event time range after the load.
    """
    require_non_blank(base_label, "base label")
    spec = replace(archive.spec(category), base_label=base_label, routing=routing)
    selection = select_exports(
        archive, plan_periods(spec, year_to_date(now.date())), cinemas, now
    )
    _load_once(
        Journal(warehouse, Run.unique("year", now)), archive, selection, covered_periods
    )
    key_cols = [*HOSTED_TABLE_KEY, "period", "request_id"]
    load_stats = (
        RecordTable(warehouse, spec)
        .read()
        .filter(F.col("business_date") >= now.date().replace(month=1, day=1))
        .withColumn("event_time", spec.event_time())
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("loaded_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return (
        selection.planned.select(*key_cols)
        .join(load_stats, key_cols, "left")
        .fillna({"loaded_rows": 0})
    )


def load_missing_days(
    warehouse: Warehouse,
    archive: ExportArchive,
    cinemas: DataFrame,
    now: datetime,
    days_back: int = RETENTION_DAYS,
    reports: Sequence[ReportSpec] = DAILY_APPEND_SPECS,
) -> DataFrame:
    """Load the recent days for which a cinema has no records, under the label the daily job would have used.

    Returns one row per missing day with its status: ``loaded``, ``empty`` if its export has no rows,
    or ``unavailable``.
    """
    specs = archive.configured(reports)
    periods = last_days(now.date(), days_back)
    plan = [
        PlannedRequest(spec.category, period, spec.label(period.end))
        for spec in specs
        for period in periods
    ]
    loaded_days = union_all(
        RecordTable(warehouse, spec)
        .read([period.start for period in periods])
        .select(
            "cinema_id",
            F.lit(spec.category).alias("category"),
            F.expr("string(business_date) AS period"),
        )
        for spec in specs
    ).distinct()
    missing_days = expand_plan_by_cinema(plan, cinemas).join(
        loaded_days, loaded_days.columns, "left_anti"
    )
    selection = select_requested_exports(archive, plan, missing_days, now)
    _load_once(Journal(warehouse, Run("catch_up", now)), archive, selection)
    row_count = F.col("row_count")
    return selection.planned.select(
        "cinema_id",
        "category",
        F.col("period").cast("date").alias("business_date"),
        "table_label",
        "request_id",
        F.when(row_count > 0, "loaded")
        .when(row_count == 0, "empty")
        .otherwise("unavailable")
        .alias("status"),
        or_zero(row_count).alias("inserted_rows"),
    )


def upload_periods(
    warehouse: Warehouse,
    archive: ExportArchive,
    cinemas: DataFrame,
    category: str,
    periods: Sequence[Period],
    label: str,
    now: datetime,
    by_quarter: bool = False,
    run: Run | None = None,
) -> None:
    """Append the latest exports for ``periods``, in the order given, to each cinema's table ``label``.

    The load is all-or-nothing per cinema: a cinema is skipped if any period has no valid export. Overlapping
    or repeated periods and repeated calls produce duplicate rows, but calls that pass the same ``run`` count
    as a single load. ``by_quarter`` adds the run date's quarter and year to the label. ``periods`` can be
    any window from :mod:`reportsync.periods`.
    """
    require_non_blank(label, "table label")
    require_periods(periods)
    spec = replace(archive.spec(category), base_label=label, routing=Routing.QUARTERLY)
    journal = Journal(warehouse, run or Run.unique("upload", now))
    plan = plan_periods(spec, periods, spec.label(now.date()) if by_quarter else label)
    selection = select_exports(archive, plan, cinemas, now)
    missing_exports = selection.planned.filter(F.col("request_id").isNull())
    exports = materialize(
        with_period_seq(
            selection.exports.join(missing_exports, "cinema_id", "left_anti"), periods
        )
    )
    load = partial(
        load_exports, warehouse, archive, exports, journal.run, resume=run is not None
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(load, numbered_within=["cinema_id"]),
            partial(journal.write, SKIPPED_EXPORTS_TABLE, selection.skipped),
        ],
    )


def load_requests(
    warehouse: Warehouse,
    archive: ExportArchive,
    requests: DataFrame,
    label: str,
    now: datetime,
    run: Run | None = None,
) -> None:
    """Append the exports of the given logged requests to the table ``label``, all-or-nothing per ``run_id``.

    Requests that share a ``run_id`` form one load and keep their order; if any of them has no valid
    export, the load is rejected and logged. ``{base_label}`` in the label is replaced with the category's
    base label. Nothing is deduplicated: overlapping periods and repeated calls produce duplicate rows.
    However, a call that passes the same ``run`` as an earlier one only resumes that run.
    """
    require_non_blank(label, "table label")
    if requests.isEmpty():
        raise InvalidRequest("the request list is empty")
    journal = Journal(warehouse, run or Run.unique("load", now))
    validation_results = archive.assess_listed(requests)
    failures = validation_results.filter(F.col("status") != VALID_STATUS).select(
        "run_id",
        "cinema_id",
        "request_id",
        F.col("status").alias("reason"),
        "bad_file_no",
    )
    table_label = archive.setting(
        lambda spec: label.replace("{base_label}", spec.base_label), "string"
    )
    rejected_runs = failures.select("run_id").distinct()
    accepted_exports = skew_join(
        good(validation_results),
        rejected_runs,
        ["run_id"],
        "left_anti",
        spread_by="request_id",
    )
    exports = materialize(accepted_exports.withColumn("table_label", table_label))
    load = partial(
        load_exports, warehouse, archive, exports, journal.run, resume=run is not None
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(load, numbered_within=["run_id"]),
            partial(journal.write, "refused_loads", failures),
        ],
    )


def append_exports(
    warehouse: Warehouse,
    archive: ExportArchive,
    reports: Sequence[ReportSpec],
    predicate: Column,
    now: datetime,
) -> DataFrame:
    """Append every valid export matching ``predicate``, even if superseded, to the table for its request date.

    Returns one row per hosted table in those categories, with its row count before and after the load.
    """
    specs = archive.configured(reports)
    journal = Journal(warehouse, Run.unique("append_all", now))
    validation_results, counts_before = run_concurrently(
        warehouse.spark,
        [
            lambda: archive.assess(in_categories(specs) & predicate),
            lambda: materialize(
                count_records_by_table(warehouse, specs).withColumnRenamed(
                    "records", "rows_before"
                )
            ),
        ],
    )
    exports = good(validation_results).withColumn(
        "table_label", archive.label(F.col("requested_at").cast("date"))
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(load_exports, warehouse, archive, exports, journal.run),
            partial(
                journal.write,
                SKIPPED_EXPORTS_TABLE,
                get_rejected_exports(validation_results),
            ),
        ],
    )
    appended_counts = exports.groupBy(*REGISTRY_KEY).agg(
        F.sum("row_count").alias("rows_appended")
    )
    return (
        count_records_by_table(warehouse, specs)
        .join(counts_before, REGISTRY_KEY, "left")
        .join(appended_counts, REGISTRY_KEY, "left")
        .select(
            *REGISTRY_KEY,
            F.col("rows_before").isNull().alias("created"),
            or_zero("rows_before").alias("rows_before"),
            or_zero("rows_appended").alias("rows_appended"),
            F.col("records").alias("rows_after"),
        )
    )


def load_unconfigured(
    warehouse: Warehouse, archive: ExportArchive, now: datetime
) -> list[ReportSpec]:
    """Load the latest exports of every category whose spec defines no columns, and return those specs."""
    specs = [spec for spec in archive.specs.values() if not spec.header_names]
    validation_results = archive.assess(in_categories(specs) & requested_as_of(now))
    exports = get_latest_exports(good(validation_results)).withColumn(
        "table_label", archive.label(F.col("period_start"))
    )
    selection = ExportSelection(
        materialize(exports), get_rejected_exports(validation_results)
    )
    _load_once(
        Journal(warehouse, Run("unconfigured", now)),
        archive,
        selection,
        numbered_within=EXPORT_KEY,
    )
    return specs


def _load_once(
    journal: Journal,
    archive: ExportArchive,
    selection: ExportSelection,
    replacing: Callable[[DataFrame], DataFrame] = same_period,
    numbered_within: Sequence[str] = (),
) -> None:
    """Load the selected exports that are not already in their target tables, and log the skipped exports."""
    options = {
        "replacing": replacing,
        "numbered_within": numbered_within,
        "skip_loaded": True,
    }
    run_concurrently(
        journal.warehouse.spark,
        [
            partial(
                load_exports,
                journal.warehouse,
                archive,
                selection.exports,
                journal.run,
                **options,
            ),
            partial(journal.write, SKIPPED_EXPORTS_TABLE, selection.skipped),
        ],
    )
