"""Steps shared by all load jobs: plan periods, select their exports and write their rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.functions.literals import nested_literal, explode_literal_rows, lookup
from reportsync.operators.changes import union_all
from reportsync.operators.requests import get_period_dates
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.periods import Period
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.exports import (
    PERIOD_KEY,
    REQUEST_ORDER,
    ExportArchive,
    good,
    requested_as_of,
    get_latest_exports,
    get_rejected_exports,
)
from reportsync.sources.journal import Run
from reportsync.sources.records import (
    RecordChange,
    HostedTableRegistry,
    RecordTable,
    has_table,
    get_record_table,
)
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import ReportSpec

SKIPPED_EXPORTS_TABLE = "skipped_exports"

_LOADED_PERIOD_KEY = [*HOSTED_TABLE_KEY, "period"]


@dataclass(frozen=True)
class PlannedRequest:
    """A category and period to load, with the label of the target table."""

    category: str
    period: Period
    table_label: str


@dataclass(frozen=True)
class ExportSelection:
    """The archived exports selected for a plan.

    ``planned`` has one row per cinema and planned period, with its latest valid export or nulls. ``skipped``
    lists the periods without a valid export and the rejected exports, each with a ``reason``.
    """

    planned: DataFrame
    skipped: DataFrame

    @property
    def exports(self) -> DataFrame:
        return self.planned.filter(F.col("request_id").isNotNull())


def require_non_blank(value: str | None, arg_name: str) -> None:
    """Raise ``InvalidRequest`` if the argument is missing or blank."""
    if not value or not value.strip():
        raise InvalidRequest(f"the {arg_name} must not be blank")


def require_periods(periods: Sequence[Period]) -> None:
    if not periods:
        raise InvalidRequest("the list of periods is empty")


def with_period_seq(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Emit each row once per occurrence of its ``period`` in ``periods``, with the 1-based position as ``seq``."""
    positions_by_period = defaultdict(list)
    for seq, period in enumerate(periods, start=1):
        positions_by_period[period.text].append(seq)
    return df.withColumn(
        "seq", F.explode(lookup(positions_by_period, "period", "array<int>"))
    )


def plan_periods(
    spec: ReportSpec, periods: Iterable[Period], label: str | None = None
) -> list[PlannedRequest]:
    """Route all periods to the table ``label`` or, if it is omitted, each to the table for its start date."""
    return [
        PlannedRequest(spec.category, period, label or spec.label(period.start))
        for period in periods
    ]


def expand_plan_by_cinema(
    plan: Sequence[PlannedRequest], cinemas_df: DataFrame
) -> DataFrame:
    """Return one row per cinema and distinct planned request."""
    request_columns = explode_literal_rows(
        (
            (request.category, request.period.text, request.table_label)
            for request in dict.fromkeys(plan)
        ),
        "category string, period string, table_label string",
    )
    return cinemas_df.select("cinema_id", request_columns)


def get_known_cinemas(warehouse: Warehouse, archive: ExportArchive) -> DataFrame:
    """Return the cinemas that have a hosted table or have requested an export."""
    return union_all(
        [archive.cinemas(), HostedTableRegistry(warehouse).read().select("cinema_id")]
    ).distinct()


def build_scope_filter(plan: Sequence[PlannedRequest]) -> Column:
    """Build a predicate that matches the requests for the planned periods."""
    period_keys = sorted(
        {f"{request.category} {request.period.text}" for request in plan}
    )
    categories = sorted({request.category for request in plan})
    return F.col("category").isin(categories) & F.concat_ws(
        " ", "category", "period"
    ).isin(period_keys)


def select_exports(
    archive: ExportArchive,
    plan: Sequence[PlannedRequest],
    cinemas_df: DataFrame,
    as_of: datetime,
) -> ExportSelection:
    """Select the latest valid export for each cinema and planned period."""
    return select_requested_exports(
        archive, plan, expand_plan_by_cinema(plan, cinemas_df), as_of
    )


def select_requested_exports(
    archive: ExportArchive,
    plan: Sequence[PlannedRequest],
    requested_df: DataFrame,
    as_of: datetime,
) -> ExportSelection:
    """Like :func:`select_exports`, but for a subset of the rows from :func:`expand_plan_by_cinema`."""
    assessed_df = archive.assess(build_scope_filter(plan) & requested_as_of(as_of))
    planned_df = materialize(
        requested_df.join(get_latest_exports(good(assessed_df)), PERIOD_KEY, "left")
    )
    missing_df = planned_df.filter(F.col("request_id").isNull()).select(
        *PERIOD_KEY, F.lit("no_good_export").alias("reason")
    )
    rejected_df = get_rejected_exports(assessed_df).join(
        planned_df, PERIOD_KEY, "left_semi"
    )
    return ExportSelection(
        planned_df, rejected_df.unionByName(missing_df, allowMissingColumns=True)
    )


def same_period(exports: DataFrame) -> DataFrame:
    """Return delete keys for the records that an earlier export of the same period loaded into the same table."""
    return exports.select(*_LOADED_PERIOD_KEY)


def covered_periods(exports: DataFrame) -> DataFrame:
    """Like :func:`same_period`, but a monthly export also replaces the daily loads within that month."""
    periods = F.array_union(F.array("period"), get_period_dates().cast("array<string>"))
    return exports.select(*HOSTED_TABLE_KEY, F.explode(periods).alias("period"))


def same_dates(exports: DataFrame) -> DataFrame:
    """Return delete keys for all of the table's records on the period's dates, regardless of their source."""
    return exports.select(
        *HOSTED_TABLE_KEY, F.explode(get_period_dates()).alias("business_date")
    )


def get_target_tables(
    archive: ExportArchive, spec: ReportSpec, exports: DataFrame
) -> DataFrame:
    """Return the hosted tables that a category's exports target, with the spec's header or else each table's first."""
    tables_df = exports.select(*HOSTED_TABLE_KEY)
    if spec.header_names:
        return tables_df.withColumn(
            "header", nested_literal(spec.header_names, "array<string>")
        )
    load_order = (
        F.struct("seq")
        if "seq" in exports.columns
        else F.struct("run_id", *REQUEST_ORDER)
    )
    first_headers_df = (
        archive.headers(exports)
        .groupBy(*HOSTED_TABLE_KEY)
        .agg(F.min_by("header", load_order).alias("header"))
    )
    return tables_df.join(first_headers_df, HOSTED_TABLE_KEY, "left").withColumn(
        "header", F.coalesce("header", F.array())
    )


def load_exports(
    warehouse: Warehouse,
    archive: ExportArchive,
    exports: DataFrame,
    run: Run,
    *,
    replacing: Callable[[DataFrame], DataFrame] | None = None,
    numbered_within: Sequence[str] = (),
    skip_loaded: bool = False,
    resume: bool = False,
) -> None:
    """Write the cleaned rows of valid exports to the tables identified by their ``table_label``.

    Missing tables are created, even for an empty export. The files are read once, regardless of the
    number of categories; ``exports`` is read several times.

    Args:
        replacing: Maps exports to the keys of the stored records to delete in the same
            write. If omitted, the load is a plain append.
        numbered_within: The columns to partition by when assigning each record a ``position``, if any.
        skip_loaded: Skip exports whose rows are already in the target table.
        resume: Skip records already appended by an earlier attempt of the same run.
    """
    all_exports_df, days_by_category = exports, collect_days_by_category(exports)
    categories = list(days_by_category)
    if skip_loaded and (
        lineage_dfs := _read_stored_lineage(warehouse, archive, days_by_category)
    ):
        exports = materialize(_filter_unloaded_exports(exports, union_all(lineage_dfs)))
        days_by_category = collect_days_by_category(exports)
    get_category_rows = archive.rows_by_category(
        exports, days_by_category, numbered_within
    )

    def load_category(category: str) -> None:
        category_filter = F.col("category") == category
        spec = archive.spec(category)
        category_exports_df = exports.filter(category_filter)
        targets_df = (
            get_target_tables(archive, spec, all_exports_df.filter(category_filter))
            if warehouse.watcher
            else None
        )
        table = (
            _get_category_table(warehouse, archive, category, category_exports_df)
            if category in days_by_category
            else None
        )
        if table is None:
            if warehouse.watcher:
                warehouse.watcher(RecordChange(spec, targets=targets_df))
            return
        records_df = table.new_records(get_category_rows(category), run)
        if replacing:
            table.replace(
                days_by_category[category],
                replacing(category_exports_df),
                records_df,
                targets_df,
            )
        else:
            table.append(
                (
                    table.unwritten(records_df, run, days_by_category[category])
                    if resume
                    else records_df
                ),
                targets_df,
            )

    load_tasks = [partial(load_category, category) for category in categories]
    register_tables = partial(HostedTableRegistry(warehouse).create, all_exports_df)
    if warehouse.watcher:
        # Register the tables first: a watcher may read the registry, which must not be modified concurrently.
        register_tables()
    run_concurrently(
        warehouse.spark,
        load_tasks if warehouse.watcher else [*load_tasks, register_tables],
    )


def collect_days_by_category(exports: DataFrame) -> dict[str, set[str]]:
    """Return the dates covered by the exports, per category. Only distinct periods are collected to the driver."""
    days_by_category = defaultdict(set)
    for category, span, start in (
        exports.select("category", "span", "period_start").distinct().collect()
    ):
        days_by_category[category].update(map(str, Period(span, start).dates))
    return days_by_category


def _read_stored_lineage(
    warehouse: Warehouse, archive: ExportArchive, days_by_category: dict[str, set[str]]
) -> list[DataFrame]:
    """Read the lineage of the records stored on the given days, as one DataFrame per category that has any."""
    specs = [archive.spec(category) for category in days_by_category]
    tables = [
        get_record_table(warehouse, spec)
        for spec in specs
        if has_table(warehouse, spec)
    ]
    return [
        table.read(days_by_category[table.spec.category])
        .select(*_LOADED_PERIOD_KEY, "request_id")
        .dropna()
        for table in tables
        if days_by_category[table.spec.category] & table.partitions()
    ]


def _filter_unloaded_exports(exports: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Keep the exports whose period is not loaded, partially loaded, or loaded from a different export."""
    loaded_df = lineage_df.groupBy(*_LOADED_PERIOD_KEY).agg(
        F.count("*").alias("held_rows"), F.max("request_id").alias("held_id")
    )
    is_different_export = F.coalesce("held_id", "request_id") != F.col("request_id")
    needs_load = (or_zero("held_rows") != F.col("row_count")) | is_different_export
    return (
        exports.join(loaded_df, _LOADED_PERIOD_KEY, "left")
        .filter(needs_load)
        .drop("held_rows", "held_id")
    )


def _get_category_table(
    warehouse: Warehouse, archive: ExportArchive, category: str, exports: DataFrame
) -> RecordTable | None:
    """Return the category's table, or None if neither its spec nor any file has provided a schema yet."""
    spec = archive.spec(category)
    if spec.cells or has_table(warehouse, spec):
        return get_record_table(warehouse, spec)
    headers_df = materialize(archive.headers(exports).select("header"))
    return (
        None if headers_df.isEmpty() else get_record_table(warehouse, spec, headers_df)
    )
