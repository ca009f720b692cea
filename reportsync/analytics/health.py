"""Freshness, completeness and reconciliation checks for the sync."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportsync.functions.cells import cell_array, number, or_zero, total
from reportsync.functions.envelopes import manifest_entries
from reportsync.functions.literals import explode_literal_rows, lookup
from reportsync.functions.times import business_day, month_start, add_minutes
from reportsync.operators.changes import union_all
from reportsync.operators.joins import skew_join
from reportsync.operators.requests import filter_valid_requests
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.periods import MONTH
from reportsync.scratch import materialize
from reportsync.sources.exports import (
    VALID_STATUS,
    REQUEST_ORDER,
    ExportArchive,
    is_day_request_for,
    good,
    requested_as_of,
    get_latest_exports,
    in_categories,
)
from reportsync.sources.pages import get_latest_records
from reportsync.specs import BUILT_IN_SPECS, TICKETS, ReportSpec

# How often each category is synced.
SYNC_INTERVALS = {
    **dict.fromkeys(BUILT_IN_SPECS, timedelta(hours=24)),
    TICKETS.category: timedelta(hours=1),
}

_REPORT_KEY = ["cinema_id", "category"]


def table_freshness(
    cinemas: DataFrame, requests: DataFrame, now: datetime
) -> DataFrame:
    """Return the last successful request time, failure counts and a staleness flag per cinema and report."""
    valid_requests = filter_valid_requests(requests).filter(
        requested_as_of(now) & F.col("category").isin(*SYNC_INTERVALS)
    )
    is_failed = manifest_entries("response").isNull().alias("failed")
    outcomes = materialize(
        valid_requests.select(*_REPORT_KEY, "request_id", "requested_at", is_failed)
    )
    last_success_at = F.col("last_answered_at")
    totals = outcomes.groupBy(*_REPORT_KEY).agg(
        F.max(F.when(~F.col("failed"), F.col("requested_at"))).alias(
            "last_answered_at"
        ),
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failures"),
    )
    recent_failures = (
        skew_join(
            outcomes.filter("failed"), totals, _REPORT_KEY, spread_by="request_id"
        )
        .filter(last_success_at.isNull() | (F.col("requested_at") > last_success_at))
        .groupBy(*_REPORT_KEY)
        .agg(F.count("*").alias("failures_since"))
    )
    freshness_cutoffs = explode_literal_rows(
        ((category, now - interval) for category, interval in SYNC_INTERVALS.items()),
        "category string, due_since timestamp_ntz",
    )
    return (
        cinemas.select("cinema_id", freshness_cutoffs)
        .join(totals, _REPORT_KEY, "left")
        .join(recent_failures, _REPORT_KEY, "left")
        .select(
            *_REPORT_KEY,
            last_success_at,
            *(
                or_zero(name).alias(name)
                for name in ("requests", "failures", "failures_since")
            ),
            (last_success_at.isNull() | (last_success_at < F.col("due_since"))).alias(
                "stale"
            ),
        )
    )


def find_periods_to_retry(archive: ExportArchive, now: datetime) -> DataFrame:
    """Return the periods whose latest export is invalid and needs a retry, with the failure reason.

    ``last_good_at`` is the request time of the last valid export, which serves as the fallback; null if there is none.
    """
    statuses = archive.assess(
        in_categories(archive.specs.values())
        & F.col("period").isNotNull()
        & requested_as_of(now)
    )
    return (
        statuses.groupBy(*_REPORT_KEY, "span", "period")
        .agg(
            F.count("*").alias("attempts"),
            F.max("requested_at").alias("last_tried_at"),
            F.max_by("status", F.struct(*REQUEST_ORDER)).alias("reason"),
            F.max(F.when(F.col("status") == VALID_STATUS, F.col("requested_at"))).alias(
                "last_good_at"
            ),
        )
        .filter(F.col("reason") != VALID_STATUS)
    )


def table_inventory(tables: Sequence[tuple[ReportSpec, DataFrame]]) -> DataFrame:
    """Return the record count, date range and last load time of each hosted table."""
    records = union_all(
        df.select(
            F.lit(spec.category).alias("category"),
            *HOSTED_TABLE_KEY,
            "loaded_at",
            spec.day().alias("day"),
        )
        for spec, df in tables
    )
    return records.groupBy("category", *HOSTED_TABLE_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("day").isNull()).alias("undated_records"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def find_manual_edits(
    pages: DataFrame, tables: Sequence[tuple[ReportSpec, DataFrame]]
) -> DataFrame:
    """Return the cells where a record's latest dumped version differs from the loaded version.

    These were edited in the hosted service and would be overwritten by the next refresh of their day.
    """
    key_cols = ["category", *HOSTED_TABLE_KEY, "record_id"]
    dumped_df = materialize(
        get_latest_records(pages, {spec.category: spec for spec, _ in tables})
    )
    loaded_df = union_all(
        df.select(
            F.lit(spec.category).alias("category"),
            *key_cols[1:],
            cell_array(spec.cells).alias("loaded"),
        )
        for spec, df in tables
    )
    col_names = lookup(
        {spec.category: spec.cells for spec, _ in tables}, "category", "array<string>"
    ).alias("column_name")
    cells = F.arrays_zip(
        col_names,
        F.col("loaded").alias("loaded_value"),
        F.col("cells").alias("dumped_value"),
    )
    # Dumped pages do not distinguish empty strings from nulls, so treat them as equal.
    is_edited = F.concat_ws("", "loaded_value") != F.concat_ws("", "dumped_value")
    return (
        dumped_df.hint("merge")
        .join(loaded_df, key_cols)
        .filter(F.col("cells") != F.col("loaded"))
        .select(*key_cols, "page_id", F.inline(cells))
        .filter(is_edited)
    )


def find_coverage_gaps(tables: Sequence[tuple[ReportSpec, DataFrame]]) -> DataFrame:
    """Return the ranges of missing dates between dates that have records, per category and cinema."""
    covered_days = union_all(
        df.select(
            F.lit(spec.category).alias("category"), "cinema_id", spec.day().alias("day")
        )
        for spec, df in tables
    ).distinct()
    previous_day = F.lag("day").over(Window.partitionBy(*_REPORT_KEY).orderBy("day"))
    return covered_days.select(
        "category",
        "cinema_id",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def reconcile_with_monthly_exports(
    archive: ExportArchive,
    tables: Sequence[tuple[ReportSpec, DataFrame]],
    now: datetime,
) -> DataFrame:
    """Reconcile the daily row counts and amounts of the given tables against their current monthly exports."""
    key_cols = [*_REPORT_KEY, "business_date"]
    export_filter = in_categories(spec for spec, _ in tables) & (F.col("span") == MONTH)
    exports = materialize(archive.current(export_filter, now))
    amount_indices = {
        spec.category: spec.cells.index(spec.amount_cell) for spec, _ in tables
    }
    amount_index = lookup(amount_indices, "category", "int")
    event_business_date = business_day(
        "event_time", archive.setting(lambda spec: spec.day_start_hour, "int")
    )
    export_totals = (
        archive.rows(exports)
        .groupBy(
            *key_cols, (event_business_date == F.col("business_date")).alias("in_month")
        )
        .agg(
            F.count("*").alias("export_rows"),
            total(number(F.get("cells", amount_index))).alias("export_amount"),
        )
    )
    table_totals = (
        union_all(
            df.select(
                "cinema_id",
                F.lit(spec.category).alias("category"),
                spec.day().alias("business_date"),
                number(spec.amount_cell).alias("amount"),
            )
            for spec, df in tables
        )
        .groupBy(*key_cols)
        .agg(F.count("*").alias("table_rows"), total("amount").alias("table_amount"))
        .withColumn("period_start", month_start("business_date"))
        .join(
            exports.select(*_REPORT_KEY, "period_start"), [*_REPORT_KEY, "period_start"]
        )
    )
    metrics = (
        or_zero(name).alias(name)
        for name in ("export_rows", "table_rows", "export_amount", "table_amount")
    )
    is_match = (F.col("export_rows") == F.col("table_rows")) & (
        F.col("export_amount") == F.col("table_amount")
    )
    return (
        export_totals.filter("in_month")
        .join(table_totals, key_cols, "full")
        .select(*key_cols, *metrics)
        .withColumn("matches", is_match)
    )


def find_missed_late_sales(archive: ExportArchive) -> DataFrame:
    """Count and sum the sales in each closed day's ticket export that occurred after its last hourly refresh."""
    day_key = ["cinema_id", "period_start"]
    exports = good(archive.assess(is_day_request_for(TICKETS)))
    is_closed = F.col("requested_at") >= add_minutes(
        "period_end", TICKETS.day_start_hour * 60
    )
    last_refreshes = (
        exports.filter(~is_closed & (F.col("run_kind") == "hourly"))
        .groupBy(*day_key)
        .agg(F.max("requested_at").alias("last_refresh_at"))
    )
    final_exports = materialize(
        get_latest_exports(exports.filter(is_closed)).join(last_refreshes, day_key)
    )
    is_late = F.col("event_time") > F.col("last_refresh_at")
    missed_totals = (
        archive.rows(final_exports)
        .select("request_id", is_late.alias("late"), *TICKETS.pick("paid_amount"))
        .groupBy("request_id")
        .agg(
            F.count_if("late").alias("rows"),
            total(F.when(F.col("late"), number("paid_amount"))).alias("amount"),
        )
    )
    return final_exports.join(missed_totals, "request_id", "left").select(
        "cinema_id",
        F.col("period_start").alias("business_date"),
        "last_refresh_at",
        F.col("row_count").alias("closed_rows"),
        or_zero("rows").alias("missed_rows"),
        or_zero("amount").alias("missed_amount"),
    )
