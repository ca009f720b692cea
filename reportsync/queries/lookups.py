"""Queries that filter and sort hosted records by event time."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync import periods
from reportsync.functions.cells import number
from reportsync.functions.times import format_time
from reportsync.operators import selection
from reportsync.operators.changes import union_all
from reportsync.operators.ordering import with_position
from reportsync.operators.requests import filter_valid_requests
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.plans.refresh import RETENTION_DAYS, SCHEDULE_DAYS
from reportsync.queries.scenario import TODAY
from reportsync.sources.inputs import Inputs
from reportsync.specs import GOODS, SCREENINGS, SPENDING, TICKETS


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, parsed and canonically formatted timestamp of each ticket and screening."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        inputs.records(spec)
        .select(
            F.lit(spec.category).alias("category"),
            "record_id",
            spec.time_cell().alias("raw_text"),
            spec.event_time().alias("parsed_at"),
        )
        .withColumn("canonical_text", format_time(F.col("parsed_at"), spec.accuracy))
        for spec in (TICKETS, SCREENINGS)
    )


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to all cinemas' tickets, ordered by sale time with nulls first."""
    tickets = Inputs(spark, data_dir).records(TICKETS)
    sale_times = tickets.select(
        "record_id", "cinema_id", TICKETS.event_time().alias("sold_at")
    )
    return with_position(sale_times, [], ["sold_at", "record_id"])


def order_by_date_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each screening table, ordered by show date, then by show time as a string."""
    screenings = Inputs(spark, data_dir).records(SCREENINGS)
    shows = screenings.select(
        "record_id", *HOSTED_TABLE_KEY, SCREENINGS.day().alias("show_date"), "show_time"
    )
    return with_position(
        shows, HOSTED_TABLE_KEY, ["show_date", "show_time", "record_id"]
    )


def last_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets from the last 14 completed business days."""
    date_window = partial(periods.last_days, count=RETENTION_DAYS)
    return selection.filter_in_window(
        Inputs(spark, data_dir).records(TICKETS), TICKETS, date_window, TODAY
    ).select(
        "record_id",
        "cinema_id",
        F.col("event_time").alias("sold_at"),
        "business_date",
        F.datediff("run_date", "business_date").alias("days_back"),
    )


def next_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screenings for today and the next 29 days."""
    date_window = partial(periods.next_days, count=SCHEDULE_DAYS)
    return selection.filter_in_window(
        Inputs(spark, data_dir).records(SCREENINGS), SCREENINGS, date_window, TODAY
    ).select(
        "record_id",
        "cinema_id",
        F.col("business_date").alias("show_date"),
        F.datediff("business_date", "run_date").alias("days_ahead"),
        *("show_time", "hall_name", "film_name"),
    )


def month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date card payments as of a month end, a month start and today."""
    run_dates = [date(2024, 3, 31), date(2024, 4, 1), TODAY]
    card_payments = Inputs(spark, data_dir).records(SPENDING)
    return selection.filter_in_window(
        card_payments, SPENDING, periods.month_to_date, *run_dates
    ).select(
        *("run_date", "record_id", "cinema_id"),
        F.col("event_time").alias("spent_at"),
        number("spent_amount").alias("spent_amount"),
    )


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date goods sales through yesterday, each with the monthly or daily request that covers it."""
    sales = selection.filter_in_window(
        Inputs(spark, data_dir).records(GOODS), GOODS, periods.year_to_date, TODAY
    )
    return sales.select(
        "record_id",
        "cinema_id",
        F.col("event_time").alias("sold_at"),
        "span",
        "period",
        "seq",
    )


def select_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid ticket and goods request to the stored records in its period."""
    inputs = Inputs(spark, data_dir)
    valid_requests = filter_valid_requests(inputs.table("export_requests"))
    return union_all(
        selection.join_requests_to_records(
            inputs.records(spec), spec, valid_requests
        ).select("request_id", "record_id", "category", "period", "business_date")
        for spec in (TICKETS, GOODS)
    )


def rows_on_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tickets and screenings by a list of calendar dates that includes unpadded and duplicate entries."""
    inputs = Inputs(spark, data_dir)
    dates = ["2024-02-29", "2024-3-31", "2024-04-05", "2024-04-05", "2024-06-01"]
    return union_all(
        selection.filter_on_dates(inputs.records(spec), spec, dates).select(
            F.lit(spec.category).alias("category"),
            "record_id",
            "cinema_id",
            "calendar_date",
        )
        for spec in (TICKETS, SCREENINGS)
    )


def rows_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goods sales strictly before April 2024."""
    sales = selection.filter_before(
        Inputs(spark, data_dir).records(GOODS), GOODS, datetime(2024, 4, 1)
    )
    return sales.select(
        "record_id", *HOSTED_TABLE_KEY, F.col("event_time").alias("sold_at")
    )


def rows_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets sold at or after the start of today's business day."""
    tickets = selection.filter_since(
        Inputs(spark, data_dir).records(TICKETS), TICKETS, TICKETS.day_start(TODAY)
    )
    return tickets.select(
        "record_id", *HOSTED_TABLE_KEY, F.col("event_time").alias("sold_at")
    )


def rows_on_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records on each goods table's earliest calendar date."""
    sales = selection.filter_on_first_date(
        Inputs(spark, data_dir).records(GOODS), GOODS
    )
    return sales.select("record_id", *HOSTED_TABLE_KEY, "calendar_date")


def rows_on_last_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records on each ticket table's latest calendar date."""
    tickets = selection.filter_on_last_date(
        Inputs(spark, data_dir).records(TICKETS), TICKETS
    )
    return tickets.select("record_id", *HOSTED_TABLE_KEY, "calendar_date")
