"""Filter records by event time. Times are compared as timestamps, and a null event time never matches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.literals import small_frame
from reportsync.functions.times import business_day, timestamp_literal
from reportsync.operators.joins import skew_join
from reportsync.operators.requests import get_period_dates
from reportsync.periods import DAY, Period
from reportsync.specs import ReportSpec

# A hosted table is identified by its cinema and label.
HOSTED_TABLE_KEY = ["cinema_id", "table_label"]
RECORD_KEY = [*HOSTED_TABLE_KEY, "record_id"]
# Stored-table column holding a record's actual business date, as a string, if it differs from the partition date.
STRAY_DAY = "stray_day"


def with_event_time(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add ``event_time`` and its ``business_date``; both are null for records without a timestamp."""
    return records.withColumn("event_time", spec.event_time()).withColumn(
        "business_date", business_day("event_time", spec.day_start_hour)
    )


def timed(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add ``event_time`` and ``business_date``, and drop records with a null event time."""
    return with_event_time(records, spec).filter(F.col("event_time").isNotNull())


def filter_before(records: DataFrame, spec: ReportSpec, cutoff: datetime) -> DataFrame:
    """Return the records strictly before the cutoff."""
    return _prefilter_date_range(records, spec, last=cutoff.date()).filter(
        F.col("event_time") < timestamp_literal(cutoff)
    )


def filter_since(records: DataFrame, spec: ReportSpec, cutoff: datetime) -> DataFrame:
    """Return the records at or after the cutoff."""
    return _prefilter_date_range(records, spec, first=cutoff.date()).filter(
        F.col("event_time") >= timestamp_literal(cutoff)
    )


def filter_on_dates(
    records: DataFrame, spec: ReportSpec, dates: Iterable[date | str]
) -> DataFrame:
    """Return the records on any of the given calendar dates, once each, with ``calendar_date`` added."""
    target_dates = sorted({_as_date(value) for value in dates})
    date_range = (target_dates[0], target_dates[-1]) if target_dates else ()
    return _with_calendar_date(
        _prefilter_date_range(records, spec, *date_range)
    ).filter(F.col("calendar_date").isin(target_dates))


def filter_on_first_date(
    records: DataFrame, spec: ReportSpec, tables: DataFrame | None = None
) -> DataFrame:
    """Return the records on each hosted table's earliest calendar date, optionally limited to ``tables``."""
    return _filter_on_boundary_date(records, spec, F.min, tables)


def filter_on_last_date(
    records: DataFrame, spec: ReportSpec, tables: DataFrame | None = None
) -> DataFrame:
    """Return the records on each hosted table's latest calendar date, optionally limited to ``tables``."""
    return _filter_on_boundary_date(records, spec, F.max, tables)


def filter_in_window(
    records: DataFrame,
    spec: ReportSpec,
    window: Callable[[date], Sequence[Period]],
    *run_dates: date,
) -> DataFrame:
    """Return the records whose business date is in a calendar window, once per run date whose window covers it.

    Adds ``run_date`` and the matching period's ``seq``, ``span`` and ``period``. The broadcast side
    has one row per date in each window, regardless of table size.
    """
    calendar_rows = [
        (day, run_date, seq, period.span, period.text)
        for run_date in run_dates
        for seq, period in enumerate(window(run_date), start=1)
        for day in period.dates
    ]
    days = [row[0] for row in calendar_rows]
    # The last business day extends into the next calendar date.
    date_range = (min(days), _add_days_clamped(max(days), 1)) if days else ()
    periods = small_frame(
        records.sparkSession,
        calendar_rows,
        "business_date date, run_date date, seq int, span string, period string",
    )
    return _prefilter_date_range(records, spec, *date_range).join(
        F.broadcast(periods), "business_date"
    )


def join_requests_to_records(
    records: DataFrame, spec: ReportSpec, requests: DataFrame
) -> DataFrame:
    """Join each valid request in the spec's category to its cinema's records for the requested period.

    Periods are exploded into dates, which turns the range join into an equi-join whose join key
    also partitions a large cinema's records by day.
    """
    dates = F.explode(get_period_dates())
    request_dates = requests.filter(F.col("category") == spec.category).select(
        "request_id", "cinema_id", "category", "period", dates.alias("business_date")
    )
    stored_records = with_event_time(records, spec).drop("request_id", "period")
    return skew_join(
        stored_records,
        request_dates,
        ["cinema_id", "business_date"],
        spread_by="record_id",
    )


def _prefilter_date_range(
    records: DataFrame, spec: ReportSpec, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Prefilter records to a calendar date range with pushdown predicates, then apply :func:`with_event_time`.

    The result may include records outside the range. For a stored table, only the matching date partitions are
    read, plus row groups in other partitions whose statistics show a ``stray_day`` in range. Only the year has
    a fixed width in the raw timestamp string, so no tighter bound on that string is safe.
    """
    if {STRAY_DAY, "business_date"} <= set(records.columns):
        date_bounds = (
            _add_days_clamped(first, -1 if spec.day_start_hour else 0).isoformat(),
            last.isoformat(),
        )
        partition_in_range = F.col("business_date").between(*date_bounds)
        out_of_partition_records = records.filter(
            ~partition_in_range & F.col(STRAY_DAY).between(*date_bounds)
        )
        records = records.filter(partition_in_range).unionByName(
            out_of_partition_records
        )
    return with_event_time(
        records.filter(
            spec.time_cell().between(f"{first.year:04d}-", f"{last.year:04d}-:")
        ),
        spec,
    )


def _add_days_clamped(day: date, days: int) -> date:
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def _with_calendar_date(records: DataFrame) -> DataFrame:
    return records.withColumn("calendar_date", F.col("event_time").cast("date"))


def _filter_on_boundary_date(
    records: DataFrame,
    spec: ReportSpec,
    agg_func: Callable[[str], Column],
    tables: DataFrame | None,
) -> DataFrame:
    dated_records = _with_calendar_date(
        records.withColumn("event_time", spec.event_time())
    )
    boundary_dates = dated_records.groupBy(*HOSTED_TABLE_KEY).agg(
        agg_func("calendar_date").alias("calendar_date")
    )
    if tables is not None:
        boundary_dates = boundary_dates.join(tables, HOSTED_TABLE_KEY, "left_semi")
    return skew_join(
        dated_records,
        boundary_dates,
        boundary_dates.columns,
        "left_semi",
        spread_by="record_id",
    )


def _as_date(value: date | str) -> date:
    if isinstance(value, date):
        return value
    period = Period.parse(value)
    if period.span != DAY:
        raise InvalidRequest(f"{value!r} is a month, not a date")
    return period.start
