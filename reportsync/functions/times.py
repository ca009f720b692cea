"""Wall-clock date and time helpers. Timestamps stay ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportsync.functions.cells import as_column, cast_if_matches, matches_pattern

DAY_PRECISION = "day"

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
TIME_OF_DAY_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_date(cell: Column | str) -> Column:
    """Parse a ``Y-M-D`` date with optional zero padding. Invalid input returns null."""
    return cast_if_matches(cell, DATE_PATTERN, "date")


def parse_time(cell: Column | str, accuracy: str = "seconds") -> Column:
    """Parse ``Y-M-D`` as midnight at day precision, or ``Y-M-D H:M:S`` otherwise. Invalid input returns null."""
    if accuracy == DAY_PRECISION:
        return parse_date(cell).cast("timestamp_ntz")
    return cast_if_matches(cell, TIMESTAMP_PATTERN, "timestamp_ntz")


def format_time(timestamp: Column, accuracy: str = "seconds") -> Column:
    """Format a timestamp as a canonical, zero-padded string."""
    return (timestamp.cast("date") if accuracy == DAY_PRECISION else timestamp).cast(
        "string"
    )


def business_day(timestamp: Column | str, start_hour: Column | int) -> Column:
    """Return the business date of a timestamp, where each business day begins at ``start_hour``."""
    return (
        as_column(timestamp) - F.make_dt_interval(F.lit(0), F.lit(start_hour))
    ).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def format_month(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def minute_of_day(cell: Column | str) -> Column:
    """Convert ``H:MM`` or ``HH:MM`` to minutes since midnight. Invalid input returns null."""
    hour, minute = (
        F.substring_index(cell, ":", count).try_cast("int") for count in (1, -1)
    )
    return F.when(matches_pattern(cell, TIME_OF_DAY_PATTERN), hour * 60 + minute)


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add wall-clock minutes to a timestamp. A date is treated as midnight."""
    return as_column(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(minutes)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return :func:`seconds_between` rounded down to an integer."""
    return F.floor(seconds_between(start, end)).cast("bigint")
