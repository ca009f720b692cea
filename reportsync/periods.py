"""Day and month periods, and the calendar windows that the jobs request."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from reportsync.errors import InvalidRequest

DAY = "day"
MONTH = "month"

_PERIOD_PATTERN = re.compile(r"([0-9]{4})-([0-9]{1,2})(?:-([0-9]{1,2}))?")


@dataclass(frozen=True)
class Period:
    """A single day or month, the granularity at which reports are exported."""

    span: str
    start: date

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(DAY, day)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(MONTH, date(year, month, 1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``Y-M-D`` as a day and ``Y-M`` as a month; zero padding is optional."""
        match = _PERIOD_PATTERN.fullmatch(text)
        if not match:
            raise InvalidRequest(f"{text!r} is neither Y-M-D nor Y-M")
        year, month, day = match.groups()
        try:
            return cls(
                DAY if day else MONTH, date(int(year), int(month), int(day or 1))
            )
        except ValueError as error:
            raise InvalidRequest(f"{text!r} is not in the calendar") from error

    @property
    def end(self) -> date:
        """The exclusive end date of the period."""
        return self.dates[-1] + timedelta(days=1)

    @property
    def dates(self) -> list[date]:
        num_days = (
            1
            if self.span == DAY
            else calendar.monthrange(self.start.year, self.start.month)[1]
        )
        return [self.start + timedelta(days=offset) for offset in range(num_days)]

    @property
    def text(self) -> str:
        """The zero-padded string used to compare periods."""
        return (
            self.start.isoformat() if self.span == DAY else self.start.isoformat()[:7]
        )


def get_consecutive_days(start_date: date, count: int) -> list[Period]:
    """Return ``count`` consecutive days, starting with ``start_date``."""
    return [Period.day(start_date + timedelta(days=offset)) for offset in range(count)]


def yesterday(today: date) -> Period:
    return Period.day(today - timedelta(days=1))


def last_days(today: date, count: int) -> list[Period]:
    """Return the ``count`` complete days before today, oldest first."""
    _validate_day_count(count)
    return get_consecutive_days(today - timedelta(days=count), count)


def next_days(today: date, count: int) -> list[Period]:
    """Return ``count`` days, starting with today."""
    _validate_day_count(count)
    return get_consecutive_days(today, count)


def month_to_date(today: date) -> list[Period]:
    """Return the complete days of the current month; empty on the first of the month."""
    return get_consecutive_days(today.replace(day=1), today.day - 1)


def year_to_date(today: date) -> list[Period]:
    """Return the fewest periods that cover the year through yesterday: complete months, then complete days."""
    return [
        Period.month(today.year, month) for month in range(1, today.month)
    ] + month_to_date(today)


def _validate_day_count(count: int) -> None:
    if count < 1:
        raise InvalidRequest(f"the number of days must be at least 1, not {count}")
