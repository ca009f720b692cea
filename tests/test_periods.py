from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reportsync.errors import InvalidRequest
from reportsync.periods import Period, last_days, month_to_date, next_days, year_to_date
from reportsync.specs import GOODS, STOCK, TICKETS, normalize_column_names


@pytest.mark.parametrize(
    ("text", "span", "canonical", "days"),
    [
        ("2024-02-29", "day", "2024-02-29", 1),
        ("2025-7-4", "day", "2025-07-04", 1),
        ("2024-2", "month", "2024-02", 29),
    ],
)
def test_parses_periods_with_or_without_zero_padding(text, span, canonical, days):
    period = Period.parse(text)
    assert (period.span, period.text, (period.end - period.start).days) == (
        span,
        canonical,
        days,
    )


@pytest.mark.parametrize(
    "text",
    ["2025-02-30", "2024", "2024-13", "2024-1-0", "0000-01", " 2024-01", "2024/01/01"],
)
def test_rejects_invalid_periods(text):
    with pytest.raises(InvalidRequest):
        Period.parse(text)


@given(st.dates(date(1999, 1, 1), date(2101, 1, 1)))
def test_year_to_date_covers_each_completed_day_once(today):
    covered_days = [day for period in year_to_date(today) for day in period.dates]
    year_start = today.replace(month=1, day=1)
    assert covered_days == [
        year_start + timedelta(days=offset)
        for offset in range((today - year_start).days)
    ]
    assert len(year_to_date(today)) == today.month + today.day - 2


def test_past_windows_exclude_today_and_future_windows_include_it():
    today = date(2024, 3, 1)
    assert [period.text for period in last_days(today, 2)] == [
        "2024-02-28",
        "2024-02-29",
    ]
    assert [period.text for period in next_days(today, 2)] == [
        "2024-03-01",
        "2024-03-02",
    ]
    assert month_to_date(today) == []


@pytest.mark.parametrize("window", [last_days, next_days])
def test_window_requires_at_least_one_day(window):
    with pytest.raises(InvalidRequest):
        window(date(2024, 3, 1), 0)


def test_table_labels_follow_routing_rules():
    day = date(2024, 12, 31)
    assert [spec.label(day) for spec in (TICKETS, GOODS, STOCK)] == [
        "tickets",
        "goods 2024",
        "stock Q4 2024",
    ]


@given(
    st.lists(
        st.sampled_from(["a", "A", "a_1", "", " ", "record_id", "x.y"]), max_size=8
    )
)
def test_normalized_column_names_are_unique_and_valid(header):
    names = normalize_column_names(header)
    assert len({name.lower() for name in names} - {"", " ", "record_id"}) == len(header)
