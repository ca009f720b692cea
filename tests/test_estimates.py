"""Test sketch estimates against exact results, and models on held-out days."""

import math
from datetime import date, datetime
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from reportsync import Inputs
from reportsync.analytics import forecasts
from reportsync.specs import SCREENINGS, TICKETS
from tests.support.compare import collect_sorted_rows
from tests.support.plain import parse_number


def assert_close_counts(estimates, exact):
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - exact[key]) <= max(2, 0.05 * exact[key]) for key in exact
    )


def mean_absolute_error(pairs):
    return mean(abs(float(actual) - float(predicted)) for actual, predicted in pairs)


def test_models_do_not_leak_holdout_data(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    holdout_start = date(2024, 3, 16)
    screenings = inputs.records(SCREENINGS)
    tickets = inputs.records(TICKETS)
    masked_screenings = screenings.withColumn(
        "attendance", F.when(SCREENINGS.day() < holdout_start, F.col("attendance"))
    )
    without_holdout_refunds = tickets.filter(
        (TICKETS.day() < holdout_start) | ~F.col("ticket_count").startswith("-")
    )
    cases = [
        (
            lambda df: forecasts.forecast_attendance(df, holdout_start),
            screenings,
            masked_screenings,
        ),
        (
            lambda df: forecasts.check_load_volume(
                df, holdout_start, date(2024, 4, 2)
            ).drop("actual_rows", "flag"),
            tickets,
            without_holdout_refunds,
        ),
        (
            lambda df: forecasts.score_refund_risk(df, datetime(2024, 3, 16, 6)).select(
                "record_id", F.round("refund_probability", 6)
            ),
            tickets,
            without_holdout_refunds,
        ),
    ]
    for model, full_df, masked_df in cases:
        assert collect_sorted_rows(model(full_df)) == collect_sorted_rows(
            model(masked_df)
        )
