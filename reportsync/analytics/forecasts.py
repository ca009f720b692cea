"""Models trained on the synced tables: attendance, daily load volume and refund risk."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.analytics.factors import FactorEffect, FactorModel
from reportsync.analytics.shows import SHOW_KEY, get_latest_shows
from reportsync.functions.cells import number, or_zero
from reportsync.functions.times import (
    minute_of_day,
    timestamp_literal,
    parse_date,
    add_minutes,
    seconds_between,
)
from reportsync.operators.joins import skew_join
from reportsync.operators.selection import timed, with_event_time
from reportsync.scratch import materialize
from reportsync.specs import TICKETS

ATTENDANCE_EFFECTS = (
    FactorEffect(["weekday"], prior=20),
    FactorEffect(["start_hour"], prior=50),
    FactorEffect(["cinema_id"], prior=20),
    FactorEffect(["film_code"], prior=100),
)
VOLUME_EFFECTS = (
    FactorEffect(["cinema_id"], prior=1),
    FactorEffect(["weekday"], prior=200),
)

# An actual/expected row ratio below this suggests a missing or partial load; at or above its reciprocal, a duplicate.
LOW_VOLUME_SHARE = 0.5

REFUND_FEATURES = ["channel_risk", "lead", "lead_unknown", "price"]
REFUND_REGULARIZATION = 0.001


def forecast_attendance(screenings: DataFrame, start_date: date) -> DataFrame:
    """Predict attendance for every show on or after ``start_date``, training on earlier shows."""
    attendance = number("attendance")
    shows = materialize(
        get_latest_shows(screenings, "show_time", "film_code", "attendance").select(
            *SHOW_KEY,
            "film_code",
            F.col("business_date").alias("show_date"),
            F.weekday("business_date").alias("weekday"),
            F.floor(minute_of_day("show_time") / 60).alias("start_hour"),
            F.when(attendance < 0, 0).otherwise(attendance).alias("attendance"),
        )
    )
    train_df = shows.filter(
        (F.col("show_date") < start_date) & F.col("attendance").isNotNull()
    )
    upcoming_df = shows.filter(F.col("show_date") >= start_date).drop("attendance")
    model = FactorModel.fit(train_df, "attendance", ATTENDANCE_EFFECTS)
    return model.predict(upcoming_df, "predicted_attendance").select(
        *SHOW_KEY, "show_date", "predicted_attendance"
    )


def check_load_volume(
    tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag each cinema's daily row count in a date range as ``low``, ``ok`` or ``high`` relative to its history.

    Days with no records are treated as missing loads and excluded from training.
    """
    key_cols = ["cinema_id", "business_date"]
    weekday = F.weekday("business_date")
    daily_counts = materialize(
        with_event_time(tickets, TICKETS)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("rows"))
    )
    train_df = daily_counts.filter(F.col("business_date") < start_date).withColumn(
        "weekday", weekday
    )
    date_spine = (
        train_df.select("cinema_id")
        .distinct()
        .withColumn(
            "business_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .withColumn("weekday", weekday)
    )
    actual = or_zero("rows")
    expected = F.col("expected_rows")
    flag = F.when(actual < expected * LOW_VOLUME_SHARE, "low").when(
        actual >= expected / LOW_VOLUME_SHARE, "high"
    )
    return (
        FactorModel.fit(train_df, "rows", VOLUME_EFFECTS)
        .predict(date_spine, "expected_rows")
        .join(daily_counts, key_cols, "left")
        .select(
            *key_cols,
            actual.alias("actual_rows"),
            expected,
            flag.otherwise("ok").alias("flag"),
        )
    )


def score_refund_risk(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted refund probability and actual outcome for each sale at or after ``cutoff``.

    Trains a logistic regression on sales and refunds before the cutoff. There are only a few coarse features,
    so training uses their distinct combinations, weighted by count, instead of individual sales.
    The channel is target-encoded by its refund rate, so it needs one coefficient regardless of cardinality.
    """
    sales = materialize(_build_labelled_sales(tickets, cutoff))
    train_df = sales.filter("is_past")
    channel_model = FactorModel.fit(
        train_df, "label", [FactorEffect(["channel"], prior=2)]
    )

    def with_channel_features(df: DataFrame) -> DataFrame:
        return channel_model.predict(df, "channel_rate").withColumn(
            "channel_risk", F.log("channel_rate")
        )

    if channel_model.mean in (0, 1):
        probability = F.lit(channel_model.mean)
    else:
        examples = with_channel_features(
            train_df.groupBy(
                "label", "channel", "lead", "lead_unknown", "price"
            ).count()
        )
        vectors = VectorAssembler(
            inputCols=REFUND_FEATURES, outputCol="features"
        ).transform(materialize(examples))
        model = LogisticRegression(
            weightCol="count", regParam=REFUND_REGULARIZATION, tol=1e-5
        ).fit(vectors)
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(REFUND_FEATURES, model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    scoring_df = with_channel_features(sales.filter("NOT is_past"))
    return scoring_df.select(
        "record_id", "refunded", probability.alias("refund_probability")
    )


def _build_labelled_sales(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Build point-in-time features for each sale; ``label`` counts only refunds before the cutoff."""
    ticket_key = ["cinema_id", "ticket_no"]
    keyed_tickets = tickets.filter(F.col("ticket_no").isNotNull())
    is_past = F.col("event_time") < timestamp_literal(cutoff)
    refunds = (
        with_event_time(keyed_tickets.filter(number("ticket_count") < 0), TICKETS)
        .groupBy(*ticket_key)
        .agg(F.bool_or(is_past.eqNullSafe(True)).alias("before_cutoff"))
    )
    show_start = add_minutes(parse_date("show_date"), minute_of_day("show_time"))
    lead_minutes = seconds_between("event_time", show_start).cast("double") / 60
    sales = timed(keyed_tickets.filter(number("ticket_count") > 0), TICKETS)
    return skew_join(sales, refunds, ticket_key, "left", spread_by="record_id").select(
        "record_id",
        "channel",
        _log_bucket(lead_minutes).alias("lead"),
        lead_minutes.isNull().cast("double").alias("lead_unknown"),
        _log_bucket(number("ticket_price").cast("double")).alias("price"),
        is_past.alias("is_past"),
        F.col("before_cutoff").isNotNull().alias("refunded"),
        F.col("before_cutoff").eqNullSafe(True).cast("double").alias("label"),
    )


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a coarse log scale; null and negative values map to 0."""
    return F.floor(2 * F.log1p(F.greatest(value, F.lit(0.0)))).cast("double")
