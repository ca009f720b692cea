"""Reports and checks on the show schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import number, or_zero, total
from reportsync.functions.times import minute_of_day, parse_date, add_minutes
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import last_per_group
from reportsync.scratch import materialize
from reportsync.specs import SCREENINGS

SHOW_KEY = ["cinema_id", "show_no"]
MINUTES_PER_DAY = 24 * 60


def get_latest_shows(screenings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest loaded record per show, with ``business_date`` and ``columns``. Skips null show numbers."""
    keyed_screenings = screenings.filter(F.col("show_no").isNotNull()).select(
        *SHOW_KEY,
        "loaded_at",
        "record_id",
        SCREENINGS.day().alias("business_date"),
        *columns,
    )
    return last_per_group(keyed_screenings, SHOW_KEY, ["loaded_at", "record_id"]).drop(
        "loaded_at", "record_id"
    )


def find_hall_conflicts(screenings: DataFrame) -> DataFrame:
    """Return pairs of shows that overlap in the same hall; back-to-back shows are not conflicts.

    The self-join is binned by hour: a show joins only to shows that start in an hour during which it runs. Cost thus
    scales with the number of conflicts, not quadratically with a hall's shows. Both sides share one materialized input.
    """
    hall_key = ["cinema_id", "hall_code"]
    duration = number("film_minutes")
    start_minute = minute_of_day("show_time")
    start_epoch_minute = (
        F.unix_date("business_date").cast("bigint") * MINUTES_PER_DAY + start_minute
    )
    shows = materialize(
        get_latest_shows(screenings, "hall_code", "show_time", "film_minutes")
        .filter(F.col("hall_code").isNotNull() & start_epoch_minute.isNotNull())
        .filter(duration.between(1, MINUTES_PER_DAY) & (duration % 1 == 0))
        .select(
            *hall_key,
            add_minutes("business_date", start_minute).alias("starts_at"),
            F.struct(
                start_epoch_minute.alias("start"),
                "show_no",
                (start_epoch_minute + duration.cast("bigint")).alias("end"),
            ).alias("show"),
        )
    )
    first_hour = F.floor(F.col("show.start") / 60)
    last_hour = F.floor((F.col("show.end") - 1) / 60)
    hour_bins = F.explode(F.sequence(first_hour, last_hour))
    running_shows = shows.select(
        *hall_key, hour_bins.alias("hour"), F.col("show").alias("first")
    )
    starting_shows = shows.select(
        *hall_key, first_hour.alias("hour"), F.col("show").alias("second"), "starts_at"
    )
    return (
        skew_join(running_shows, starting_shows, [*hall_key, "hour"], spread_by="first")
        .filter(
            (F.col("first") < F.col("second"))
            & (F.col("second.start") < F.col("first.end"))
        )
        .select(
            *hall_key,
            F.col("first.show_no").alias("first_show_no"),
            F.col("second.show_no").alias("second_show_no"),
            F.col("starts_at").alias("overlap_start"),
            (F.least("first.end", "second.end") - F.col("second.start"))
            .cast("int")
            .alias("overlap_minutes"),
        )
    )


def occupancy_by_slot(screenings: DataFrame, end_date: date) -> DataFrame:
    """Compute seat occupancy for shows through ``end_date``, by hall type, weekday (Monday is 1) and start hour."""
    return (
        get_latest_shows(screenings, "hall_type", "show_time", "attendance", "seats")
        .filter(F.col("business_date") <= end_date)
        .select(
            F.coalesce("hall_type", F.lit("unknown")).alias("hall_type"),
            (F.weekday("business_date") + 1).alias("weekday"),
            F.floor(minute_of_day("show_time") / 60).cast("int").alias("start_hour"),
            number("attendance").alias("attendance"),
            number("seats").alias("seats"),
        )
        .filter(
            F.col("start_hour").isNotNull()
            & F.col("attendance").isNotNull()
            & (F.col("seats") > 0)
        )
        .groupBy("hall_type", "weekday", "start_hour")
        .agg(
            F.count("*").alias("shows"),
            total("attendance").alias("attendance"),
            total("seats").alias("seats"),
        )
        .withColumn(
            "occupancy",
            F.col("attendance").cast("double") / F.col("seats").cast("double"),
        )
    )


def reconcile_with_tickets(
    screenings: DataFrame, tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Reconcile each show's reported attendance and box office against the totals of its ticket records."""
    reported_totals = (
        get_latest_shows(screenings, "attendance", "box_office")
        .filter(F.col("business_date").between(start_date, end_date))
        .withColumns(
            {
                "reported_tickets": number("attendance"),
                "reported_amount": number("box_office"),
            }
        )
    )
    ticket_totals = (
        tickets.filter(
            F.col("show_no").isNotNull()
            & parse_date("show_date").between(start_date, end_date)
        )
        .groupBy(*SHOW_KEY)
        .agg(
            total(number("ticket_count")).alias("tickets"),
            total(number("ticket_price")).alias("amount"),
        )
    )
    sold_tickets = or_zero("tickets")
    sold_amount = or_zero("amount")
    is_match = (F.col("reported_tickets") == sold_tickets) & (
        F.col("reported_amount") == sold_amount
    )
    status = (
        F.when(F.col("business_date").isNull(), "no_screening")
        .when(is_match, "match")
        .otherwise("differs")
    )
    return reported_totals.join(ticket_totals, SHOW_KEY, "full").select(
        *SHOW_KEY,
        "reported_tickets",
        "reported_amount",
        sold_tickets.alias("sold_tickets"),
        sold_amount.alias("sold_amount"),
        status.alias("status"),
    )
