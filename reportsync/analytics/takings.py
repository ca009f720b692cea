"""Revenue analytics by day, cinema, film and coupon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportsync.analytics.shows import get_latest_shows
from reportsync.functions.cells import TOTAL_TYPE, number, or_zero, total
from reportsync.functions.times import month_start, whole_seconds_between
from reportsync.operators.changes import union_all
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import top_n_per_group, with_previous_non_null
from reportsync.operators.selection import timed, with_event_time
from reportsync.periods import MONTH
from reportsync.plans.refresh import (
    RETENTION_DAYS,
    get_latest_ticket_snapshots,
    with_deleted_flag,
)
from reportsync.scratch import materialize
from reportsync.sources.exports import ExportArchive, in_categories
from reportsync.specs import COUPONS, GOODS, TICKETS, ReportSpec

UNKNOWN_REGION = "unknown"
TOP_FILMS = 10


def revenue_after_refresh(
    archive: ExportArchive,
    tickets: DataFrame,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute chain-wide row counts and revenue per business day after applying refresh and retention at ``now``."""
    group_key = ["cinema_id", "business_date"]
    agg_exprs = [
        F.count("*").alias("row_count"),
        total(number("ticket_count")).alias("net_tickets"),
        total(number("paid_amount")).alias("takings"),
    ]
    exports = get_latest_ticket_snapshots(archive, now)
    stored = with_deleted_flag(
        with_event_time(tickets, TICKETS).groupBy(*group_key).agg(*agg_exprs),
        exports,
        now.date(),
        retention_days,
    )
    retained = stored.filter(
        ~F.col("deleted") & F.col("business_date").isNotNull()
    ).drop("deleted")
    inserted = (
        archive.rows(exports)
        .select(*group_key, *TICKETS.pick("ticket_count", "paid_amount"))
        .groupBy(*group_key)
        .agg(*agg_exprs)
    )
    return (
        union_all([retained, inserted])
        .groupBy("business_date")
        .agg(
            F.count("*").alias("cinema_count"),
            F.sum("row_count").alias("row_count"),
            total("net_tickets").alias("net_tickets"),
            total("takings").alias("takings"),
        )
    )


def revenue_rollup(
    sources: Sequence[tuple[ReportSpec, DataFrame]], cinemas: DataFrame
) -> DataFrame:
    """Roll up each source's monthly row count and amount at cinema, region and chain grain."""
    transactions = union_all(
        timed(records, spec).select(
            F.lit(spec.base_label).alias("source"),
            month_start("business_date").alias("month_start"),
            "cinema_id",
            number(spec.amount_cell).alias("amount"),
        )
        for spec, records in sources
    )
    group_cols = ["source", "month_start", "region_name", "cinema_id"]
    grain = F.when(F.grouping("region_name") == 1, "chain").when(
        F.grouping("cinema_id") == 1, "region"
    )
    return (
        transactions.groupBy("source", "month_start", "cinema_id")
        .agg(F.count("*").alias("row_count"), total("amount").alias("amount"))
        .join(cinemas.select("cinema_id", "region_name"), "cinema_id", "left")
        .fillna({"region_name": UNKNOWN_REGION})
        .groupingSets([group_cols, group_cols[:3], group_cols[:2]], *group_cols)
        .agg(
            grain.otherwise("cinema").alias("grain"),
            F.sum("row_count").alias("row_count"),
            total("amount").alias("amount"),
        )
        .select(
            "source",
            "month_start",
            "grain",
            "region_name",
            "cinema_id",
            "row_count",
            "amount",
        )
    )


def rank_films(tickets: DataFrame, top_n: int = TOP_FILMS) -> DataFrame:
    """Return the top films by box office for each business day, breaking ties by ascending film code."""
    group_key = ["business_date", "film_code"]
    film_totals = (
        _select_film_sales(tickets)
        .groupBy(*group_key)
        .agg(
            total("price").alias("box_office"),
            total("tickets").alias("net_tickets"),
            F.count_distinct("cinema_id").alias("cinema_count"),
        )
    )
    order_by = [F.desc("box_office"), "film_code"]
    ranked = top_n_per_group(
        film_totals,
        ["business_date"],
        order_by,
        top_n,
        spread_by="film_code",
        name="film_rank",
    )
    return ranked.select(
        *group_key, "film_rank", "box_office", "net_tickets", "cinema_count"
    )


def film_cumulative_revenue(tickets: DataFrame) -> DataFrame:
    """Return each sale with its film's chain-wide running totals up to and including that second.

    To avoid skew, a popular film's sales are never sorted in a single task. They are pre-aggregated per
    second, accumulated within each day (at most 86,400 seconds) and offset by the film's prior-day totals.
    """
    sales = _select_film_sales(tickets)
    film_day_key = ["film_code", "business_date"]
    prior_days_window = (
        Window.partitionBy("film_code")
        .orderBy("business_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(*film_day_key)
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = {"price": "running_box_office", "tickets": "running_tickets"}
    per_second_totals = sales.groupBy(*film_day_key, "event_time").agg(
        *(total(name).alias(name) for name in measures)
    )
    # Each day's opening totals become an extra row, which sorts first because its event_time is null.
    opening_totals = per_second_totals.groupBy(*film_day_key).agg(
        *(F.sum(total(name)).over(prior_days_window).alias(name) for name in measures)
    )
    running_exprs = (
        F.sum(name).over(intraday_window).cast(TOTAL_TYPE).alias(output_name)
        for name, output_name in measures.items()
    )
    running_totals = per_second_totals.unionByName(
        opening_totals, allowMissingColumns=True
    ).select("film_code", "event_time", *running_exprs)
    return skew_join(
        sales, running_totals, ["film_code", "event_time"], spread_by="record_id"
    ).select(
        "record_id",
        "film_code",
        F.col("event_time").alias("sold_at"),
        *measures.values(),
    )


def match_refunds(tickets: DataFrame) -> DataFrame:
    """Match each refund to the latest sale of its ticket at or before the refund, with nulls if there is none.

    This as-of join sorts refunds and sales together and takes the sale preceding each refund, so a heavily
    reused ticket number costs one sort rather than a quadratic number of comparisons.
    """
    ticket_key = ["cinema_id", "ticket_no"]
    transactions = with_event_time(tickets, TICKETS).select(
        *ticket_key,
        "record_id",
        "event_time",
        "channel",
        number("ticket_count").alias("tickets"),
    )
    is_refund = F.col("tickets") < 0
    refunds = transactions.filter(is_refund)
    sales = transactions.filter(
        (F.col("tickets") > 0) & F.col("event_time").isNotNull()
    )
    candidate_sales = skew_join(
        sales,
        refunds.select(*ticket_key).dropna().distinct(),
        ticket_key,
        "left_semi",
        spread_by="record_id",
    )
    sale_struct = F.when(~is_refund, F.struct("record_id", "event_time", "channel"))
    order_by = ["event_time", is_refund, F.desc("record_id")]
    return (
        with_previous_non_null(
            union_all([refunds, candidate_sales]),
            ticket_key,
            order_by,
            sale_struct,
            "sale",
        )
        .filter(is_refund)
        .select(
            "record_id",
            *ticket_key,
            F.col("sale.record_id").alias("sale_record_id"),
            whole_seconds_between("sale.event_time", "event_time").alias(
                "seconds_after_sale"
            ),
            "sale.channel",
        )
    )


def goods_revenue_per_visitor(
    goods: DataFrame, screenings: DataFrame, last_day: date
) -> DataFrame:
    """Compute goods revenue per admitted visitor by cinema and week (starting Monday), through ``last_day``."""
    join_key = ["cinema_id", "week_start"]
    week_start = F.trunc("business_date", "week").alias("week_start")
    in_date_range = F.col("business_date") <= last_day
    weekly_sales = (
        with_event_time(goods, GOODS)
        .filter(in_date_range)
        .groupBy("cinema_id", week_start)
        .agg(
            total(number("paid_amount")).alias("goods_takings"),
            F.count_distinct("order_no").alias("goods_orders"),
        )
    )
    weekly_attendance = (
        get_latest_shows(screenings, "attendance")
        .filter(in_date_range)
        .groupBy("cinema_id", week_start)
        .agg(total(number("attendance")).alias("visitors"))
    )
    revenue_per_visitor = F.when(
        F.col("visitors") > 0,
        F.col("goods_takings").cast("double") / F.col("visitors").cast("double"),
    )
    return (
        weekly_sales.join(weekly_attendance, join_key, "full")
        .select(
            *join_key,
            *(
                or_zero(name).alias(name)
                for name in ("goods_takings", "goods_orders", "visitors")
            ),
        )
        .withColumn("takings_per_visitor", revenue_per_visitor)
    )


def coupon_subsidies(archive: ExportArchive, now: datetime) -> DataFrame:
    """Aggregate coupon usage by month, template and payer. A cinema's monthly export supersedes its daily exports."""
    month_key = ["cinema_id", "month_start"]
    current_exports = archive.current(in_categories([COUPONS]), now).withColumn(
        "month_start", month_start("period_start")
    )
    monthly_exports = current_exports.filter(F.col("span") == MONTH)
    exports = materialize(
        union_all(
            [
                monthly_exports,
                current_exports.join(monthly_exports, month_key, "left_anti"),
            ]
        )
    )
    dimension_cols = ["coupon_template_code", "subsidy_payer"]
    measure_cols = ["coupon_count", "coupon_paid", "subsidy_amount"]
    return (
        archive.rows(exports)
        .select(*month_key, *COUPONS.pick(*dimension_cols, *measure_cols))
        .fillna("none", dimension_cols)
        .groupBy("month_start", *dimension_cols)
        .agg(
            F.count("*").alias("redemptions"),
            F.count_distinct("cinema_id").alias("cinema_count"),
            *(total(number(name)).alias(name) for name in measure_cols),
        )
    )


def _select_film_sales(tickets: DataFrame) -> DataFrame:
    return timed(tickets.filter(F.col("film_code").isNotNull()), TICKETS).select(
        *("record_id", "cinema_id", "film_code", "event_time", "business_date"),
        number("ticket_price").alias("price"),
        number("ticket_count").alias("tickets"),
    )
