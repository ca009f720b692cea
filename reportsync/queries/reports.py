"""Analytics queries: reports, data quality checks, approximate aggregates and predictive models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reportsync.analytics import (
    forecasts,
    health,
    ledgers,
    margins,
    members,
    shows,
    sketches,
    snapshots,
    takings,
)
from reportsync.queries.scenario import (
    NOW,
    RETENTION_CUTOFF,
    TODAY,
    create_seeded_warehouse,
)
from reportsync.sources.inputs import HOSTED_SPECS, Inputs
from reportsync.specs import GOODS, RECHARGES, SCREENINGS, SPENDING, STOCK, TICKETS

# The latest day with actuals in the hosted tables, which are current as of yesterday's daily job.
LAST_CLOSED_DAY = TODAY - timedelta(days=2)


def takings_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide revenue per business day after applying the current hourly refresh and retention policy."""
    inputs = Inputs(spark, data_dir)
    return takings.revenue_after_refresh(inputs.archive, inputs.records(TICKETS), NOW)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly ticket, goods and recharge revenue by cinema, region and chain."""
    inputs = Inputs(spark, data_dir)
    return takings.revenue_rollup(
        inputs.tables(TICKETS, GOODS, RECHARGES), inputs.table("cinemas")
    )


def film_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling films for each business day."""
    return takings.rank_films(Inputs(spark, data_dir).records(TICKETS))


def film_running_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's cumulative box office revenue as of each sale."""
    return takings.film_cumulative_revenue(Inputs(spark, data_dir).records(TICKETS))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original sale."""
    return takings.match_refunds(Inputs(spark, data_dir).records(TICKETS))


def goods_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goods revenue per visitor by cinema and week."""
    inputs = Inputs(spark, data_dir)
    return takings.goods_revenue_per_visitor(
        inputs.records(GOODS), inputs.records(SCREENINGS), LAST_CLOSED_DAY
    )


def coupon_subsidies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coupon usage and subsidies by month, template and payer."""
    return takings.coupon_subsidies(Inputs(spark, data_dir).archive, NOW)


def hall_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping shows in the same hall."""
    return shows.find_hall_conflicts(Inputs(spark, data_dir).records(SCREENINGS))


def occupancy_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seat occupancy of past shows by hall type, weekday and hour."""
    return shows.occupancy_by_slot(
        Inputs(spark, data_dir).records(SCREENINGS), LAST_CLOSED_DAY
    )


def ticket_screening_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each completed show in the ticket retention window against its ticket records."""
    inputs = Inputs(spark, data_dir)
    return shows.reconcile_with_tickets(
        inputs.records(SCREENINGS),
        inputs.records(TICKETS),
        RETENTION_CUTOFF.date(),
        LAST_CLOSED_DAY,
    )


def card_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recharge's reported balance with the balance expected from the card's transaction history."""
    inputs = Inputs(spark, data_dir)
    return ledgers.check_card_balances(
        inputs.records(RECHARGES), inputs.records(SPENDING)
    )


def card_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly settlement amounts that card issuers owe other cinemas."""
    inputs = Inputs(spark, data_dir)
    return ledgers.compute_card_settlements(
        inputs.records(RECHARGES), inputs.records(SPENDING)
    )


def card_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's member card sales against the card spending report."""
    return ledgers.reconcile_card_payments(
        *map(Inputs(spark, data_dir).records, (TICKETS, GOODS, SPENDING))
    )


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's activity, transaction amounts, primary cinema and chain-wide rank."""
    return members.member_profiles(
        *map(Inputs(spark, data_dir).records, (TICKETS, GOODS, RECHARGES))
    )


def stock_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discrepancies within each stock count and between consecutive counts."""
    return ledgers.reconcile_stock_balances(Inputs(spark, data_dir).records(STOCK))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness as the latest request that received a response, per cinema and category."""
    inputs = Inputs(spark, data_dir)
    return health.table_freshness(
        inputs.table("cinemas"), inputs.table("export_requests"), NOW
    )


def plan_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods whose latest export is invalid and should be retried."""
    return health.find_periods_to_retry(Inputs(spark, data_dir).archive, NOW)


def hosted_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hosted table with its size, date range and latest load."""
    return health.table_inventory(
        Inputs(spark, data_dir).tables(*HOSTED_SPECS.values())
    )


def find_hand_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticket and recharge cells that were manually edited in the hosted service."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.tables(*inputs.archive.configured([TICKETS, RECHARGES]))
    return health.find_manual_edits(inputs.table("record_pages"), tables)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from the ticket, goods and screening tables."""
    return health.find_coverage_gaps(
        Inputs(spark, data_dir).tables(TICKETS, GOODS, SCREENINGS)
    )


def reconcile_with_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the goods and card tables against the monthly exports by day."""
    inputs = Inputs(spark, data_dir)
    return health.reconcile_with_monthly_exports(
        inputs.archive, inputs.tables(GOODS, RECHARGES, SPENDING), NOW
    )


def missed_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticket sales that arrived after a day's last hourly refresh."""
    return health.find_missed_late_sales(Inputs(spark, data_dir).archive)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged rows in each ticket snapshot."""
    return snapshots.count_snapshot_changes(Inputs(spark, data_dir).archive)


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the version history (SCD Type 2) of each scheduled show."""
    inputs = Inputs(spark, data_dir)
    history = snapshots.store_schedule_history(
        create_seeded_warehouse(inputs), inputs.archive
    ).read()
    return history.select(
        "cinema_id",
        "business_date",
        "show_no",
        "version_no",
        *snapshots.SHOW_TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "ending",
    )


def presale_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advance sales per film and show date as of each daily snapshot."""
    return snapshots.presale_progress(Inputs(spark, data_dir).archive)


def approx_film_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct member count per film from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    sketch_table = sketches.store_audience_sketches(
        create_seeded_warehouse(inputs), inputs.records(TICKETS)
    )
    return sketches.estimate_film_audience(sketch_table.read())


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the load latency from the point of sale to the hosted tables."""
    return sketches.load_delay_quantiles(
        Inputs(spark, data_dir).tables(TICKETS, GOODS, RECHARGES, SPENDING, STOCK)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticket column by load month."""
    return sketches.profile_columns(Inputs(spark, data_dir).records(TICKETS), TICKETS)


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast attendance for the shows in the last four weeks and all upcoming shows."""
    return forecasts.forecast_attendance(
        Inputs(spark, data_dir).records(SCREENINGS), TODAY - timedelta(weeks=4)
    )


def expected_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual daily ticket row counts per cinema, from three weeks ago to four days ago."""
    tickets = Inputs(spark, data_dir).records(TICKETS)
    return forecasts.check_load_volume(
        tickets, TODAY - timedelta(weeks=3), TODAY - timedelta(days=4)
    )


def refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each sale in the last three weeks."""
    tickets = Inputs(spark, data_dir).records(TICKETS)
    return forecasts.score_refund_risk(
        tickets, TICKETS.day_start(TODAY - timedelta(weeks=3))
    )


def goods_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross margin per product, cinema and month, using the stock cost as of each sale."""
    inputs = Inputs(spark, data_dir)
    return margins.goods_margins(inputs.records(GOODS), inputs.records(STOCK))


def card_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly member card usage for cohorts defined by issuing cinema and issue month."""
    inputs = Inputs(spark, data_dir)
    return members.card_cohorts(
        inputs.archive, inputs.records(SPENDING), inputs.records(RECHARGES), NOW
    )
