"""Balance reconciliation for member cards and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import NUMBER_TYPE, TOTAL_TYPE, number, or_zero, total
from reportsync.functions.times import month_start
from reportsync.operators.changes import union_all
from reportsync.operators.ordering import with_previous_non_null
from reportsync.operators.selection import timed
from reportsync.specs import GOODS, RECHARGES, SPENDING, STOCK, TICKETS

# The pay_tool_code value for member card payments.
MEMBER_CARD_PAYMENT_CODE = "05"

STOCK_INFLOWS = (
    "opening_qty",
    "purchase_qty",
    "transfer_in_qty",
    "recall_qty",
    "adjust_qty",
)
STOCK_OUTFLOWS = (
    "return_qty",
    "transfer_out_qty",
    "issue_qty",
    "waste_qty",
    "sold_qty",
)


def check_card_balances(recharges: DataFrame, spends: DataFrame) -> DataFrame:
    """Check the balance after each recharge against the previous recharge and the payments in between.

    Each card's first recharge is skipped. Every event is tagged with the preceding recharge. Grouping by
    that tag combines an interval's payments with the recharge that ends it, avoiding a range join.
    """
    recharge_events = (
        timed(recharges, RECHARGES)
        .select(
            *("card_no", "event_time", "record_id"),
            number("recharge_amount").alias("added"),
            number("balance_after").alias("balance"),
        )
        .dropna()
    )
    payment_events = timed(
        spends.filter(F.col("card_no").isNotNull()), SPENDING
    ).select(
        "card_no", "event_time", "record_id", number("spent_amount").alias("spent")
    )
    is_recharge = F.col("balance").isNotNull()
    recharge_struct = F.when(is_recharge, F.struct("record_id", "added", "balance"))
    events = recharge_events.unionByName(payment_events, allowMissingColumns=True)
    expected_balance = (
        F.col("previous.balance") - F.col("spent_between") + F.col("next.added")
    ).cast(TOTAL_TYPE)
    return (
        with_previous_non_null(
            events,
            ["card_no"],
            ["event_time", ~is_recharge, "record_id"],
            recharge_struct,
            "previous",
        )
        .filter(F.col("previous").isNotNull())
        .groupBy("card_no", "previous")
        .agg(
            total("spent").alias("spent_between"), F.max(recharge_struct).alias("next")
        )
        .filter(F.col("next").isNotNull())
        .select(
            "next.record_id",
            "card_no",
            F.col("previous.record_id").alias("previous_record_id"),
            "spent_between",
            expected_balance.alias("expected_balance"),
            (F.col("next.balance") - expected_balance)
            .cast(TOTAL_TYPE)
            .alias("difference"),
        )
    )


def compute_card_settlements(recharges: DataFrame, spends: DataFrame) -> DataFrame:
    """Compute what each card issuer owes each other cinema per month: payments accepted minus recharges collected."""
    is_cross_cinema = F.col("cinema_code") != F.col("card_cinema_code")
    transactions = union_all(
        timed(df.filter(is_cross_cinema), spec).select(
            month_start("event_time").alias("month_start"),
            F.col("card_cinema_code").alias("issuer_code"),
            F.col("cinema_code").alias("serving_code"),
            F.lit(spec is SPENDING).alias("is_spend"),
            number(spec.amount_cell).alias("amount"),
        )
        for spec, df in ((SPENDING, spends), (RECHARGES, recharges))
    )
    is_spend = F.col("is_spend")
    amount = F.col("amount")
    return (
        transactions.groupBy("month_start", "issuer_code", "serving_code")
        .agg(
            F.count_if(is_spend).alias("spend_rows"),
            total(F.when(is_spend, amount)).alias("spent"),
            F.count_if(~is_spend).alias("recharge_rows"),
            total(F.when(~is_spend, amount)).alias("recharged"),
        )
        .withColumn(
            "owed_by_issuer", (F.col("spent") - F.col("recharged")).cast(TOTAL_TYPE)
        )
    )


def reconcile_card_payments(
    tickets: DataFrame, goods: DataFrame, spends: DataFrame
) -> DataFrame:
    """Reconcile sales paid by member card against the charges in the card spending report, per order.

    Refunds are excluded. Duplicates are kept, so data loaded twice shows up as a mismatch. Both sides
    are summed in a single aggregation, avoiding a join.
    """
    is_card_payment = F.col("pay_tool_code") == MEMBER_CARD_PAYMENT_CODE
    sources = (
        (TICKETS, tickets.filter(is_card_payment)),
        (GOODS, goods.filter(is_card_payment)),
        (SPENDING, spends),
    )
    entries = union_all(
        df.filter(F.col("order_no").isNotNull()).select(
            *("cinema_id", "order_no"),
            spec.event_time().alias("event_time"),
            F.lit(spec is SPENDING).alias("is_charge"),
            or_zero(number(spec.amount_cell)).alias("amount"),
        )
        for spec, df in sources
    )
    is_charge = F.col("is_charge")
    amount = F.col("amount")
    status = (
        F.when(F.col("charge_rows") == 0, "no_charge")
        .when(F.col("sale_rows") == 0, "no_sale")
        .when(F.col("sale_amount") == F.col("charged_amount"), "match")
        .otherwise("differs")
    )
    return (
        entries.filter(amount >= 0)
        .groupBy("cinema_id", "order_no")
        .agg(
            F.min("event_time").alias("first_at"),
            F.count_if(~is_charge).alias("sale_rows"),
            total(F.when(~is_charge, amount)).alias("sale_amount"),
            F.count_if(is_charge).alias("charge_rows"),
            total(F.when(is_charge, amount)).alias("charged_amount"),
        )
        .withColumn("status", status)
    )


def reconcile_stock_balances(stock: DataFrame) -> DataFrame:
    """Compare each stock count's closing quantity with its movements, and its opening with the previous closing."""
    product_key = ["cinema_id", "goods_code"]
    expected_closing = sum(map(number, STOCK_INFLOWS)) - sum(
        map(number, STOCK_OUTFLOWS)
    )
    stock_counts = timed(stock.filter(F.col("goods_code").isNotNull()), STOCK).select(
        *("record_id", *product_key, "event_time"),
        number("opening_qty").alias("opening"),
        number("closing_qty").alias("closing"),
        (number("closing_qty") - expected_closing)
        .cast(NUMBER_TYPE)
        .alias("movement_gap"),
    )
    closing_struct = F.struct("record_id", "closing")
    return with_previous_non_null(
        stock_counts,
        product_key,
        ["event_time", "record_id"],
        closing_struct,
        "previous",
    ).select(
        *("record_id", *product_key, "movement_gap"),
        F.col("previous.record_id").alias("previous_record_id"),
        (F.col("opening") - F.col("previous.closing"))
        .cast(NUMBER_TYPE)
        .alias("carry_gap"),
    )
