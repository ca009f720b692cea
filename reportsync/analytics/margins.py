"""Gross margins on concessions and merchandise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import number, or_zero, total
from reportsync.functions.times import month_start
from reportsync.operators.ordering import with_previous_non_null
from reportsync.operators.selection import timed
from reportsync.specs import GOODS, STOCK

_COST_TYPE = "decimal(38,4)"


def goods_margins(goods: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute revenue, cost and gross margin per cinema, month and product. Returns count as negative sales.

    Each sale uses the average cost from the product's latest stock count as of the sale time, however old. The margin
    covers only ``costed_rows``: sales with such a count, a quantity and an amount. Counts and sales are merged in
    time order across evenly sized ranges, so a best-selling product does not skew the work onto a single task.
    """
    product_key = ["cinema_id", "goods_code"]
    common_cols = [*product_key, "event_time", "record_id"]
    stock_counts = timed(stock, STOCK).select(
        *common_cols,
        F.lit(False).alias("is_sale"),
        number("average_cost").alias("counted"),
    )
    sales = timed(goods, GOODS).select(
        *common_cols,
        F.lit(True).alias("is_sale"),
        number("quantity").alias("quantity"),
        number("paid_amount").alias("paid"),
    )
    events = stock_counts.dropna().unionByName(
        sales.dropna(subset="goods_code"), allowMissingColumns=True
    )
    costed_df = with_previous_non_null(
        events,
        product_key,
        ["event_time", "is_sale", "record_id"],
        F.col("counted"),
        "unit_cost",
    )
    cost = F.when(F.col("paid").isNotNull(), F.col("quantity") * F.col("unit_cost"))
    return (
        costed_df.filter("is_sale")
        .groupBy(
            "cinema_id", month_start("event_time").alias("month_start"), "goods_code"
        )
        .agg(
            F.count("*").alias("sale_rows"),
            total("paid").alias("takings"),
            F.count(cost).alias("costed_rows"),
            or_zero(F.sum(cost)).cast(_COST_TYPE).alias("cost"),
            or_zero(F.sum(F.col("paid") - cost)).cast(_COST_TYPE).alias("margin"),
        )
    )
