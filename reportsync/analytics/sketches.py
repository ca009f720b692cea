"""Approximate aggregations using mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import is_number, number, quoted
from reportsync.functions.times import month_start, format_month, whole_seconds_between
from reportsync.operators.changes import union_all
from reportsync.operators.layout import prepare_scan_for_parsing
from reportsync.operators.selection import timed
from reportsync.sources.warehouse import Table, Warehouse
from reportsync.specs import TICKETS, ReportSpec

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14
# Maximum relative standard error for the distinct counts in a column profile.
PROFILE_ERROR = 0.015

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

ALL_TIME_PERIOD = "all"


def store_audience_sketches(warehouse: Warehouse, tickets: DataFrame) -> Table:
    """Store the member sale count and a HyperLogLog sketch of members per film and business day.

    Only the date partitions present in ``tickets`` are overwritten, so the sketches are retained after
    their source records are deleted.
    """
    sales = timed(
        tickets.dropna(subset=["film_code", "member_no"]).filter(
            number("ticket_count") > 0
        ),
        TICKETS,
    )
    sketches = sales.groupBy("film_code", "business_date").agg(
        F.count("*").alias("sale_rows"),
        F.hll_sketch_agg(F.xxhash64("member_no"), SKETCH_BITS).alias("members"),
    )
    table = Table(
        warehouse,
        "film_audience_sketches",
        sketches.schema,
        "business_date",
        ["film_code"],
    )
    table.overwrite_present(sketches)
    return table


def estimate_film_audience(sketches: DataFrame) -> DataFrame:
    """Return the sale count and approximate distinct members per film, by month and for all time (period ``all``)."""
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(format_month("business_date"), F.lit(ALL_TIME_PERIOD))),
        )
        .groupBy("film_code", "period")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"),
        )
    )


def load_delay_quantiles(tables: Sequence[tuple[ReportSpec, DataFrame]]) -> DataFrame:
    """Compute approximate quantiles of load delay (seconds from event time to load), per category and load month."""
    delays = union_all(
        timed(df, spec).select(
            F.lit(spec.category).alias("category"),
            month_start("loaded_at").alias("month_start"),
            whole_seconds_between("event_time", "loaded_at").alias("delay"),
        )
        for spec, df in tables
    )
    return (
        delays.groupBy("category", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx(
                "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(DELAY_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def profile_columns(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Profile each report column by load month: null and numeric counts, max length and approximate distinct count."""
    value = F.col("value")
    prepared_df = prepare_scan_for_parsing(
        df.selectExpr("loaded_at", *map(quoted, spec.cells))
    )
    return (
        prepared_df.withColumn("month_start", month_start("loaded_at"))
        .unpivot("month_start", list(map(quoted, spec.cells)), "column_name", "value")
        .groupBy("month_start", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_cells"),
            F.count_if(is_number(value)).alias("number_cells"),
            F.max(F.length(value)).alias("max_length"),
            F.approx_count_distinct(value, PROFILE_ERROR).alias("distinct_values"),
        )
    )
