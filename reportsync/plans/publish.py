"""Jobs that publish a derived copy of a record table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import number
from reportsync.operators.routing import derive_table_label
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.session import run_concurrently
from reportsync.sources.records import table_name
from reportsync.sources.warehouse import Table, Warehouse
from reportsync.specs import ReportSpec

TICKET_NUMERIC_COLUMNS = ("ticket_count", "ticket_price", "paid_amount")


def cast_columns(
    records_df: DataFrame, spec: ReportSpec, numeric_columns: Sequence[str]
) -> DataFrame:
    """Cast the time column and ``numeric_columns``, and add ``business_date``. Codes and ids remain strings."""
    return records_df.withColumns(
        {
            spec.cells[spec.time_index]: spec.event_time(),
            **{name: number(name) for name in numeric_columns},
            "business_date": spec.day(),
        }
    )


def publish_typed(
    warehouse: Warehouse,
    records_df: DataFrame,
    spec: ReportSpec,
    numeric_columns: Sequence[str],
) -> tuple[Table, Table]:
    """Write records that cast successfully to a typed table, and the rest unchanged to a quarantine table.

    In the quarantine table, ``bad_columns`` lists the columns that were empty or failed to cast.
    """
    cast_exprs = {
        spec.cells[spec.time_index]: spec.event_time(),
        **{name: number(name) for name in numeric_columns},
    }
    bad_columns = F.concat_ws(
        ",", *(F.when(expr.isNull(), name) for name, expr in cast_exprs.items())
    )
    valid_df = cast_columns(records_df.filter(bad_columns == ""), spec, numeric_columns)
    invalid_df = records_df.withColumn("bad_columns", bad_columns).filter(
        F.col("bad_columns") != ""
    )
    typed_table = Table(
        warehouse,
        table_name(spec, "typed"),
        valid_df.schema,
        "business_date",
        HOSTED_TABLE_KEY,
    )
    quarantine_table = Table(
        warehouse,
        table_name(spec, "quarantined"),
        invalid_df.schema,
        "bad_columns",
        HOSTED_TABLE_KEY,
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(typed_table.overwrite_all, valid_df),
            partial(quarantine_table.overwrite_all, invalid_df),
        ],
    )
    return typed_table, quarantine_table


def reroute_records(
    warehouse: Warehouse, records_df: DataFrame, spec: ReportSpec, date_basis: str
) -> Table:
    """Write every record to its yearly or quarterly table, by ``run`` or ``event`` date.

    The output is partitioned by label. Each record's original label is kept in ``previous_label``.
    """
    routed_df = records_df.withColumns(
        {
            "previous_label": F.col("table_label"),
            "table_label": derive_table_label(spec, date_basis),
        }
    )
    table = Table(
        warehouse,
        table_name(spec, "refiled"),
        routed_df.schema,
        "table_label",
        ["cinema_id"],
    )
    table.overwrite_all(routed_df)
    return table
