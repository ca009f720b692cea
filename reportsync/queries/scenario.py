"""Fixed reference times and initial warehouse state shared by the queries."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from reportsync.plans.refresh import get_retention_start
from reportsync.scratch import register_cleanup, new_scratch_path
from reportsync.sources.inputs import Inputs
from reportsync.sources.records import import_hosted
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import TICKETS, ReportSpec

NOW = datetime(2024, 4, 6, 15, 30)
TODAY = NOW.date()
DAILY_TICK = datetime.combine(TODAY, time(8, 15))
LAST_TICK = datetime.combine(TODAY + timedelta(days=1), time(12))
RETENTION_CUTOFF = TICKETS.day_start(get_retention_start(TODAY))


def create_seeded_warehouse(inputs: Inputs, *specs: ReportSpec) -> Warehouse:
    """Create a warehouse seeded with the hosted records for ``specs``. It is dropped when the scratch scope exits."""
    warehouse = Warehouse(inputs.spark, new_scratch_path(inputs.spark, "warehouse"))
    register_cleanup(
        lambda: inputs.spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    )
    if specs:
        import_hosted(warehouse, inputs.tables(*specs))
    return warehouse
