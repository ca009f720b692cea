"""Route records to their yearly or quarterly table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.specs import ReportSpec

RUN_DATE_BASIS = "run"
EVENT_DATE_BASIS = "event"


def derive_table_label(spec: ReportSpec, basis: str) -> Column:
    """Derive a record's table label from its load date (``run``) or its event date (``event``).

    The daily job loads yesterday's rows, so routing by run date puts 31 December in the next year's table.
    Records without an event time fall back to the run date.
    """
    load_date = F.col("loaded_at").cast("date")
    if basis == RUN_DATE_BASIS:
        return spec.label_column(load_date)
    if basis == EVENT_DATE_BASIS:
        return spec.label_column(F.coalesce(spec.day(), load_date))
    raise InvalidRequest(
        f"the routing basis is {RUN_DATE_BASIS!r} or {EVENT_DATE_BASIS!r}, not {basis!r}"
    )
