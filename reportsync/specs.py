"""Column layouts and table naming rules for each report category."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync import layouts
from reportsync.functions.cells import cell_array, quoted, concat_cells
from reportsync.functions.times import business_day, parse_time

# The category codes that the export service accepts.
CATEGORIES = tuple(f"C{number:02d}" for number in (*range(1, 16), 18))

# Metadata columns stored alongside the report cells; cell columns must not use these names.
RESERVED_NAMES = frozenset("""
    record_id cinema_id table_label loaded_at business_date event_time category cells
    run_id request_id period file_no row_no position stray_day seq file_header file_cells page_id copies
    """.split())

_INVALID_NAME_CHARS = "[`.]"


class Routing(Enum):
    """How a category's rows are routed to tables."""

    SINGLE = "single"
    YEARLY = "yearly"
    QUARTERLY = "quarterly"


@dataclass(frozen=True)
class ReportSpec:
    """The specification of one report category.

    ``header_names`` is the required file header; if empty, each export defines its own.
    ``cells`` are the corresponding column names in the stored tables. A business day begins at
    ``day_start_hour``, ``second_index`` is the index of the tie-breaker cell for equal timestamps, and
    ``amount_cell`` names the monetary amount column.
    """

    category: str
    base_label: str
    cells: Sequence[str] = ()
    time_index: int = 0
    accuracy: str = "seconds"
    second_index: int | None = None
    day_start_hour: int = 0
    routing: Routing = Routing.YEARLY
    amount_cell: str | None = None
    header_names: Sequence[str] = ()

    def label(self, day: date) -> str:
        """Return the label of the target table for rows dated ``day``."""
        if self.routing is Routing.SINGLE:
            return self.base_label
        quarter = (
            f" Q{(day.month + 2) // 3}" if self.routing is Routing.QUARTERLY else ""
        )
        return f"{self.base_label}{quarter} {day.year:04d}"

    def label_column(self, day: Column) -> Column:
        """Return :meth:`label` as a column expression; null if the date is null."""
        parts = [F.lit(self.base_label)]
        if self.routing is Routing.QUARTERLY:
            parts.append(F.concat(F.lit("Q"), F.quarter(day).cast("string")))
        if self.routing is not Routing.SINGLE:
            parts.append(F.lpad(F.year(day).cast("string"), 4, "0"))
        return F.when(day.isNotNull(), F.concat_ws(" ", *parts))

    def day_start(self, day: date) -> datetime:
        return datetime.combine(day, time(self.day_start_hour))

    def time_cell(self) -> Column:
        """Return a record's raw timestamp string."""
        if not 0 <= self.time_index < len(self.cells):
            return F.lit(None).cast("string")
        return F.col(quoted(self.cells[self.time_index]))

    def event_time(self) -> Column:
        """Return a record's event time; null if its time cell cannot be parsed."""
        return parse_time(self.time_cell(), self.accuracy)

    def day(self) -> Column:
        """Return a record's business day; null if it has no event time."""
        return business_day(self.event_time(), self.day_start_hour)

    def row_text(self) -> Column:
        return concat_cells(cell_array(self.cells))

    def pick(self, *names: str) -> list[Column]:
        """Extract the named columns from the ``cells`` array of an export's cleaned rows."""
        return [F.get("cells", self.cells.index(name)).alias(name) for name in names]


TICKETS = ReportSpec(
    "C01",
    "tickets",
    layouts.TICKET_CELLS,
    time_index=3,
    day_start_hour=6,
    routing=Routing.SINGLE,
    amount_cell="paid_amount",
)
GOODS = ReportSpec("C02", "goods", layouts.GOODS_CELLS, amount_cell="paid_amount")
CARD_ISSUES = ReportSpec("C03", "card issues", layouts.CARD_ISSUE_CELLS)
RECHARGES = ReportSpec(
    "C04", "recharges", layouts.RECHARGE_CELLS, amount_cell="recharge_amount"
)
SPENDING = ReportSpec(
    "C05", "card spending", layouts.SPEND_CELLS, amount_cell="spent_amount"
)
COUPONS = ReportSpec(
    "C06", "coupons", layouts.COUPON_CELLS, time_index=3, routing=Routing.QUARTERLY
)
STOCK = ReportSpec(
    "C07", "stock", layouts.STOCK_CELLS, time_index=2, routing=Routing.QUARTERLY
)
SCREENINGS = ReportSpec(
    "C18",
    "screenings",
    layouts.SCREENING_CELLS,
    time_index=6,
    accuracy="day",
    second_index=7,
)

BUILT_IN_SPECS = {
    spec.category: spec
    for spec in (
        TICKETS,
        GOODS,
        CARD_ISSUES,
        RECHARGES,
        SPENDING,
        COUPONS,
        STOCK,
        SCREENINGS,
    )
}


def normalize_column_names(header: Sequence[str]) -> list[str]:
    """Convert a header to column names. Blank, duplicate and reserved names get their index as a suffix."""
    used_names = set(RESERVED_NAMES)
    names = []
    for index, text in enumerate(header):
        name = re.sub(_INVALID_NAME_CHARS, "_", text)
        while not name.strip() or name.lower() in used_names:
            name = f"{name}_{index}"
        used_names.add(name.lower())
        names.append(name)
    return names


def index_in_header(name: Column, header: Column | str) -> Column:
    """Return the 0-based header index that :func:`normalize_column_names` maps to ``name``; null if none."""
    sanitized = F.transform(
        header, lambda text: F.regexp_replace(text, _INVALID_NAME_CHARS, "_")
    )
    suffixed = F.transform(sanitized, lambda text, index: F.concat_ws("_", text, index))
    match_index = F.array_position(F.concat(sanitized, suffixed), name) - 1
    return F.when(match_index >= 0, match_index % F.array_size(header)).cast("int")


def read_specs(specs_df: DataFrame) -> dict[str, ReportSpec]:
    """Load specs from a ``report_specs`` table, keyed and sorted by category code.

    The table defines headers, labels and time cells. Built-in categories keep their English column
    names as long as the header has the expected column count; others derive theirs from the header.
    """
    specs = {}
    for row in sorted(specs_df.collect(), key=lambda row: row.category):
        base_spec = BUILT_IN_SPECS.get(
            row.category, ReportSpec(row.category, row.base_label)
        )
        header = [name or "" for name in row.header_names]
        specs[row.category] = replace(
            base_spec,
            base_label=row.base_label,
            cells=(
                base_spec.cells
                if len(base_spec.cells) == len(header)
                else normalize_column_names(header)
            ),
            time_index=row.time_index,
            accuracy=row.accuracy,
            second_index=row.second_index,
            header_names=header,
        )
    return specs
