"""Column expressions for parsing and manipulating a report's string-typed cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
NUMBER_PATTERN = r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def matches_pattern(cell: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike ``$``, the anchor does not allow a trailing newline."""
    return as_column(cell).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(cell: Column | str, pattern: str, data_type: str) -> Column:
    """Cast cells that match the pattern and return null otherwise. A plain cast would trim and coerce malformed values."""
    return F.when(matches_pattern(cell, pattern), as_column(cell).try_cast(data_type))


def is_number(cell: Column) -> Column:
    """Check whether :func:`number` can parse the cell. Two cheap checks skip the regex for most non-numeric values."""
    return (
        (F.octet_length(cell) <= 16)
        & cell.between("-", ":")
        & matches_pattern(cell, NUMBER_PATTERN)
    )


def number(cell: Column | str) -> Column:
    """Parse the cell as an exact decimal. Parsing is strict: ``1,280.00`` and ``--`` become null."""
    return cast_if_matches(cell, NUMBER_PATTERN, NUMBER_TYPE)


def total(value: Column | str) -> Column:
    """Return an exact decimal sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def cell_array(names: Sequence[str]) -> Column:
    """Combine the named string columns into one array column."""
    return F.expr(f"cast(array({', '.join(map(quoted, names))}) as array<string>)")


def array_to_column_exprs(names: Sequence[str], array_col: str = "cells") -> list[str]:
    """Build ``selectExpr`` arguments that expand an array column into named columns."""
    return [
        f"get({array_col}, {index}) AS {quoted(name)}"
        for index, name in enumerate(names)
    ]


def replace_cell(cells: Column, index: Column, value: Column) -> Column:
    """Replace the cell at the zero-based ``index``, leaving the array unchanged if the index is out of bounds."""
    size = F.array_size(cells)
    replaced = F.concat(
        F.slice(cells, 1, index), F.array(value), F.slice(cells, index + 2, size)
    )
    return F.when((index >= 0) & (index < size), replaced).otherwise(cells)


def concat_cells(cells: Column | str = "cells") -> Column:
    """Join all cells with ``|``, treating nulls as empty strings, so rows can be compared as a single value."""
    return F.array_join(cells, "|", "")


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 hash, so identical rows can be grouped without shuffling their full contents."""
    return F.unhex(F.sha2(text, 256))
