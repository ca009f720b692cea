"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from pathlib import Path
from reportsync.sources.journal import get_log_table


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def _to_multiset(rows):
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def list_data_files(table):
    """Return the names of a table's Parquet files on disk, keyed by partition value."""
    details = table.spark.sql(f"DESCRIBE EXTENDED {table.name}").collect()
    location = next(row.data_type for row in details if row.col_name == "Location")
    return {
        partition.name.split("=")[1]: sorted(
            path.name for path in partition.glob("*.parquet")
        )
        for partition in Path(location.removeprefix("file:")).glob("*=*")
    }


def collect_log_rows(warehouse, name, *columns):
    """Collect the given columns of a log table across all runs."""
    return collect_sorted_rows(get_log_table(warehouse, name).read(), *columns)
