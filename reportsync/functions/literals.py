"""Helpers that embed small in-memory values, such as a list of periods, as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def sql_string(value: object) -> str:
    """Format a value as an escaped SQL string literal, or ``NULL`` for None."""
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def is_in_values(column: str, values: Collection, data_type: str) -> Column:
    """Build an ``IN`` predicate that can be pushed down to scans. A None in ``values`` matches nulls."""
    values_sql = ", ".join(
        f"cast({sql_string(value)} AS {data_type})" for value in values
    )
    predicate = F.expr(f"{column} IN ({values_sql or 'NULL'})")
    return predicate | F.expr(column).isNull() if None in values else predicate


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Convert a nested Python value to a single literal instead of one expression per element."""
    return F.from_json(
        F.lit(json.dumps(value, default=lambda dt: dt.isoformat())), data_type
    )


def lookup(mapping: Mapping[str, object], key: Column | str, data_type: str) -> Column:
    """Return ``mapping[key]``, or null if the key is missing."""
    return F.try_element_at(
        nested_literal(dict(mapping), f"map<string,{data_type}>"), key
    )


def explode_literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator expression that cross joins each input row with the literal ``rows``."""
    struct = StructType.fromDDL(schema)
    return F.inline(
        nested_literal(
            [dict(zip(struct.names, row, strict=True)) for row in rows],
            ArrayType(struct),
        )
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_literal_rows(rows, schema))
