"""DataFrame helpers for adding result columns to documents while preserving their other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.operators.layout import get_shuffle_partitions
from reportsync.scratch import materialize

ROW_STRUCT_COLUMN = "_row"

_TEXT_TO_KEY_RATIO = 32


def pack_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into one struct alongside ``extra_columns`` to avoid name collisions."""
    return docs.select(F.struct("*"), *extra_columns.values()).toDF(
        ROW_STRUCT_COLUMN, *extra_columns
    )


def packed_column(name: str) -> Column:
    """Return an input column from the struct created by ``pack_columns``."""
    return F.col(ROW_STRUCT_COLUMN)[name]


def unpack_columns(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_columns``. Each result column replaces the input column of the same name, or is appended."""
    columns = {
        name.lower(): packed_column(name).alias(name)
        for name in packed_df.schema[ROW_STRUCT_COLUMN].dataType.names
    }
    return packed_df.select(
        *(columns | {name.lower(): F.col(name) for name in result_columns}).values()
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Uses a generator because the optimiser inlines an ordinary column's expression into every filter on it.
    """
    return F.inline_outer(F.array(struct))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression to ``docs`` as top-level columns."""
    packed_df = docs.select(
        expand_struct(struct), F.struct("*").alias(ROW_STRUCT_COLUMN)
    )
    return unpack_columns(packed_df, *packed_df.columns[:-1])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``. Inside a lambda it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Return a join key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Repartition and materialize narrow rows produced by a shuffle.

    The session's shuffle partition count is sized for full texts. Ids and hashes are processed with the same
    count, but writing them that way would produce many small files, so they are written in fewer partitions.
    """
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(df) // _TEXT_TO_KEY_RATIO,
    )
    return materialize(df.repartition(num_files))
