"""Skew-resistant alternatives to window functions, for groups of any size.

A window sends each group to one task, and a single cinema, ticket number or set of duplicates may hold a
third of all rows. These operators range-partition the rows evenly, compute within each partition and then
add the carry-over from the group's preceding partitions. This needs one summary row per group and partition.

``order`` must be unique within a group, since tied rows always land in the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reportsync.functions.cells import or_zero
from reportsync.jvm import will_broadcast
from reportsync.scratch import materialize

SortOrder = Sequence[Column | str]

MAX_WINDOW_ROWS = 100_000
TOP_N_SALT_BUCKETS = 256

_TEMP_COLUMNS = ("_group", "_slice", "_ordinal", "_value", "_inside", "_carried")


def with_position(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    name: str = "position",
    largest_group: int | None = None,
) -> DataFrame:
    """Add a consecutive 1-based row number within each group, or across all rows if ``group`` is empty.

    Uses a plain window if ``largest_group``, the row count of the largest group, is given and small enough.
    """
    if largest_group is not None and largest_group <= MAX_WINDOW_ROWS:
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*group).orderBy(*order))
            .cast("bigint"),
        )
    partitioned_df = _range_partition(rows, group, order)
    stats_df = partitioned_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("size"), F.min("_ordinal").alias("first")
    )
    offset = (
        or_zero(F.sum("size").over(_preceding_slices_window())) - F.col("first") + 1
    )
    offsets_df = stats_df.select("_group", "_slice", offset.alias("_carried"))
    return (
        partitioned_df.join(
            (
                F.broadcast(offsets_df)
                if will_broadcast(offsets_df)
                else materialize(offsets_df)
            ),
            ["_group", "_slice"],
        )
        .withColumn(name, F.col("_ordinal") + F.col("_carried"))
        .drop(*_TEMP_COLUMNS)
    )


def partition_into_chunks(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    size: str,
    largest_group: int,
) -> DataFrame:
    """Apply :func:`with_position` and keep each chunk of ``size`` rows contiguous and sorted in one partition.

    ``size`` is a SQL expression over the group columns. Adds ``run``, the 0-based chunk index within the group.
    """
    numbered_df = with_position(rows, group, order, largest_group=largest_group)
    chunked_df = numbered_df.withColumn("run", F.expr(f"(position - 1) div ({size})"))
    if largest_group <= MAX_WINDOW_ROWS:
        # The window has already sorted each group into a single partition.
        return chunked_df
    return chunked_df.repartition(*group, "run").sortWithinPartitions(
        *group, "position"
    )


def with_exclusive_running_sum(
    rows: DataFrame, group: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, which is 0 for the first row."""
    aggregated_df = _aggregate_preceding_rows(
        rows.withColumn("_value", value), group, order, F.sum, F.sum("_value")
    )
    return aggregated_df.withColumn(
        name, or_zero("_inside") + or_zero("_carried")
    ).drop(*_TEMP_COLUMNS)


def with_previous_non_null(
    rows: DataFrame, group: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows.

    Applied to a union of two inputs, with ``value`` set on only one of them, this is an as-of join.
    """
    aggregated_df = _aggregate_preceding_rows(
        rows.withColumn("_value", value),
        group,
        order,
        lambda column: F.last(column, ignorenulls=True),
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_ordinal"))),
    )
    return aggregated_df.withColumn(name, F.coalesce("_inside", "_carried")).drop(
        *_TEMP_COLUMNS
    )


def last_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order``. With partial aggregation, each task shuffles one row per group."""
    return _select_one_per_group(rows, group, order, F.max_by)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's first row by ``order``."""
    return _select_one_per_group(rows, group, order, F.min_by)


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    count: int,
    *,
    spread_by: str,
    name: str = "rank",
) -> DataFrame:
    """Return each group's first ``count`` rows, ranked from 1.

    The top rows are first selected within salt buckets derived from the ``spread_by`` column, so the final
    ranking sees at most ``count * TOP_N_SALT_BUCKETS`` rows per group.
    """

    def select_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn(name, rank).filter(F.col(name) <= count)

    return select_top_n(
        select_top_n(
            rows, *group, F.pmod(F.xxhash64(spread_by), F.lit(TOP_N_SALT_BUCKETS))
        ),
        *group,
    )


def _select_one_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in group))
    return (
        rows.groupBy(*group)
        .agg(agg_func(value_struct, F.struct(*order)).alias("_row"))
        .select(*group, "_row.*")
    )


def _range_partition(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition, sort and materialize the rows, so every consumer and retry sees the same partitions.

    The group key is wrapped in a struct to make joins on it null-safe.
    """
    sort_keys = [*group, *order]
    return materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_group": F.struct(*group) if group else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_ordinal": F.monotonically_increasing_id(),
            }
        )
    )


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[str], Column],
    partition_agg: Column,
) -> DataFrame:
    """Aggregate ``_value`` over preceding rows in this partition (``_inside``) and earlier ones (``_carried``)."""
    partitioned_df = _range_partition(rows, group, order)
    preceding_rows_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_ordinal")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition remains.
    carry_over_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(partition_agg.alias("summary"))
        .select(
            "_group",
            "_slice",
            agg_func("summary").over(_preceding_slices_window()).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_agg_df = partitioned_df.withColumn(
        "_inside", agg_func("_value").over(preceding_rows_window)
    )
    return local_agg_df.join(F.broadcast(carry_over_df), ["_group", "_slice"], "left")
