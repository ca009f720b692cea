"""Keyset pagination over hosted tables, in descending order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import top_n_per_group
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.scratch import materialize

PAGE_SIZE = 500


@dataclass(frozen=True)
class Page:
    """One page of results for each hosted table.

    ``records`` includes each row's position on the page (``place``) and ``has_more``. ``tokens`` holds a
    ``page_token`` for each table that has a next page.
    """

    records: DataFrame
    tokens: DataFrame


def read_page(
    records: DataFrame,
    sort_column: str,
    page_size: int = PAGE_SIZE,
    tokens: DataFrame | None = None,
) -> Page:
    """Return the first page of each table, or the page after ``tokens``.

    Records are sorted by ``sort_column`` as a string, descending with nulls last, then by ascending id. A token
    encodes the last record's sort key and id, so the cost of a page does not depend on its depth and
    changes to earlier pages do not shift it.
    """
    if page_size < 1:
        raise InvalidRequest(f"a page holds at least one record, not {page_size}")
    keyed_df = records.withColumn("_key", F.col(sort_column).cast("string"))
    remaining_df = (
        keyed_df if tokens is None else _filter_after_tokens(keyed_df, tokens)
    )
    order = [F.desc_nulls_last("_key"), "record_id"]
    # Fetch one extra record to detect whether there is a next page.
    ranked_df = materialize(
        top_n_per_group(
            remaining_df,
            HOSTED_TABLE_KEY,
            order,
            page_size + 1,
            spread_by="record_id",
            name="place",
        )
    )
    cursor = F.hex(F.to_json(F.struct(F.col("_key").alias("key"), "record_id")))
    next_tokens_df = (
        ranked_df.filter(F.col("place") >= page_size)
        .groupBy(*HOSTED_TABLE_KEY)
        .agg(F.when(F.count("*") > 1, F.min_by(cursor, "place")).alias("page_token"))
        .dropna()
    )
    page_df = ranked_df.filter(F.col("place") <= page_size).join(
        next_tokens_df, HOSTED_TABLE_KEY, "left"
    )
    return Page(
        page_df.withColumn("has_more", F.col("page_token").isNotNull()).drop(
            "_key", "page_token"
        ),
        next_tokens_df,
    )


def _filter_after_tokens(keyed_df: DataFrame, tokens: DataFrame) -> DataFrame:
    cursor = F.from_json(
        F.unhex("page_token").cast("string"),
        "key string, record_id string",
        {"mode": "FAILFAST"},
    )
    key, last_key = F.col("_key"), F.col("_mark.key")
    is_after_cursor = (
        (key < last_key)
        | (key.isNull() & last_key.isNotNull())
        | (key.eqNullSafe(last_key) & (F.col("record_id") > F.col("_mark.record_id")))
    )
    cursors_df = tokens.select(*HOSTED_TABLE_KEY, cursor.alias("_mark"))
    return (
        skew_join(keyed_df, cursors_df, HOSTED_TABLE_KEY, spread_by="record_id")
        .filter(is_after_cursor)
        .drop("_mark")
    )
