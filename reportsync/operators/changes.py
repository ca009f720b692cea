"""Multiset operations on tables that have no business key and may contain legitimate duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.errors import SchemaMismatch
from reportsync.functions.cells import cell_array, fingerprint
from reportsync.operators.joins import prefilter_by_keys, skew_join
from reportsync.operators.ordering import with_position
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.scratch import materialize
from reportsync.specs import ReportSpec


def require_columns(rows: DataFrame, expected: Sequence[str], target: str) -> None:
    """Raise ``SchemaMismatch`` unless ``rows`` has exactly the ``expected`` columns, in any order."""
    if sorted(rows.columns) != sorted(expected):
        missing = sorted(set(expected) - set(rows.columns))
        unexpected = sorted(set(rows.columns) - set(expected))
        raise SchemaMismatch(
            f"rows do not fit {target}: missing {missing}, unexpected {unexpected}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    first_df, *other_dfs = dfs
    for other_df in other_dfs:
        require_columns(other_df, first_df.columns, "the first extract")
    return reduce(lambda acc, df: acc.unionByName(df), other_dfs, first_df)


def union_with_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_unmatched_rows(
    rows: DataFrame, key: Sequence[str], side: str, order: Sequence[str]
) -> DataFrame:
    """Return the rows left unmatched after matching two sides one-to-one on ``key``, in ``order``.

    ``side`` names a boolean column. Matching uses counts instead of pairing rows, and rows are ranked only for keys
    present on both sides with different counts. Rows whose key has equal counts are filtered at the scan, so only
    their keys are shuffled. ``rows`` is scanned several times, so it should be cheap to read.
    """
    left_count = F.col("_one")
    right_count = F.col("_other")
    pair_count = F.col("_pairs")
    counts_df = rows.groupBy(*key).agg(
        F.count_if(side).alias("_one"), F.count_if(~F.col(side)).alias("_other")
    )
    mismatched_df = materialize(
        counts_df.filter(left_count != right_count).select(
            *key, F.least(left_count, right_count).alias("_pairs")
        )
    )
    candidates_df = materialize(
        skew_join(
            prefilter_by_keys(rows, mismatched_df.select(*key)),
            mismatched_df,
            key,
            spread_by=F.struct(*order),
        )
    )
    ranked_df = with_position(
        candidates_df.filter(pair_count > 0), [*key, side], order, "_copy"
    )
    return union_all(
        [
            candidates_df.filter(pair_count == 0),
            ranked_df.filter(F.col("_copy") > pair_count).drop("_copy"),
        ]
    ).drop("_pairs")


def find_reloaded_duplicates(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return records whose cells exactly duplicate a record from an earlier load into the same table.

    Identical rows within a single load come from the source report and do not count as duplicates. Each
    result includes the ``first_loaded_at`` and ``kept_record_id`` of the original record.
    """
    dedup_key = [*HOSTED_TABLE_KEY, "content"]
    content_hash = fingerprint(F.to_json(cell_array(spec.cells)))
    hashed_df = materialize(
        records.select(
            *HOSTED_TABLE_KEY, "record_id", "loaded_at", content_hash.alias("content")
        )
    )
    originals_df = (
        hashed_df.groupBy(*dedup_key)
        .agg(
            F.min(F.struct("loaded_at", "record_id")).alias("first"),
            F.max("loaded_at").alias("last"),
        )
        .filter(F.col("last") > F.col("first.loaded_at"))
    )
    return (
        skew_join(hashed_df, originals_df, dedup_key, spread_by="record_id")
        .filter(F.col("loaded_at") > F.col("first.loaded_at"))
        .select(
            "record_id",
            "cinema_id",
            "loaded_at",
            F.col("first.loaded_at").alias("first_loaded_at"),
            F.col("first.record_id").alias("kept_record_id"),
        )
    )
