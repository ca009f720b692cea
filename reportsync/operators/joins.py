"""Skew-resistant joins, and a Bloom filter that reduces join input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.literals import lookup
from reportsync.jvm import (
    broadcast_threshold,
    count_without_shuffle,
    needs_shuffle,
    estimate_row_bytes,
    will_broadcast,
)
from reportsync.scratch import materialize

# Keys with at least this share of the rows are salted; there are at most 200 of them.
HOT_KEY_THRESHOLD = 0.005
# A hot key's salt buckets are this many times smaller than a partition, so that they distribute evenly.
SPLITS_PER_PARTITION = 16

# Maximum number of Bloom filter blocks, and 64-bit words per block. A key sets one bit in each word of its
# block. The filter holds up to 32 MB of bits, with a false positive rate under 1% at 25 million keys.
BLOOM_BLOCKS = 1 << 19
BLOOM_BLOCK_WORDS = 8


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all ``rows`` of a hot key to one task.

    If ``other`` is within the session's broadcast threshold, it is broadcast and nothing is shuffled.
    Otherwise each hot key is salted by the ``spread_by`` column, and its matching rows in ``other`` are
    replicated for each salt. Adaptive query execution (AQE) is not sufficient, as it does not split a join
    whose other side is an aggregate on the same key. Such a side is materialized once, and its stored size is used.
    """
    on = list(on)
    if needs_shuffle(other) and broadcast_threshold(other.sparkSession) >= 0:
        other = materialize(other)
    if _fits_broadcast(other):
        return rows.join(F.broadcast(other), on, how)
    key_hash = _hash_join_key(rows, on)
    hot_key_shares, row_count = _estimate_hot_key_shares(
        rows.select(key_hash.alias("key"))
    )
    exceeds_threshold = row_count * estimate_row_bytes(rows) > broadcast_threshold(
        rows.sparkSession
    )
    if will_broadcast(other) or (how == "inner" and exceeds_threshold):
        # Force a sort-merge join, or the planner could broadcast a side whose size it underestimates: `other`,
        # which just failed the size check, or `rows`, once most of its columns are pruned.
        other = other.hint("merge")
    if not hot_key_shares:
        return rows.join(other, on, how)
    total_splits = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * SPLITS_PER_PARTITION
    )
    salts_by_key = lookup(
        {
            str(key): math.ceil(share * total_splits)
            for key, share in hot_key_shares.items()
        },
        key_hash.cast("string"),
        "int",
    )
    num_salts = F.when(key_hash.isin(*hot_key_shares), salts_by_key).otherwise(1)
    salted_df = rows.withColumn("_piece", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = other.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_piece"], how).drop("_piece")


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match ``keys`` on its columns, plus a few false positives, without shuffling ``rows``.

    Use this before an exact join or expensive processing of wide rows. The filter is broadcast, and its
    size is bounded regardless of the number of keys.
    """
    key_hash = _hash_join_key(rows, keys.columns)
    block_id = F.pmod(F.xxhash64(key_hash), F.lit(BLOOM_BLOCKS))
    bit_indexes = {
        f"_word{n}": F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BLOOM_BLOCK_WORDS)
    }
    word_aggs = (
        F.bit_or(single_bit_mask(bit_index)).alias(name)
        for name, bit_index in bit_indexes.items()
    )
    bloom_df = keys.groupBy(block_id.alias("_block")).agg(*word_aggs)
    might_contain = [
        block_id == F.col("_block"),
        *(F.getbit(name, bit_index) == 1 for name, bit_index in bit_indexes.items()),
    ]
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter with an exact semi join if ``keys`` can be broadcast, otherwise with :func:`apply_bloom_filter`."""
    if will_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return apply_bloom_filter(rows, keys)


def _hash_join_key(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(
        *(
            F.col(name).cast(rows.schema[name].dataType.simpleString())
            for name in key_cols
        )
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    """Check broadcast size with a row count as well, since the planner ignores generators and compression."""
    return will_broadcast(rows) and count_without_shuffle(rows) * estimate_row_bytes(
        rows
    ) <= broadcast_threshold(rows.sparkSession)


def _estimate_hot_key_shares(keys: DataFrame) -> tuple[dict[int, float], int]:
    """Return each hot ``key``'s share of the rows and the total row count, using a one-pass frequent-items sketch."""
    max_hot_keys = round(1 / HOT_KEY_THRESHOLD)
    top_keys, row_count = keys.selectExpr(
        f"approx_top_k(key, {max_hot_keys}, {max_hot_keys * 15})", "count(*)"
    ).first()
    return {
        key: count / row_count
        for key, count in top_keys
        if count >= row_count * HOT_KEY_THRESHOLD
    }, row_count
