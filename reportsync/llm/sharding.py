"""Range-partition a corpus into shards, minimising the largest shard's size. Uses only built-in Spark SQL functions."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm.frames import packed_column, pack_columns, unpack_columns
from reportsync.llm.text import or_empty
from reportsync.operators.ordering import with_position
from reportsync.scratch import materialize

# Each refinement pass over the group sizes splits a span into at most 2**ZOOM_BITS sub-spans.
ZOOM_BITS = 10


def default_size_column() -> Column:
    """Return the default document size: the text's length in UTF-8 bytes plus 1."""
    return F.octet_length(or_empty("text")).cast("bigint") + 1


def default_group_column() -> Column:
    """Return the default group key: a text hash, which co-locates identical texts and orders the rest pseudo-randomly."""
    return F.xxhash64(or_empty("text"))


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (0-based, consecutive position within the shard).

    Rows with the same integer ``group`` share a shard, and each shard covers a contiguous range of groups. Shards are
    filled greedily in ascending group order, up to the minimum capacity that fits all rows. A group that exceeds this
    capacity gets its own shard, which minimises the largest shard while keeping the others balanced.

    The sort carries all columns. To only plan the shards, pass ids, sizes and groups without the text.

    Null text is treated as empty; a null group, null size or negative size is treated as 0. Within a group, rows are
    ordered by ``doc_id``, nulls first, and duplicate rows get consecutive slots. Groups may be arbitrarily large:
    sizes are pre-aggregated before any shuffle, and rows are numbered in slices. Empty input returns no rows. Other
    columns are preserved unless they share a name with an output column.
    """
    if shards < 1:
        raise InvalidRequest("there must be at least one shard")
    size = default_size_column() if size is None else size
    group = default_group_column() if group is None else group
    packed_df = pack_columns(
        docs,
        size=F.greatest(size, F.lit(0)).cast("bigint"),
        key=F.coalesce(group, F.lit(0)).cast("bigint"),
    )
    boundaries = find_minimax_boundaries(
        materialize(packed_df.select("key", "size")), shards
    )
    sharded_df = packed_df.withColumn("shard", _lookup_shard(F.col("key"), boundaries))
    numbered_df = with_position(
        sharded_df, ["shard"], ["key", packed_column("doc_id")], "slot"
    )
    return unpack_columns(
        numbered_df.withColumn("slot", F.col("slot") - 1), "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_minimax_boundaries(sizes_df: DataFrame, shards: int) -> list[int]:
    """Return the first key of each non-empty shard after the first, given each row's ``key`` and ``size``."""
    histogram = _SpanHistogram(sizes_df, shards)
    capacities = range(histogram.least_capacity, histogram.total + 1)
    return histogram.first_keys(
        capacities[bisect_left(capacities, True, key=histogram.fits)]
    )


class _KeySpan(NamedTuple):
    first_key: int
    last_key: int
    size: int

    @property
    def divisible(self) -> bool:
        return self.first_key < self.last_key

    def can_release(self, key: int) -> bool:
        return self.divisible and self.first_key <= key <= self.last_key


class _SpanHistogram:
    """Adaptive histogram of group sizes over key spans, refined only where a shard boundary is ambiguous.

    The greedy feasibility check runs twice: optimistically (``hopeful=True``), assuming a multi-group span can be
    split at any byte, and pessimistically, assuming it cannot be split. These bound the true result. When they
    disagree, the spans containing the optimistic boundaries are split. The result is exact, and the span count
    depends on the number of shards rather than groups. Groups that may exceed a shard get their own spans up front.
    """

    def __init__(self, sizes_df: DataFrame, shards: int):
        self._sizes, self._shards = sizes_df, shards
        self._adopt([], F.shiftright("key", 64 - ZOOM_BITS))
        self.total = self._starts[-1]
        largest_groups = (
            sizes_df.groupBy("key")
            .agg(F.sum("size").alias("size"))
            .orderBy(F.desc("size"), "key")
            .take(shards)
        )
        # Lower bound on capacity: however many large groups get their own shard, the other shards must hold the rest.
        isolated_totals = accumulate(
            (size for _, size in largest_groups[: shards - 1]), initial=0
        )
        self.least_capacity = min(
            -((isolated_size - self.total) // (shards - count))
            for count, isolated_size in enumerate(isolated_totals)
        )
        oversized_keys = [
            key for key, size in largest_groups if size > self.least_capacity
        ]
        while self._split(
            {
                span
                for span in self._spans
                if any(span.can_release(key) for key in oversized_keys)
            }
        ):
            pass

    def fits(self, capacity: int) -> bool:
        while self._greedy_ends(capacity, hopeful=True)[-1] == self.total:
            if self._greedy_ends(capacity, hopeful=False)[-1] == self.total:
                return True
            self._split_doubtful(capacity)
        return False

    def first_keys(self, capacity: int) -> list[int]:
        while self._split_doubtful(capacity):
            pass
        end_offsets = (
            end
            for end in self._greedy_ends(capacity, hopeful=False)
            if end < self.total
        )
        return [self._spans[self._span_at(end)].first_key for end in end_offsets]

    def _greedy_ends(self, capacity: int, hopeful: bool) -> list[int]:
        """Return each shard's end offset when shards are filled greedily up to ``capacity``."""
        end_offsets = [0]
        for _ in range(self._shards):
            max_end = min(end_offsets[-1] + capacity, self.total)
            span_index = self._span_at(max_end)
            if max_end == self.total or (hopeful and self._spans[span_index].divisible):
                end_offsets.append(max_end)
            else:
                needs_own_shard = (
                    self._starts[span_index] == end_offsets[-1]
                    and not self._spans[span_index].divisible
                )
                end_offsets.append(self._starts[span_index + needs_own_shard])
        return end_offsets[1:]

    def _span_at(self, offset: int) -> int:
        return bisect_right(self._starts, offset) - 1

    def _split_doubtful(self, capacity: int) -> bool:
        """Split the spans that contain an optimistic shard boundary. Return False if there are none."""
        end_offsets = self._greedy_ends(capacity, hopeful=True)
        return self._split(
            {
                self._spans[self._span_at(end)]
                for end in end_offsets
                if self._starts[self._span_at(end)] < end
            }
        )

    def _split(self, spans_to_split: set[_KeySpan]) -> bool:
        """Split the given spans on the next ``ZOOM_BITS`` bits of their keys. Return False if there are none."""
        prefixes = defaultdict(list)
        for span in spans_to_split:
            suffix_bits = (span.first_key ^ span.last_key).bit_length()
            prefixes[suffix_bits].append(span.first_key >> suffix_bits)

        def build_bucket_key(suffix_bits: int) -> Column:
            masked_bits = max(0, suffix_bits - ZOOM_BITS)
            matches_prefix = F.shiftright("key", suffix_bits).isin(
                prefixes[suffix_bits]
            )
            return F.when(
                matches_prefix,
                F.shiftleft(F.shiftright("key", masked_bits), masked_bits),
            )

        if spans_to_split:
            self._adopt(
                [span for span in self._spans if span not in spans_to_split],
                reduce(F.coalesce, map(build_bucket_key, prefixes)),
            )
        return bool(spans_to_split)

    def _adopt(self, retained_spans: list[_KeySpan], bucket_key: Column) -> None:
        buckets = (
            self._sizes.withColumn("cell", bucket_key)
            .dropna(subset="cell")
            .groupBy("cell")
        )
        bucket_stats = (
            buckets.agg(F.min("key"), F.max("key"), F.sum("size"))
            .drop("cell")
            .collect()
        )
        self._spans = sorted(
            [*retained_spans, *(_KeySpan(*row) for row in bucket_stats)]
        )
        self._starts = list(accumulate((span.size for span in self._spans), initial=0))


def _lookup_shard(key: Column, boundaries: list[int], first_shard: int = 0) -> Column:
    """Build an expression that maps a key to its shard by binary search over the shard boundaries."""
    if not boundaries:
        return F.lit(first_shard)
    middle = len(boundaries) // 2
    left = _lookup_shard(key, boundaries[:middle], first_shard)
    right = _lookup_shard(key, boundaries[middle + 1 :], first_shard + middle + 1)
    return F.when(key < boundaries[middle], left).otherwise(right)
