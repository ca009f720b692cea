"""Tests for minimax sharding against a dynamic programming reference."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm import sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table
from tests.support.compare import collect_sorted_rows
from tests.support.plain import group_by


def min_shard_capacity(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def min_capacity(num_items, num_partitions):
        if num_partitions == 1:
            return prefix_sums[num_items]
        return min(
            max(
                min_capacity(split, num_partitions - 1),
                prefix_sums[num_items] - prefix_sums[split],
            )
            for split in range(num_items + 1)
        )

    return min_capacity(len(sizes), num_shards)


@pytest.mark.parametrize("shards, zoom_bits", [(1, 10), (5, 3), (8, 10), (200, 10)])
def test_range_partitioning_minimizes_largest_shard(
    spark, monkeypatch, shards, zoom_bits
):
    monkeypatch.setattr(sharding, "ZOOM_BITS", zoom_bits)
    rng = random.Random(shards)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(-20, 50),
        *(rng.randrange(2**40) for _ in range(30)),
    ]
    rows = [(n, rng.choice(keys), rng.choice([0, 1, 5, 40, 300])) for n in range(300)]
    docs = table(spark, rows, "doc_id bigint, part bigint, weight int")
    sharded_df = sharding.assign_shards(
        docs, shards, size=F.col("weight"), group=F.col("part")
    )
    assignments = collect_sorted_rows(sharded_df, "part", "shard", "size")

    group_sizes, shard_sizes = Counter(), Counter()
    for key, shard, size in assignments:
        group_sizes[key] += size
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) == min_shard_capacity(
        list(group_sizes.values()), shards
    )
    assert [shard for _, shard, _ in assignments] == sorted(
        shard for _, shard, _ in assignments
    )
    assert len({row[:2] for row in assignments}) == len(group_sizes) and set(
        shard_sizes
    ) <= set(range(shards))


def test_identical_texts_are_colocated_and_slots_are_contiguous(spread_spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 90) for n in range(80)),
        *["a hot text"] * 50,
    ]
    rows = [*enumerate(texts), (None, "a hot text"), (3, texts[3])]
    sharded_df = sharding.assign_shards(
        table(spread_spark, rows, "doc_id bigint, text string"), 8
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spread_spark.read.parquet(str(tmp_path / "shards")).collect()

    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in written_rows)
    assert len({(row.text, row.shard) for row in written_rows}) == len(set(texts))
    shards = group_by(written_rows, lambda row: row.shard).values()
    assert len(shards) == 8 and all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )


@pytest.mark.parametrize("hot_key", [0, 1234, 2999])
def test_other_shards_stay_balanced_with_hot_key(spark, hot_key):
    docs = spark.range(4500).selectExpr(
        "id AS doc_id", f"if(id < 3000, id, {hot_key}) AS part"
    )
    sharded_df = sharding.assign_shards(docs, 8, size=F.lit(1), group=F.col("part"))
    *other_sizes, hot_size = sorted(
        count for _, count in sharded_df.groupBy("shard").count().collect()
    )
    range_sizes = hot_key, 2999 - hot_key
    min_capacity = next(
        capacity
        for capacity in range(1, 3000)
        if sum(-(-size // capacity) for size in range_sizes) <= 7
    )
    assert (hot_size, len(other_sizes), max(other_sizes)) == (1501, 7, min_capacity)


def test_rejects_zero_shards(spark):
    with pytest.raises(InvalidRequest):
        sharding.assign_shards(table(spark, []), 0)
