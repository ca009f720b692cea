"""Test the skew-resistant operators against their naive equivalents on data with one hot key."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reportsync.errors import SchemaMismatch
from reportsync.operators.chains import traverse_chains
from reportsync.operators.changes import union_all
from reportsync.operators.joins import apply_bloom_filter, skew_join
from reportsync.operators.ordering import (
    top_n_per_group,
    with_position,
    with_previous_non_null,
    with_exclusive_running_sum,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

ORDER_COLUMNS = ["moment", "id"]


@pytest.fixture(scope="module")
def skewed(spread_spark):
    choice = random.Random(1).choice
    keys = ["hot"] * 12 + ["a", "z", None]
    rows = [
        (choice(keys), choice([None, 1, 1, 2]), n, choice([None] * 400 + [n]))
        for n in range(900)
    ]
    return (
        spread_spark.createDataFrame(rows, "key string, moment int, id int, rare int")
        .coalesce(2)
        .cache()
    )


def ordered_window(*group):
    return Window.partitionBy(*group).orderBy(*ORDER_COLUMNS)


@pytest.mark.parametrize("group", [[], ["key"], ["key", "rare"]])
def test_with_position_matches_row_number(skewed, group):
    expected_df = skewed.withColumn(
        "position", F.row_number().over(ordered_window(*group))
    )
    assert_same_rows(
        with_position(skewed, group, ORDER_COLUMNS).collect(), expected_df.collect()
    )


def test_exclusive_running_sum_matches_window_sum(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(ordered_window("key")) - F.col("id")
    )
    assert_same_rows(
        with_exclusive_running_sum(
            skewed, ["key"], ORDER_COLUMNS, F.col("id"), "total"
        ).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("value", ["id", "rare"])
def test_previous_non_null_carries_across_partitions(skewed, value):
    preceding_window = ordered_window("key").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumn(
        "previous", F.last(value, ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(
        with_previous_non_null(
            skewed, ["key"], ORDER_COLUMNS, F.col(value), "previous"
        ).collect(),
        expected_df.collect(),
    )


def test_top_n_per_group_matches_row_number_filter(skewed):
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(ordered_window("key"))
    ).filter("rank <= 70")
    assert_same_rows(
        top_n_per_group(skewed, ["key"], ORDER_COLUMNS, 70, spread_by="id").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, how):
    right_df = (
        skewed.filter("key IS DISTINCT FROM 'z'")
        .groupBy("key", F.col("moment").alias("other"))
        .count()
    )
    joined_df = skew_join(skewed, right_df, ["key"], how, spread_by="id")
    assert_same_rows(joined_df.collect(), skewed.join(right_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined_df = skew_join(
        skewed, skewed.groupBy("key").count(), ["key"], spread_by="id"
    )
    partition_counts = Counter(
        row[1]
        for row in joined_df.select("key", F.spark_partition_id()).collect()
        if row.key == "hot"
    )
    assert (
        len(partition_counts) > 1
        and max(partition_counts.values()) < 0.6 * partition_counts.total()
    )


def test_join_side_with_underestimated_size_is_not_broadcast(spark, capsys):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, id + 2000000)) AS id")
    skew_join(
        spark.range(10**8, 10**8 + 2_000_000),
        exploded_df,
        ["id"],
        "left",
        spread_by="id",
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_undersized_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("reportsync.operators.joins.BLOOM_BLOCKS", 32)
    keys_df = spark.range(0, 20_000, 20).select(F.col("id").cast("int"))
    candidate_ids = {
        row.id for row in apply_bloom_filter(spark.range(20_000), keys_df).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1400


def test_chain_traversal_stops_at_last_node_or_cycle(spark):
    nodes, expected = [], []
    for chain, (length, cycle_start) in enumerate(
        [(1, None), (1, 0), (2, 0), (8, None), (8, 3), (9, 8), (37, 1)]
    ):
        for step in range(length):
            successor = step + 1 if step + 1 < length else cycle_start
            nodes.append(
                (
                    100 * chain + step,
                    None if successor is None else 100 * chain + successor,
                    step,
                    step == 0,
                )
            )
            expected.append((100 * chain + step, step + 1, sum(range(step))))
    unreachable = [(-1, 300, 5, False), (-2, -3, 5, False), (-3, -2, 5, False)]
    nodes_df = spark.createDataFrame(
        nodes + unreachable, "node int, successor int, weight int, is_start boolean"
    )
    assert collect_sorted_rows(traverse_chains(nodes_df)) == expected


def test_union_all_rejects_mismatched_columns(spark):
    with pytest.raises(SchemaMismatch):
        union_all([spark.range(1), spark.range(1).toDF("other")])
