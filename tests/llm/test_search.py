"""Tests for top-k search against a brute-force ranking."""

import random

import numpy as np
import pytest

from reportsync.llm import search
from reportsync.llm.ball_tree import HIGHEST, LOWEST_SCORE, BallTree, TopK
from tests.llm.corpus import table
from tests.support.compare import collect_sorted_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = (
            (
                max(
                    LOWEST_SCORE,
                    min(HIGHEST, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def test_three_round_search_with_ties_and_skew_matches_brute_force(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(search, "BLOCK_VALUES", 100)
    rng = random.Random(1)
    rows = [
        (
            n - 500,
            [2, 2, 2, 1] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(4)],
        )
        for n in range(3000)
    ]
    vectors_df = table(spread_spark, rows, SCHEMA)
    result_df = search.top_k_search(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 10, shard_values=1000
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 10)
    )


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, []),
        (2, [0, 0]),
        (3, [5]),
        (4, [1, -2, 3]),
        (4, [1, -2, 3]),
        (5, [2**40 + 1, 1]),
        (6, [2**20 + 1]),
    ]
    valid_rows += [(7, [2**62]), (8, [-(2**62)])]
    vectors_df = table(
        spark, [*valid_rows, (None, [1]), (9, None), (10, [1, None])], SCHEMA
    ).selectExpr("*", "1 AS shard")
    assert collect_sorted_rows(search.top_k_search(vectors_df, vectors_df, 20)) == list(
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 20)
    )


@pytest.mark.parametrize("queries, candidates", [(0, 1), (1, 0), (1, 1)])
def test_result_is_empty_without_queries_or_other_candidates(
    spark, queries, candidates
):
    vectors_df = table(spark, [(1, [1])], SCHEMA)
    assert (
        search.top_k_search(
            vectors_df.limit(queries), vectors_df.limit(candidates), 3
        ).collect()
        == []
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0009],
        [1.0, float("nan")],
        [float("-inf")],
        [None],
        None,
    ]
    embeddings_df = table(
        spark, list(enumerate(vectors)), "n int, embedding array<float>"
    )
    assert [
        vector
        for _, vector in collect_sorted_rows(
            embeddings_df, "n", search.quantize_vector("embedding")
        )
    ] == [[512, -1, 0], *[None] * 4]


def test_ball_tree_prunes_and_shared_kth_score_improves_pruning():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (40, 16)).repeat(200, axis=0) + rng.integers(
        -20, 20, (8000, 16)
    )
    tree = BallTree(np.arange(8000), vectors, leaf_size=32)
    queries = vectors[::400]
    top_k = TopK(np.full(20, LOWEST_SCORE), np.full(20, HIGHEST), 5)
    baseline_comparisons = tree.search(queries, top_k)
    assert np.array_equal(top_k.scores, -np.sort(-queries @ vectors.T)[:, :5])
    assert (
        tree.search(queries, TopK(2 * top_k.scores[:, 0], top_k.ids[:, 0], 5))
        < baseline_comparisons
        < 0.4 * 20 * 8000
    )
