"""Tests for token targets, the min-cost flow solver and document sampling in source mixing."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm.flow import (
    COST_STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_token_flow,
)
from reportsync.llm.mixing import cyclic_weights, mix_sources, resample
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table, split_words
from tests.support.compare import collect_sorted_rows
from tests.support.plain import group_by

MULTI_SOURCE_SCHEMA = "doc_id int, text string, source array<string>"


def water_filling_targets(sizes, weights):
    """Return each source's target, min(3 * size, weight * level), finding the shared level by bisection."""
    low, high = 0, sum(sizes.values())
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            source: min(3 * size, weights[source] * level)
            for source, size in sizes.items()
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


def test_excess_over_cap_is_fully_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 50}
    weights = {"a": 3, "b": 1, "c": 1, "absent": 9}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    capacities = {
        pattern: rng.randint(1, 2) for pattern in [("a", "b"), ("b", "c"), ("a",)]
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in capacities for source in pattern]

    def score_flow(flows):
        pattern_flow, source_flow = Counter(), Counter()
        for (pattern, source), flow in flows.items():
            pattern_flow[pattern] += flow
            source_flow[source] += flow
        if any(pattern_flow[p] > 2 * capacities[p] for p in pattern_flow) or any(
            source_flow[s] > quotas[s] for s in source_flow
        ):
            return -1, 0
        tokens = (
            (token, capacities[pattern])
            for pattern in pattern_flow
            for token in range(1, pattern_flow[pattern] + 1)
        )
        return pattern_flow.total(), sum(
            -token * COST_STEPS_PER_EPOCH // capacity for token, capacity in tokens
        )

    best_score = max(
        score_flow(dict(zip(arcs, flows)))
        for flows in product(range(5), repeat=len(arcs))
    )
    assert score_flow(solve_token_flow(capacities, quotas, 2)) == best_score


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, spread_spark
):
    sources = ["hot"] * 6 + ["b", "b", "Z", "é", None]
    rows = [
        (n, generate_prose(n, 5 + n % 40), "en", sources[n % 11]) for n in range(400)
    ]
    rows += [(-n, text, None, "tiny") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "en", "b"),
        rows[0],
    ]
    mixed_rows = mix_sources(table(spark, rows), cyclic_weights(1, 2, 3)).collect()

    sizes = {
        source: sum(len(split_words(row[1])) for row in source_rows)
        for source, source_rows in group_by(rows, lambda r: r[3]).items()
    }
    weights = {"Z": 1, "b": 2, "hot": 3, "tiny": 1, "é": 2, None: 3}
    targets = water_filling_targets(sizes, weights)
    for source, source_rows in group_by(mixed_rows, lambda row: row.source).items():
        assert [*{row.credits[0][:3] for row in source_rows}] == [
            (source, sizes[source], pytest.approx(targets[source]))
        ]
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 5
        copies = {row.copies for row in source_rows if row.size}
        assert max(copies) <= min(3, min(copies) + 1) and all(
            row.taken == row.copies * row.size for row in source_rows
        )

    resampled_df = resample(table(spread_spark, rows[::-1]), cyclic_weights(1, 2, 3))
    assert Counter(collect_sorted_rows(resampled_df)) == Counter(
        tuple(row[:4]) for row in mixed_rows for _ in range(row.copies)
    )


@pytest.mark.parametrize("total", [600, 1800, 3400])
def test_short_documents_fill_remainder_when_long_document_does_not_fit(spark, total):
    docs = spark.range(404).selectExpr(
        "id AS doc_id", "'' AS text", "string(id % 4) AS source"
    )
    mixed_df = mix_sources(
        docs, cyclic_weights(1), total=total, size=F.expr("if(doc_id < 4, 500, 5)")
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").sum("taken")) == [
        (str(source), total // 4) for source in range(4)
    ]


def test_shared_documents_are_allocated_to_undersupplied_source(spark):
    memberships = (
        [["news"]] * 300
        + [["science", "news", "news"]] * 100
        + [[], None, ["unweighted"]]
    )
    docs = table(
        spark,
        [(n, "", sources) for n, sources in enumerate(memberships)],
        MULTI_SOURCE_SCHEMA,
    )
    mixed_df = mix_sources(
        docs, {"news": 1, "science": 1}, total=300, size=F.lit(1), seed=4
    )
    credits_df = mixed_df.select(
        (F.size("credits") > 1).alias("shared"), F.inline("credits")
    ).filter("copies > 0")
    assert collect_sorted_rows(
        credits_df.groupBy("shared", "source").sum("copies")
    ) == [(False, "news", 150), (True, "science", 150)]


def test_two_sources_split_shared_documents_without_duplicates(spark):
    docs = table(
        spark, [(n, "word", ["a", "b"]) for n in range(90)], MULTI_SOURCE_SCHEMA
    )
    mixed_df = mix_sources(docs, {"a": 1, "b": 2})
    assert Counter(
        tuple(row[0]) for row in mixed_df.select("credits.copies").collect()
    ) == {(1, 0): 30, (0, 1): 60}


def test_rejects_negative_weight(spark):
    with pytest.raises(InvalidRequest):
        mix_sources(table(spark, []), {"a": -1})
