"""Tests for HyperMinHash, connected components and near-duplicate grouping against brute-force references."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportsync.llm import hyperminhash, near_dedup
from reportsync.llm.components import connected_components
from reportsync.llm.near_dedup import (
    NODE_WEIGHT,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reportsync.llm.prefix_filter import NUM_COUNTERS, compute_shingle_prefixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from tests.support.plain import group_by

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_dedup(texts, percent):
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), label, label == n)
        for n, label in label_connected_components(range(len(sets)), edges).items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_adversarial_corpus():
    """Build a corpus with clusters near the similarity threshold, transitively linked pairs and a long chain."""
    rng = random.Random(3)
    base_text = generate_prose(1, 110)
    chain_words = generate_prose(2, 400).split()
    outliers = [apply_random_edits(base_text, 2, rng) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        base_text.upper(),
        *[base_text] * 30,
        *outliers,
    ]
    texts += [apply_random_edits(base_text, 1, rng) for _ in range(60)] + [
        apply_random_edits(outlier, 1, rng) for outlier in outliers[:15]
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [" ".join(map(str, range(length))) for length in (20, 21, 24)] + [
        generate_prose(n, 60) for n in range(10, 40)
    ]
    texts += [
        generate_prose(5, 30_000),
        apply_random_edits(generate_prose(5, 30_000), 300, rng),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "session, percent, nodes_per_block",
    [("spark", 85, 1000), ("spread_spark", 85, 9), ("spark", 80, 20)],
)
def test_groups_match_brute_force(request, session, percent, nodes_per_block):
    texts = make_adversarial_corpus()
    docs = make_documents(request.getfixturevalue(session), texts)
    groups_df = find_near_duplicate_groups(
        docs, SimilarityConfig(percent), block_weight=nodes_per_block * NODE_WEIGHT
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(texts, percent)


def test_documents_sharing_only_a_passage_skip_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    passage = generate_prose(0, 160)
    texts = [f"{passage} {generate_prose(seed, 45)}" for seed in range(1, 150)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[::2]]
    monkeypatch.setattr(
        near_dedup,
        "_loose_tiles",
        lambda bucket_df: pytest.fail("the crowd was not taken apart"),
    )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts),
        SimilarityConfig(85),
        block_weight=10 * NODE_WEIGHT,
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(texts, 85)


def make_templated_texts(count):
    """Generate texts from a 200-word template with ten slots, each of which takes one of four values."""
    rng = random.Random(6)
    words = generate_prose(7, 200).split()
    slots = [
        [f"{word}{value}" for value in range(4)] if n % 20 == 10 else [word]
        for n, word in enumerate(words)
    ]
    return [" ".join(map(rng.choice, slots)) for _ in range(count)]


def test_templated_texts_are_linked_before_all_pairs_fallback(spark, monkeypatch):
    texts = make_templated_texts(700)
    loose_counts = []
    original_loose_tiles = near_dedup._loose_tiles

    def spy_loose_tiles(bucket_df):
        loose_counts.append(bucket_df.filter("loose").select("node").distinct().count())
        return original_loose_tiles(bucket_df)

    monkeypatch.setattr(near_dedup, "_loose_tiles", spy_loose_tiles)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts),
        SimilarityConfig(80),
        block_weight=40 * NODE_WEIGHT,
    )
    assert (
        collect_sorted_rows(groups_df) == brute_force_near_dedup(texts, 80)
        and sum(loose_counts) < 35
    )


def test_grouping_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark,
):
    first = generate_prose(1, 50)
    second = generate_prose(2, 50)
    docs = table(
        spark,
        [(4, first), (4, first), (None, first), (9, first), (None, second)],
        "doc_id int, text string",
    )
    docs = docs.withColumns(
        dict.fromkeys(["key", "node", "kept", "component_id"], F.lit("extra"))
    )
    expected = [
        (None, None, True),
        (None, 4, False),
        (4, 4, True),
        (4, 4, True),
        (9, 4, False),
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
        )
        == expected
    )
    assert find_near_duplicate_groups(docs.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("counters", [1, 64, NUM_COUNTERS])
def test_similar_sets_have_overlapping_prefixes_for_any_number_of_counters(
    spark, counters
):
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(16), rng.randint(6, 10))) | {100 + n} for n in range(80)
    ]
    rows = [(n, " ".join(map(str, words)).encode(), 6) for n, words in enumerate(sets)]
    prefixes_df = compute_shingle_prefixes(
        table(spark, rows, "node int, text binary, min_shared int"), 1, counters
    )
    prefixes = {row.node: set(row.prefix) for row in prefixes_df.collect()}
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= 6
    ]
    assert similar_pairs and all(prefixes[a] & prefixes[b] for a, b in similar_pairs)
    assert all(len(prefixes[n]) <= len(words) - 5 for n, words in enumerate(sets))


def test_keeps_one_document_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_prose(seed, 200) for seed in range(3))
    retained_rows = [
        (3, first),
        (3, second),
        (None, third),
        (8, None),
        (9, None),
        (9, None),
    ]
    duplicate_rows = [
        (7, first),
        (7, first),
        (None, first),
        (5, second + " more"),
        (3, first),
        (None, third),
    ]
    tied_rows = [
        (None, generate_prose(3, 200)),
        (None, generate_prose(3, 200) + " more"),
    ]
    actual = Counter(
        collect_sorted_rows(
            drop_near_duplicates(
                table(
                    spark,
                    retained_rows + duplicate_rows + tied_rows,
                    "doc_id int, text string",
                )
            )
        )
    )
    assert actual in [Counter([*retained_rows, tied_row]) for tied_row in tied_rows]


def test_contraction_finds_components_of_paths_stars_and_cycles(spread_spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 200)]
        + [(5, 5), (1, 0)]
    )
    edges += [(rng.randrange(300, 360), rng.randrange(360, 420)) for _ in range(70)]
    rows = connected_components(
        table(spread_spark, edges, "a bigint, b bigint"), max_task_edges=20
    ).collect()
    components = group_by(rows, lambda row: row.component).values()
    labels = {row.node: min(members).node for members in components for row in members}
    assert labels == label_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("size, shared", [(30, 24), (5000, 4000), (5000, 0)])
def test_corrected_jaccard_estimate_is_unbiased(size, shared):
    rng = np.random.default_rng(size + shared)
    estimates = []
    for _ in range(400):
        hashes = rng.integers(0, 2**64, 2 * size - shared, np.uint64)
        left_sketch, right_sketch = (
            hyperminhash.build_sketch(np.sort(subset))
            for subset in (hashes[:size], hashes[-size:])
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                left_sketch, size, right_sketch[None], np.array([size])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=0.005 if shared else 0.0001
    )
