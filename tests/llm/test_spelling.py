"""Tests for spelling variant grouping against an all-pairs comparison. All words and typos are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm.spelling import group_variants, extract_words
from reportsync.llm.trie import build_trie_paths
from tests.llm.corpus import make_documents, table
from tests.support.compare import assert_same_rows, collect_sorted_rows


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    first_difference = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[first_difference:] == longer[first_difference + 1 :]


def expected_variants(occurrences, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if w and len(w) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, n, len(
            neighbors[word]
        ), counts.get(preferred_forms.get(word))


def make_occurrence_table(spark, words):
    return table(
        spark, [(word, 0, 0) for word in words], "word string, n int, word_id int"
    )


def test_trie_nodes_map_one_to_one_to_prefixes(spark):
    rng = random.Random(1)
    words = [
        "",
        *(
            "the" * rng.randint(0, 2)
            + "".join(rng.choices("ab😀", k=rng.randint(0, 6)))
            for _ in range(500)
        ),
    ]
    paths_df = build_trie_paths(
        table(spark, list(enumerate(words)), "word_id bigint, word string"),
        F.col("word"),
        200,
    )
    pairs = {
        (words[word_id][:length], node)
        for word_id, path in paths_df.collect()
        for length, node in enumerate(path)
    }
    prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
    assert len(pairs) == len(prefixes) == len({node for _, node in pairs})


def test_dense_vocabulary_matches_brute_force(spread_spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aaabé😀", k=rng.randint(1, 6))) for _ in range(6000)]
    variants_df = group_variants(
        make_occurrence_table(spread_spark, words),
        min_length=1,
        min_count=2,
        letters_per_slice=300,
    )
    assert_same_rows(variants_df.collect(), expected_variants(words, 1, 2))


def test_handles_chains_ties_nulls_and_very_long_words(spark):
    chain_counts = {"chain" + "s" * step: 3 * 2**step for step in range(7)}
    long_word = "ab" * 20_000
    other_counts = {"tiedb": 6, "tieda": 6, "tiedc": 3, "rarer": 2, "tied": 50}
    other_counts |= {long_word: 6, long_word[1:]: 3, None: 9, "": 9}
    words = list(Counter(chain_counts | other_counts).elements())
    rows_by_word = {
        row.word: row
        for row in group_variants(make_occurrence_table(spark, words)).collect()
    }
    assert_same_rows(rows_by_word.values(), expected_variants(words))
    assert (rows_by_word["chain"].form, rows_by_word["chain"].root) == (
        "chains",
        "chainssssss",
    )
    assert (
        rows_by_word["tiedc"].form == "tieda"
        and rows_by_word[long_word[1:]].form == long_word
    )


def test_extract_words_lowercases_only_ascii_letters(spark):
    docs = make_documents(spark, [None, "", "ÉTÉ x2Y Straße—İ", "a a"]).withColumns(
        {"run": F.lit(1), "word": F.lit(1)}
    )
    assert collect_sorted_rows(extract_words(docs)) == [
        (2, "straße"),
        (2, "x"),
        (2, "y"),
        (2, "ÉtÉ"),
        (3, "a"),
        (3, "a"),
    ]


def test_handles_empty_input_and_rejects_dominance_of_one(spark):
    assert group_variants(extract_words(make_documents(spark, []))).collect() == []
    with pytest.raises(InvalidRequest):
        group_variants(make_occurrence_table(spark, []), dominance=1)
