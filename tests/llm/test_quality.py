"""Tests for quality metrics against pure-Python references. All low-quality text is synthetic."""

import math
import random
from collections import Counter

import pytest

from reportsync.llm.quality import (
    fit_reference_distributions,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    split_words,
)
from tests.support.compare import collect_sorted_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_TEXTS = [generate_prose(seed, 25 + 15 * seed) for seed in range(40)]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def jensen_shannon_distance(counts, reference):
    pairs = [
        (count / sum(counts), reference_prob)
        for count, reference_prob in zip(counts, reference, strict=True)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair)) / 2
            for pair in pairs
            for prob in pair
            if prob
        )
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_distributions(make_documents(spark, CLEAN_TEXTS))


def test_base_counts_match_brute_force(spark, references):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x #*$%&|<>\n \nx #*$%&|<>\n \nx #*$%&|<>\r",
        generate_prose(0, 30_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "ab\n"], k=length))
        for length in range(5, 200, 5)
    ]
    texts += [
        " ".join(map(str, [*range(9), *range(9), *range(100, stop)]))
        for stop in (141, 142)
    ]
    scored_df = score_quality(make_documents(spark, texts), references)
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *expected_base_counts(text)) for n, text in enumerate(texts)
    ]
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_distances_match_jensen_shannon_and_are_null_for_short_texts(spark, references):
    text, reference = generate_prose(99, 80) + " 42 #", references.first()
    _, (_, char_distance, word_distance) = rows = collect_sorted_rows(
        score_quality(make_documents(spark, ["too short", text]), references),
        "doc_id",
        "char_distance",
        "word_distance",
    )
    char_classes = [
        str.isspace,
        str.islower,
        str.isupper,
        str.isdigit,
        ".".__eq__,
        "#".__eq__,
    ]
    assert char_distance == pytest.approx(
        jensen_shannon_distance(
            [sum(map(predicate, text)) for predicate in char_classes],
            reference.class_shares,
        )
    )
    common_counts = [split_words(text).count(word) for word in reference.common_words]
    assert word_distance == pytest.approx(
        jensen_shannon_distance(
            [*common_counts, 82 - sum(common_counts)], reference.word_shares
        )
    )
    assert rows[0] == (0, None, None) and reference.common_words[:2] == ["the", "of"]


def test_filter_keeps_only_clean_text_when_reference_includes_low_quality_text(
    spread_spark,
):
    text = generate_prose(77, 300)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        " ".join(map(str, range(300))),
    ]
    filtered_df = filter_by_quality(
        make_documents(spread_spark, [*CLEAN_TEXTS, *low_quality_texts * 3])
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(CLEAN_TEXTS))
    ]


def test_low_quality_text_is_rejected_regardless_of_language_sample_size(spark):
    low_quality_text = generate_prose(1, 99).upper()
    rows = [(n, text, None, "web") for n, text in enumerate(CLEAN_TEXTS)]
    for size in (1, 9, 10):
        rows += [(-size, low_quality_text, str(size), None)]
        rows += [
            (100 * size + n, CLEAN_TEXTS[n], str(size), None) for n in range(size - 1)
        ]
    scored_rows = score_quality(
        table(spark, [*rows, (99, CLEAN_TEXTS[0], "clean and alone", None)])
    ).collect()
    assert all(row.kept == (row.doc_id >= 0) for row in scored_rows)
    assert all(
        row.word_distance is None and row.char_distance < 0.1
        for row in scored_rows
        if row.lang is None
    )


def test_common_words_include_long_words_and_unknown_language_uses_only_base_rules(
    spark,
):
    references_df = fit_reference_distributions(
        make_documents(spark, ["nevertheless " * 3 + "so so 42 42 42 42"])
    )
    assert references_df.first().common_words == ["nevertheless", "so"]
    scored_df = score_quality(
        make_documents(spark, [generate_prose(1, 99).upper()], lang="other"),
        references_df,
    )
    assert collect_sorted_rows(scored_df, "kept", "word_distance", "char_distance") == [
        (True, None, None)
    ]
