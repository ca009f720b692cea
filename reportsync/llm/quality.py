"""Document quality rules based on repetition counts and distance from per-language reference distributions.

Only built-in Spark SQL functions are used. Metrics are computed within each row, so scoring shuffles no
document text or words; only the counts used to fit the reference distributions are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.literals import nested_literal
from reportsync.llm.frames import (
    ROW_STRUCT_COLUMN,
    packed_column,
    pack_columns,
    expand_struct,
    let,
    unpack_columns,
)
from reportsync.llm.text import WHITESPACE_CHARS, or_empty, split_words
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import top_n_per_group
from reportsync.scratch import materialize

REPEAT_WINDOW = 8
NUM_COMMON_WORDS = 20
# Weight, in documents, of the corpus-wide prior used to smooth each language's character class shares.
POOLED_DOCUMENTS = 3

# Character classes other than whitespace and lowercase or caseless letters.
# A final catch-all class covers all remaining characters.
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'’\-、。，")
_CHAR_CLASS_COUNT = len(_RARE_CHAR_CLASSES) + 3


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances are base-2 Jensen-Shannon distances, between 0 and 1.

    Sampling noise alone gives a text of n words a squared distance of about ``(bins - 1) / (8 ln 2 * n)``,
    so ``noise_allowance`` times that value is subtracted. The remainder is divided by the squared threshold,
    and a document is rejected when its character and word ratios sum to more than 1.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars_for_distance: int = 100
    min_words_for_distance: int = 50
    max_char_distance: float = 0.21
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0


def fit_reference_distributions(docs: DataFrame) -> DataFrame:
    """Fit ``class_shares``, ``common_words`` and ``word_shares`` on all documents, returning one row per ``lang``.

    Each character class share is the exact median over the language's documents, which is robust to a minority of
    junk. It is shrunk towards the mean over all languages, more strongly for languages with few non-empty texts, so
    junk cannot become its own reference. The last word share covers all other words. A null ``lang`` forms its own
    group, but has no common words because it may mix several languages.
    """
    texts_df = docs.select(F.struct("lang").alias("language"), "text").filter(
        F.octet_length("text") > 0
    )
    medians = (
        F.median(F.rint(F.col("shares")[i] * 1000)) for i in range(_CHAR_CLASS_COUNT)
    )
    class_stats_df = materialize(
        texts_df.select("language", expand_struct(_character_stats(F.col("text"))))
        .groupBy("language")
        .agg(F.array(*medians).alias("medians"), F.count("*").alias("n_documents"))
    )
    n_documents = F.col("n_documents")
    language_shares = _normalise(F.col("medians"))
    means = (
        F.sum(language_shares[i] * n_documents) / F.sum(n_documents)
        for i in range(_CHAR_CLASS_COUNT)
    )
    prior_shares = nested_literal(
        list(class_stats_df.select(*means).first()), "array<double>"
    )
    smoothed_weights = F.zip_with(
        language_shares,
        prior_shares,
        lambda share, prior: n_documents * share + POOLED_DOCUMENTS * prior,
    )
    word_counts_df = materialize(
        texts_df.select(
            F.col("language.lang").alias("lang"),
            F.explode(split_words("text")).alias("word"),
        )
        .groupBy("lang", "word")
        .count()
    )
    candidates_df = word_counts_df.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    top_words_df = (
        top_n_per_group(
            candidates_df,
            ["lang"],
            [F.desc("count"), "word"],
            NUM_COMMON_WORDS,
            spread_by="word",
        )
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
        .join(word_counts_df.groupBy("lang").agg(F.sum("count").alias("total")), "lang")
        .select(F.struct("lang").alias("language"), "top", "total")
    )
    return materialize(
        class_stats_df.join(top_words_df, "language", "left").select(
            "language.lang",
            "n_documents",
            _normalise(smoothed_weights).alias("class_shares"),
            F.col("top.word").alias("common_words"),
            _shares_with_remainder(F.col("top.count"), F.col("total")).alias(
                "word_shares"
            ),
        )
    )


def score_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics over each full text and a ``kept`` flag. By default, ``references`` is fitted on ``docs``.

    - ``n_words``, ``word_chars``: the number of words and of code points in those words.
    - ``n_symbols``: the number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``char_distance``, ``word_distance``: distances from the reference for the document's ``lang``. They are null,
      and never cause rejection, if the text is below the minimum length or its language is not in ``references``.

    Null or empty text has no words and fails the base rules. Duplicate rows get the same result. Empty input
    returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    references = fit_reference_distributions(docs) if references is None else references
    lookup_df = references.select(
        F.struct("lang").alias("language"),
        "class_shares",
        "common_words",
        "word_shares",
    )
    packed_df = pack_columns(docs, language=F.struct("lang"), doc_id=F.col("doc_id"))
    joined_df = skew_join(
        packed_df, lookup_df, ["language"], "left", spread_by="doc_id"
    )
    metrics_df = joined_df.select(
        ROW_STRUCT_COLUMN,
        expand_struct(
            let(
                or_empty(packed_column("text")),
                lambda text: _compute_metrics(text, rules),
            )
        ),
    )
    n_words = F.col("n_words")

    def compute_threshold_ratio(
        distance_col: str, threshold: float, num_bins: int
    ) -> Column:
        sampling_noise = F.try_divide(
            F.lit((num_bins - 1) / (8 * math.log(2))), n_words
        )
        return (
            F.greatest(
                F.pow(distance_col, 2) - rules.noise_allowance * sampling_noise,
                F.lit(0.0),
            )
            / threshold**2
        )

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    char_ratio = compute_threshold_ratio(
        "char_distance", rules.max_char_distance, _CHAR_CLASS_COUNT
    )
    word_ratio = compute_threshold_ratio(
        "word_distance", rules.max_word_distance, NUM_COMMON_WORDS + 1
    )
    scored_df = metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (char_ratio + word_ratio <= 1),
        }
    )
    return unpack_columns(scored_df, *scored_df.columns[1:])


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``score_quality``, with only their original columns."""
    packed_df = pack_columns(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), lang=F.col("lang")
    )
    return unpack_columns(score_quality(packed_df, references, rules).filter("kept"))


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(words: Column, char_stats: Column) -> Column:
        nonblank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": char_stats["in_words"],
            "n_symbols": char_stats["symbols"],
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        char_distance = _jensen_shannon_distance(
            char_stats["shares"], F.col("class_shares")
        )
        word_distance = _jensen_shannon_distance(
            _word_shares(words, F.col("common_words")), F.col("word_shares")
        )
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            F.when(
                counts["word_chars"] >= rules.min_chars_for_distance, char_distance
            ).alias("char_distance"),
            F.when(
                counts["n_words"] >= rules.min_words_for_distance, word_distance
            ).alias("word_distance"),
        )

    return let(
        split_words(text),
        lambda words: let(
            _character_stats(text), lambda char_stats: build_metrics(words, char_stats)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window of ``REPEAT_WINDOW`` words.

    A cheap hash check rules out repeats in most texts; otherwise the windows are sorted to find duplicates.
    The lambdas avoid slicing ``words`` because a slice copies the whole array first.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        hashes = let(hashes, partial(_double_window_hashes, width=width))

    def build_window(start: Column) -> Column:
        window_words = (F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", *window_words).alias("words"), start.alias("start")
        )

    def find_repeated_starts(windows: Column) -> Column:
        def has_adjacent_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_adjacent_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        return _array_sum(
            F.transform(
                repeated_starts,
                lambda start, i: F.least(
                    F.lit(REPEAT_WINDOW), start - F.get(repeated_starts, i - 1)
                ),
            )
        )

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_window)),
                    find_repeated_starts,
                ),
                count_covered_words,
            )
        )
    )


def _double_window_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of ``width``-word windows into hashes of windows twice as wide."""
    halves = (
        F.slice(hashes, start, F.size(hashes) - width) for start in (1, width + 1)
    )
    return F.zip_with(
        *halves, lambda left, right: F.shiftleft(left, width).bitwiseXOR(right)
    )


def _character_stats(text: Column) -> Column:
    """Return a struct of character class ``shares``, non-whitespace count ``in_words`` and ``symbols`` count.

    The most frequent characters are stripped first with cheap operations, so the Unicode regexes scan less text.
    """

    def count_chars(chars: Column, char_class: str) -> Column:
        return F.length(F.regexp_replace(chars, f"[^{char_class}]+", ""))

    def build_stats(length: Column, n_spaces: Column, rare_chars: Column) -> Column:
        counts = F.array(
            n_spaces,
            length - n_spaces - F.length(rare_chars),
            *(count_chars(rare_chars, char_class) for char_class in _RARE_CHAR_CLASSES),
        )
        return F.struct(
            _shares_with_remainder(counts, length).alias("shares"),
            (length - n_spaces).alias("in_words"),
            count_chars(rare_chars, "#*$%&|<>").alias("symbols"),
        )

    def summarize_remaining(remaining: Column, non_whitespace: Column) -> Column:
        parts = F.struct(
            F.length(text).alias("length"),
            (F.octet_length(remaining) - F.octet_length(non_whitespace)).alias(
                "spaces"
            ),
            F.regexp_replace(non_whitespace, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias(
                "rare"
            ),
        )
        return let(
            parts,
            lambda fields: build_stats(
                fields["length"], fields["spaces"], fields["rare"]
            ),
        )

    def strip_whitespace_and_summarize(remaining: Column) -> Column:
        return let(
            F.regexp_replace(
                F.replace(remaining, F.lit(" ")), f"[{WHITESPACE_CHARS}]+", ""
            ),
            partial(summarize_remaining, remaining),
        )

    return let(
        F.regexp_replace(text, f"[{ascii_lowercase}]+", ""),
        strip_whitespace_and_summarize,
    )


def _word_shares(words: Column, common_words: Column) -> Column:
    def lookup_ranks(common_words_csv: Column) -> Column:
        return F.array_remove(
            F.transform(words, lambda word: F.find_in_set(word, common_words_csv)), 0
        )

    def count_by_rank(ranks: Column) -> Column:
        return F.transform(
            common_words,
            lambda _, i: F.size(ranks) - F.size(F.array_remove(ranks, i + 1)),
        )

    return _shares_with_remainder(
        let(let(F.array_join(common_words, ","), lookup_ranks), count_by_rank),
        F.size(words),
    )


def _shares_with_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda values: _normalise(
            F.concat(values, F.array(total - _array_sum(values)))
        ),
    )


def _normalise(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda value: F.try_divide(value, total)),
        )

    return let(counts, divide_by_total)


def _jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    shares,
                    reference,
                    lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
                )
            )
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
