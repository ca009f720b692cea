"""Group spelling variants under their canonical form, using pairs of trie nodes as grouping keys.

Every prefix of a word is a node in the forward trie, and every suffix is a node in the reversed trie. A node pair
therefore encodes a wildcard pattern such as ``rec?ve`` as two integers. A word *fills* a pattern if the wildcard
replaces one of its letters, and *spans* a pattern if the wildcard is inserted into it. Words that fill the same
pattern differ by one substitution, and each differs from the spanning word by one insertion. These are exactly the
neighbours at edit distance one, so no verification step is needed.

Each pattern has at most one spanning word and at most one filling word per letter of the alphabet. Patterns are
aggregated with window functions, so word pairs are never materialised.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.llm.frames import materialize_narrow
from reportsync.llm.trie import LETTERS_PER_SLICE, build_trie_paths
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import with_position
from reportsync.scratch import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Deleting any letter of a run, such as "ll" in "hello", gives the same word, so only the first deletion is counted.
_SPANS, _FILLS, _FILLS_AGAIN = range(3)


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``letters`` in each full text, lowercasing only A-Z.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"[{letters}]+"), 0)
    token = F.col("run")
    is_ascii = F.octet_length(token) == F.length(token)
    word = F.when(is_ascii, F.lower(token)).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    letters_per_slice: int = LETTERS_PER_SLICE,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    - ``n``: the word's occurrence count.
    - ``n_near``: the number of qualifying words at edit distance one (an inserted, deleted or substituted code point).
    - ``form`` and ``form_n``: the most frequent neighbour and its count, if it is at least ``dominance`` times as
      frequent as the word; otherwise null. Ties are broken by code point order.
    - ``root``: the last word in the chain of ``form`` links, or the word itself if it has no form.

    Null words and other columns are ignored, words have no maximum length, and empty input returns no rows.
    """
    if dominance <= 1:
        raise InvalidRequest("a form must be more frequent than its variants")
    counts_df = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    frequent_df = materialize_narrow(counts_df.filter(F.col("n") >= min_count))
    # Assign ids by descending frequency, then by word, so the minimum id identifies the preferred word.
    words_df = materialize(
        with_position(frequent_df, [], [F.desc("n"), "word"], "word_id")
    )

    prefixes_df = build_trie_paths(
        words_df, F.col("word"), letters_per_slice
    ).withColumnRenamed("path", "prefixes")
    suffixes_df = build_trie_paths(
        words_df, F.reverse("word"), letters_per_slice
    ).withColumnRenamed("path", "suffixes")
    neighbours_df = materialize_narrow(
        _find_neighbours(
            _build_edit_patterns(
                words_df.join(prefixes_df, "word_id").join(suffixes_df, "word_id")
            )
        )
    )

    candidates_df = words_df.selectExpr(
        "word_id AS form_id", "word AS form", "n AS form_n"
    )
    best_match_df = skew_join(
        neighbours_df, candidates_df, ["form_id"], spread_by="word_id"
    )
    is_dominant = F.col("form_n") >= dominance * F.col("n")
    dominant_form_cols = {
        name: F.when(is_dominant, F.col(name)) for name in candidates_df.columns
    }
    word_forms_df = materialize(
        words_df.join(best_match_df, "word_id", "left").withColumns(dominant_form_cols)
    )
    return word_forms_df.join(_resolve_roots(word_forms_df), "word_id", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        or_zero("n_near").alias("n_near"),
        "form_n",
    )


def _build_edit_patterns(words_df: DataFrame) -> DataFrame:
    """Return ``word_id``, the ``prefix`` and ``suffix`` trie nodes, and ``kind`` for each pattern a word spans or fills."""
    length = F.length("word")
    letters = F.slice(F.split("word", ""), 1, length)
    previous_letters = F.slice(F.array_prepend(letters, ""), 1, length)
    fill_kinds = F.zip_with(
        letters,
        previous_letters,
        lambda current, previous: F.when(current == previous, _FILLS_AGAIN).otherwise(
            _FILLS
        ),
    )

    def build_node_pairs(num_skipped: int, kinds: Column) -> Column:
        num_positions = length + 1 - num_skipped
        return F.arrays_zip(
            F.slice("prefixes", 1, num_positions).alias("prefix"),
            F.slice(F.reverse("suffixes"), 1 + num_skipped, num_positions).alias(
                "suffix"
            ),
            kinds.alias("kind"),
        )

    patterns = F.concat(
        build_node_pairs(0, F.array_repeat(F.lit(_SPANS), length + 1)),
        build_node_pairs(1, fill_kinds),
    )
    return words_df.select("word_id", F.inline(patterns))


def _find_neighbours(patterns_df: DataFrame) -> DataFrame:
    """For each word with neighbours, return ``n_near`` and ``form_id``, the minimum id among the word and its neighbours.

    If ``form_id`` is the word's own id, no neighbour is more frequent, so the word would have no form anyway.
    """
    pattern_window = Window.partitionBy("prefix", "suffix")
    kind = F.col("kind")
    pattern_stats_df = patterns_df.withColumns(
        {
            "words": F.count("*").over(pattern_window),
            "shorter": F.count_if(kind == _SPANS).over(pattern_window),
            "longer": F.count_if(kind == _FILLS).over(pattern_window),
            "best": F.min("word_id").over(pattern_window),
        }
    )
    num_others = F.col("words") - 1
    num_neighbours = (
        F.when(kind == _SPANS, F.col("longer"))
        .when(kind == _FILLS, num_others)
        .otherwise(num_others - F.col("shorter"))
    )
    shared_patterns_df = pattern_stats_df.filter(num_others > 0)
    return shared_patterns_df.groupBy("word_id").agg(
        F.sum(num_neighbours).alias("n_near"), F.min("best").alias("form_id")
    )


def _resolve_roots(word_forms_df: DataFrame) -> DataFrame:
    """Return ``word_id`` and ``root`` for words with a form. Uses pointer jumping: each pass doubles the links followed."""
    links_df = word_forms_df.dropna(subset="form_id").selectExpr(
        "word_id", "form_id AS root_id", "form AS root", "true AS moved"
    )
    while not links_df.filter("moved").isEmpty():
        next_hop_df = links_df.selectExpr(
            "word_id AS root_id", "root_id AS next_id", "root AS next_root"
        )
        links_df = materialize(
            skew_join(
                links_df, next_hop_df, ["root_id"], "left", spread_by="word_id"
            ).select(
                "word_id",
                F.coalesce("next_id", "root_id").alias("root_id"),
                F.coalesce("next_root", "root").alias("root"),
                F.col("next_id").isNotNull().alias("moved"),
            )
        )
    return links_df.select("word_id", "root")
