"""Main text extraction from web pages using the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Words have positive weights and tags negative ones, so the region with the highest sum is dense in prose. The weight
of each token kind is learned from labelled pages. Pages are processed row by row, without a shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.llm import html_tokens as html
from reportsync.llm.frames import with_struct_fields
from reportsync.llm.html_tokens import (
    Token,
    iter_text_blocks,
    tokenize_page,
    tokens_to_text,
)
from reportsync.llm.workers import configure_session

Weights = Mapping[str, float]

# Default weight of each token kind, relative to a plain word. Fitting on labelled pages refines these.
PRIOR_WEIGHTS: Weights = {
    html.WORD: 1.0,
    html.LINK_WORD: 0.1,
    html.FURNITURE_WORD: 0.001,
    **{f"<{name}>": -0.05 for name in html.INLINE_TAGS | html.TEXT_BLOCK_TAGS},
    **{f"<{name}>": -0.2 for name in html.LIST_BLOCK_TAGS},
    **{f"<{name}>": -3.0 for name in html.CONTAINER_TAGS},
    "<a>": -0.5,
    html.FURNITURE_TAG: -3.0,
    html.INSET_TAG: -0.1,
    html.DIVISION_TAG: -0.2,
    html.OTHER_TAG: -0.5,
}
# Smoothing pseudo-count: each prior counts as this many labelled tokens of its kind.
PRIOR_TOKENS = 20
# Minimum magnitude of a fitted weight, for both words (positive) and tags (negative).
MIN_WEIGHT = 0.001


def extract_main_text(pages: DataFrame, weights: Weights = PRIOR_WEIGHTS) -> DataFrame:
    """Add each ``html`` page's main ``text``, its length in code points (``n_chars``) and the region's ``score``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank
    line. Scripts, styles, and any ads, forms or other boilerplate inside the region are removed.

    Ties go to the first region. A null or empty page, or one with no content text, yields an empty string.
    Malformed markup and pages of any length are parsed in full, and duplicate rows get the same text. Empty input
    returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    configure_session(pages.sparkSession)
    weights = dict(weights)

    @F.arrow_udf("text string, n_chars bigint, score double")
    def extract_text_udf(sources: pa.Array) -> pa.Array:
        results = (
            extract_page_text(source.as_py() or "", weights) for source in sources
        )
        result_type = pa.struct(
            {"text": pa.string(), "n_chars": pa.int64(), "score": pa.float64()}
        )
        return pa.array(
            [(text, len(text), score) for text, score in results], result_type
        )

    return with_struct_fields(pages, extract_text_udf("html"))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive ``html`` and ``text`` training rows for :func:`fit_weights` when no manual labels are available.

    The label is the text inside the page's ``article`` or ``main`` elements. Other pages get a null text.
    """
    configure_session(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_label_udf(sources: pa.Array) -> pa.Array:
        articles = (
            (token for token in tokenize_page(source.as_py() or "") if token.in_article)
            for source in sources
        )
        return pa.array(
            [tokens_to_text(tokens) or None for tokens in articles], pa.string()
        )

    return pages.select("html", extract_label_udf("html").alias("text"))


def fit_weights(
    labelled_pages: DataFrame, prior: Weights = PRIOR_WEIGHTS
) -> dict[str, float]:
    """Fit token weights from all pages, given their ``html`` and main ``text`` (one block per line).

    A token kind's weight is its log-likelihood ratio inside versus outside the labelled regions, relative to that
    of a plain word. Rare kinds are smoothed towards their ``prior``. Words stay positive and tags negative. Each
    task emits one pair of counts per kind. Rows that contain a null, or whose text is not found in the page, are
    ignored; if no rows remain, the prior is returned.
    """
    configure_session(labelled_pages.sparkSession)
    partial_counts = labelled_pages.select("html", "text").mapInArrow(
        _count_token_kinds, "kind string, inside bigint, outside bigint"
    )
    totals = (
        partial_counts.groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    )
    inside, outside = (
        Counter({row.kind: row[column_index] for row in totals})
        for column_index in (1, 2)
    )

    def log_ratio(kind: str) -> float:
        inside_fraction = inside.total() / (inside.total() + outside.total())
        return math.log(
            (inside[kind] / inside_fraction + 1)
            / (outside[kind] / (1 - inside_fraction) + 1)
        )

    if not inside.total() or not outside.total() or log_ratio(html.WORD) <= 0:
        return dict(prior)
    weights = {}
    for kind, prior_weight in prior.items():
        n_tokens = inside[kind] + outside[kind]
        weight = (
            n_tokens * log_ratio(kind) / log_ratio(html.WORD)
            + PRIOR_TOKENS * prior_weight
        ) / (n_tokens + PRIOR_TOKENS)
        weights[kind] = (
            max(weight, MIN_WEIGHT)
            if kind in html.WORD_KINDS
            else min(weight, -MIN_WEIGHT)
        )
    return weights


def extract_page_text(source: str, weights: Weights) -> tuple[str, float]:
    """Return the text of a page's highest-scoring region, expanded to whole blocks, and the region's score."""
    tokens = tokenize_page(source)
    default_weight = weights[html.OTHER_TAG]
    start, end, score = find_best_region(
        token.count * weights.get(token.kind, default_weight) for token in tokens
    )
    blocks = (
        text
        for block_start, block_end, text in iter_text_blocks(tokens)
        if block_start < end and block_end > start
    )
    return "\n\n".join(blocks), score


def find_best_region(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return the start, end and sum of the first maximum subarray, in one pass; empty if no score is positive."""
    best, start, running_sum = (0, 0, 0.0), 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best[2]:
            best = start, index + 1, running_sum
    return best


def _find_labelled_region(tokens: list[Token], text: str) -> range:
    """Return the token range of the best run of blocks, rewarding blocks in the label and penalizing the rest."""
    label_blocks = {" ".join(line.split()) for line in text.split("\n")}
    blocks = list(iter_text_blocks(tokens))
    start, end, _ = find_best_region(
        len(block) if block in label_blocks else -len(block) for _, _, block in blocks
    )
    return range(blocks[start][0], blocks[end - 1][1]) if end else range(0)


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for source, text in zip(*batch.drop_null().columns):
            tokens = tokenize_page(source.as_py())
            if region := _find_labelled_region(tokens, text.as_py()):
                for index, token in enumerate(tokens):
                    (inside if index in region else outside)[token.kind] += token.count
    if counts := [
        {"kind": kind, "inside": inside[kind], "outside": outside[kind]}
        for kind in inside | outside
    ]:
        yield pa.RecordBatch.from_pylist(counts)
