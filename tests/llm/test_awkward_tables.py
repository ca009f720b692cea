"""Test every document operator and pipeline stage on empty input, edge-case rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from reportsync.llm.line_dedup import dedup_lines
from reportsync.llm.mixing import mix_sources
from reportsync.llm.pieces import encode_pieces
from reportsync.llm.quality import score_quality
from reportsync.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    SENTENCEPIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    get_tokenizer_path,
)
from reportsync.llm.sharding import assign_shards
from reportsync.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table
from tests.support.compare import collect_sorted_rows

OPERATORS = {
    "quality": score_quality,
    "lines": dedup_lines,
    "lines without a cache": lambda docs: dedup_lines(docs, cached_shards=0),
    "shards": lambda docs: assign_shards(docs, 3),
    "mix": lambda docs: mix_sources(docs, SOURCE_WEIGHTS),
    "pieces": lambda docs: encode_pieces(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ),
    "counts": lambda docs: count_tokens(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER)),
}
INTERNAL_COLUMN_NAMES = (
    "_row _piece _slice key pattern draw language count node col word a.b `".split()
)
OUTPUT_COLUMN_NAMES = (
    "size KEPT n_words shard slot copies taken ids n_tokens n_lines n_dropped".split()
)
ROWS = [
    (n, text, [None, "en"][n % 2], [None, "a", "b"][n % 3])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [
    (None, None, None, None),
    (None, generate_prose(1, 80), None, None),
    (90, generate_prose(2, 30_000), "en", "a"),
]
ROWS += [(91, generate_prose(3, 80), "en", "b")] * 2


@pytest.fixture(scope="module")
def docs(spark):
    extra_cols = (
        F.lit("extra").alias(name)
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    )
    return table(spark, ROWS).select(
        "*", F.length("text").cast("bigint").alias("n_chars"), *extra_cols
    )


def assert_extra_columns_preserved(result_df):
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    return rows


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_extra_columns(docs, name):
    rows = assert_extra_columns_preserved(OPERATORS[name](docs))
    assert Counter(tuple(row[:4]) for row in rows) == Counter(ROWS)
    assert OPERATORS[name](docs.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(spark, docs, name, stage):
    result_df = stage(spark, docs, "")
    assert_extra_columns_preserved(result_df)
    assert name == STAGES[-1][0] or result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(stage(spark, docs.filter("doc_id < 0"), "")) == []
