"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing, tokenization.

Each stage is a function of (spark, docs, sf_dir). Its output is written as Parquet to the shared checkpoint
directory and read back by the next stage, so losing an executor never recomputes an earlier stage. Nulls, empty
texts and duplicate rows are handled as documented by each stage's operator. Extra columns pass through every
stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.llm.frames import pack_columns, unpack_columns
from reportsync.llm.line_dedup import dedup_lines
from reportsync.llm.mixing import resample
from reportsync.llm.near_dedup import drop_near_duplicates
from reportsync.llm.pieces import encode_pieces
from reportsync.llm.quality import filter_by_quality
from reportsync.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    read_table,
    get_tokenizer_path,
)
from reportsync.llm.text import WHITESPACE_CHARS
from reportsync.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return filter_by_quality(docs)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop any documents this leaves blank."""
    deduped_df = dedup_lines(
        pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    retained_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    updated_cols = [name for name in ("text", "n_chars") if name in docs.columns]
    return unpack_columns(
        retained_df.withColumn("n_chars", F.length("text").cast("bigint")),
        *updated_cols,
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return resample(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token IDs."""
    return encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
