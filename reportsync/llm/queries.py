"""Queries that run each corpus operator on a full table with production settings, given (spark, data_dir)."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.jvm import estimate_size_bytes
from reportsync.llm.line_dedup import dedup_lines
from reportsync.llm.main_text import extract_main_text, fit_weights, label_by_markup
from reportsync.llm.mixing import cyclic_weights, mix_sources
from reportsync.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from reportsync.llm.pieces import encode_pieces
from reportsync.llm.quality import score_quality
from reportsync.llm.search import quantize_vector, top_k_search
from reportsync.llm.secret_scan import fit_secret_model, scan_secrets
from reportsync.llm.sharding import (
    assign_shards,
    default_group_column,
    default_size_column,
)
from reportsync.llm.text import or_empty
from reportsync.llm.token_counts import count_tokens
from reportsync.llm.token_files import read_token_files, write_token_files
from reportsync.scratch import materialize, new_scratch_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
MAX_CONTEXT_TOKENS = 512
NUM_SHARDS = 8
SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file across all cores so it does not run as one task."""
    df = spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))
    if estimate_size_bytes(df) <= _SMALL_TABLE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of every hundredth embedding, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_k_search(vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, 10)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with library parity and round-trip checks."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "parity", "round_trip")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return a checksum of each document's ids."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=EOS_TOKEN_ID
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by size in bytes.

    Changing the shard count triggers a full rebalance, so ``grown_shard`` (the assignment with nine shards) is null.
    """
    derived_cols = {
        "size": default_size_column(),
        "group": default_group_column(),
        "text_crc32": F.crc32(or_empty("text").cast("binary")),
    }
    docs = materialize(
        read_table(spark, data_dir, "documents")
        .withColumns(derived_cols)
        .select("doc_id", *derived_cols)
    )
    return assign_shards(
        docs, NUM_SHARDS, size=F.col("size"), group=F.col("group")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix the same size as the corpus."""
    mixed_df = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    source_cols = (
        F.col("credits")[0][name].alias(name) for name in ("source_size", "target")
    )
    return mixed_df.select("doc_id", "size", *source_cols, "taken", "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 85%."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def build_secret_report(
    docs: DataFrame, labeled_findings: DataFrame, dictionary: list[str]
) -> DataFrame:
    """Fit a model on labeled findings, then return each document's secrets and a hash of its redacted text."""
    scanned_df = scan_secrets(
        docs, fit_secret_model(labeled_findings, dictionary), path=F.col("source")
    )
    n_secrets = F.size("findings").alias("n_secrets")
    digest = F.sha2("redacted", 256).alias("redacted_sha256")
    return scanned_df.select("doc_id", "n_candidates", n_secrets, "findings", digest)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a hash of the remaining text."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(or_empty("text"), 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
    )
    n_bytes = F.octet_length(or_empty("text")).cast("bigint").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > MAX_CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on pages whose markup identifies the main content."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(label_by_markup(pages))).select(
        "page_id", "url", "text", "n_chars"
    )
