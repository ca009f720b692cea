"""Prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006).

Sort all shingles in a global order. If a set of n shingles shares at least k with another set, the first shared
shingle is among its first n - k + 1, so the prefixes of two similar sets always overlap. Sorting the rarest
shingles first prunes pairs that only share a frequent passage.

Any order gives exact results; a poor one only affects performance. Frequencies are therefore approximated with
a fixed number of hashed counters, which avoids exploding texts into one row per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.llm.hyperminhash import hash_shingles
from reportsync.llm.workers import configure_session

# The counters are collected to the driver and broadcast. They take 8 MB regardless of corpus size.
NUM_COUNTERS = 1 << 20


def compute_shingle_prefixes(
    nodes: DataFrame, shingle_size: int, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Replace the binary ``text`` column with its shingle ``prefix``, given each row's ``min_shared`` overlap threshold.

    Two rows whose overlap meets both of their ``min_shared`` thresholds have at least one prefix hash in common.
    Shingles known to be unique to one row are dropped, so a prefix may be empty.
    """
    configure_session(nodes.sparkSession)
    frequencies = nodes.sparkSession.sparkContext.broadcast(
        _count_document_frequencies(nodes, shingle_size, num_counters)
    )

    def compute_prefix(text: bytes, min_shared: int) -> np.ndarray:
        shingles = hash_shingles(text, shingle_size)
        counts = frequencies.value[shingles % num_counters]
        prefix_indices = np.lexsort((shingles, counts))[
            : max(0, len(shingles) - min_shared + 1)
        ]
        return shingles[prefix_indices[counts[prefix_indices] > 1]].view(np.int64)

    def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [
                compute_prefix(text.as_py(), min_shared.as_py())
                for text, min_shared in zip(batch["text"], batch["min_shared"])
            ]
            yield batch.drop_columns("text").append_column(
                "prefix", pa.array(prefixes, pa.list_(pa.int64()))
            )

    return nodes.mapInArrow(
        add_prefixes, f"{nodes.drop('text').schema.toDDL()}, prefix array<bigint>"
    )


def _count_document_frequencies(
    nodes: DataFrame, shingle_size: int, num_counters: int
) -> np.ndarray:
    """Return, for each counter, the number of rows containing a shingle that hashes to it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[hash_shingles(text.as_py(), shingle_size) % num_counters] += 1
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero_indices, "rows": counts[nonzero_indices]}
        )

    partial_counts_df = nodes.select("text").mapInArrow(
        count_partition, "counter bigint, rows bigint"
    )
    totals = (
        partial_counts_df.groupBy("counter").agg(F.sum("rows").alias("rows")).toArrow()
    )
    frequencies = np.zeros(num_counters, np.int64)
    frequencies[totals["counter"].to_numpy()] = totals["rows"].to_numpy()
    return frequencies
