"""Deduplicate lines across documents using a sharded minimal perfect hash of all distinct lines.

A line's key is the 128-bit hash of the line after ASCII whitespace trimming and ASCII lowercasing.
The index uses about 8 bytes per distinct key and stores no text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reportsync.errors import InvalidRequest
from reportsync.llm.arrays import (
    BATCH_BYTES,
    byte_lengths,
    slice_by_size,
    lengths_to_offsets,
)
from reportsync.llm.frames import with_struct_fields
from reportsync.llm.line_index import MAX_CACHED_SHARDS, LineIndex
from reportsync.llm.workers import configure_session
from reportsync.scratch import materialize

_NULL_ID_SENTINEL = np.iinfo(np.int64).min


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    cached_shards: int = MAX_CACHED_SHARDS
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    A normalized line of at least ``min_length`` code points that appears in at least ``min_documents`` documents
    is removed from all of them except the one with the largest ``doc_id``. Other lines are unchanged.

    Only the keys are shuffled, for counting. Index lookups are map-side regardless of data size, and each worker
    caches at most ``cached_shards`` shards in memory.

    A null or empty text counts as one empty line and is unchanged; a text with every line dropped becomes empty.
    Each row counts as a document, and all rows tied for the largest id keep the line. Null ids sort lowest.
    Empty input returns no rows. Other columns are preserved unless they share a name with an output column.
    """
    if min_documents < 2:
        raise InvalidRequest("a line can only recur in two documents or more")
    configure_session(docs.sparkSession)
    doc_id = F.col("doc_id").cast("bigint")
    keys_df = _extract_line_keys(
        docs.select(doc_id.alias("doc_id"), "text"), min_length
    )
    key_counts_df = keys_df.groupBy("high", "low").agg(
        F.count("*").alias("count"), F.max("doc_id").alias("keeper")
    )
    index = LineIndex.build(materialize(key_counts_df), min_documents, cached_shards)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def drop_duplicate_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, doc_ids in batches:
            for chunk in slice_by_size(byte_lengths(texts), BATCH_BYTES):
                lines = _LineBatch(texts[chunk])
                line_indices, doc_indices, keys = lines.keyed(min_length)
                yield lines.without(
                    line_indices[
                        broadcast_index.value.kept_elsewhere(
                            keys, _ids_to_numpy(doc_ids[chunk])[doc_indices]
                        )
                    ]
                )

    return with_struct_fields(docs, drop_duplicate_lines("text", doc_id))


class _LineBatch:
    """A batch of texts split into lines."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        line_lists = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
        self._lines = line_lists.values
        self.offsets = line_lists.offsets.to_numpy()

    def keyed(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the line indices, document indices and keys of normalized lines that meet ``min_length``."""
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_length
        )
        hashes = b"".join(
            map(
                xxh3_128_digest,
                normalized.cast(pa.binary()).to_numpy(zero_copy_only=False)[
                    line_indices
                ],
            )
        )
        doc_indices = np.searchsorted(self.offsets, line_indices, side="right") - 1
        return line_indices, doc_indices, np.frombuffer(hashes, "<u8").reshape(-1, 2)

    def without(self, line_indices: np.ndarray) -> pa.StructArray:
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[line_indices] = False
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._lines.filter(keep_mask)), "\n"
        )
        line_counts = np.diff(self.offsets).astype(np.int64)
        fields = [
            pc.if_else(self._texts.is_valid(), texts, None),
            line_counts,
            line_counts - np.diff(offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])


def _extract_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per distinct line key in each document."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch["text"]), BATCH_BYTES):
                _, doc_indices, keys = _LineBatch(batch["text"][chunk]).keyed(
                    min_length
                )
                entries = np.vstack([keys.view(np.int64).T, doc_indices])
                entries = entries[:, np.lexsort(entries)]
                high, low, doc_indices = entries[
                    :, np.diff(entries, prepend=-1).any(axis=0)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": _ids_to_numpy(batch["doc_id"][chunk])[doc_indices],
                        "high": high,
                        "low": low,
                    }
                )

    return docs.mapInArrow(hash_lines, "doc_id bigint, high bigint, low bigint")


def _ids_to_numpy(doc_ids: pa.Array) -> np.ndarray:
    return doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()
