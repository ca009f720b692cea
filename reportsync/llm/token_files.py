"""Write and read a corpus as compressed token ids.

An output folder contains ``part-<n>.tok`` files, sorted by document id, and a Parquet ``manifest`` with one
row per block. The manifest is committed last, so its presence marks the output as complete. Each file is a
sequence of independently decodable blocks of whole documents. All numbers are little-endian:

    header    magic, document count, null document id count, token count, index bytes, payload bytes
    index     zlib-compressed 64-bit integers: delta-encoded document ids, document lengths, and the
              block's delta-encoded distinct token ids
    payload   range coder output
    checksum  CRC-32 of all the above
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm import range_coder
from reportsync.llm.arrays import (
    rebatch_by_bytes,
    byte_lengths,
    slice_by_size,
    lengths_to_offsets,
)
from reportsync.llm.encoder import TextEncoder
from reportsync.operators.ordering import with_exclusive_running_sum
from reportsync.sources.raw_files import RawFolder

BLOCK_TEXT_BYTES = 12 << 20
BLOCKS_PER_READ_TASK = 4

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIQIQ")
_CHECKSUM = struct.Struct("<I")
_MANIFEST_SCHEMA = """file_no bigint, offset bigint, length bigint, first_doc_id bigint, last_doc_id bigint,
    n_documents bigint, n_tokens bigint"""


class CorruptBlockError(ValueError):
    """Raised when a token file block fails magic number or checksum validation."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, write the ids to a new folder and return the manifest.

    Documents are range-partitioned by id, and each task streams its partition to one file. A retried task
    rewrites the same file. The write fails if the folder already has a manifest.

    A null or empty text is encoded as just the end id. Null document ids sort first, ties are broken by text,
    and duplicate rows are preserved. A text longer than ``block_text_bytes`` produces an oversized block. Empty
    input produces an empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if end_id < 0:
        raise InvalidRequest("the end id must not be negative")
    spark = docs.sparkSession
    target = RawFolder.at(spark, folder)
    encoder = TextEncoder.broadcast(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _split_into_blocks(batches, block_text_bytes)
        if (first_block := next(blocks, None)) is None:
            return
        file_no = TaskContext.get().partitionId()
        entries = []
        with target.create(_format_file_name(file_no)) as stream:
            for block in chain([first_block], blocks):
                doc_ids = block["doc_id"]
                encoded = pa.concat_arrays(
                    [
                        encoder.value.ids(texts)
                        for texts in rebatch_by_bytes([block["text"]])
                    ]
                )
                lengths = encoded.value_lengths().to_numpy()
                ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                packed = pack_block(doc_ids, lengths + 1, ids)
                doc_id_range = doc_ids[0].as_py(), doc_ids[-1].as_py()
                entries.append(
                    (
                        file_no,
                        stream.tell(),
                        len(packed),
                        *doc_id_range,
                        len(doc_ids),
                        len(ids),
                    )
                )
                stream.write(packed)
        columns = [
            pa.array(column, pa.int64()) for column in zip(*entries, strict=True)
        ]
        yield pa.record_batch(columns, names=_MANIFEST_SCHEMA.split()[::2])

    # A text prefix spreads null-id rows across partitions while keeping full texts out of the sampled range bounds.
    range_keys = ["doc_id", F.substring("text", 1, 32)]
    partitioned_df = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(*range_keys)
    manifest = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document in a folder.

    With ``as_bytes``, ``ids`` holds packed unsigned 32-bit little-endian integers instead of an array. Blocks are
    distributed across tasks using the manifest. A checksum mismatch fails the job with ``CorruptBlockError``.
    """
    source = RawFolder.at(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            block = source.read(
                _format_file_name(entry["file_no"]), entry["offset"], entry["length"]
            )
            doc_ids, lengths, ids = unpack_block(block)
            offsets = lengths_to_offsets(lengths)
            ids_per_doc = (
                _to_binary_array(offsets, ids)
                if as_bytes
                else pa.ListArray.from_arrays(offsets, ids)
            )
            starts = entry["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids_per_doc,
                }
            )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // BLOCKS_PER_READ_TASK
    )
    blocks_df = with_exclusive_running_sum(
        manifest, [], ["file_no", "offset"], F.col("n_tokens"), "start"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return blocks_df.repartition(num_partitions).mapInArrow(read_blocks, schema)


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents into one block. Documents with a null id must come first."""
    alphabet, payload = range_coder.encode(ids)
    doc_deltas, token_deltas = (
        np.diff(values, prepend=0)
        for values in (doc_ids.drop_null().to_numpy(), alphabet)
    )
    index = zlib.compress(
        np.concatenate([doc_deltas, lengths, token_deltas]).astype("<i8").tobytes()
    )
    header = _HEADER.pack(
        _MAGIC, len(doc_ids), doc_ids.null_count, len(ids), len(index), len(payload)
    )
    body = header + index + payload
    return body + _CHECKSUM.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block written by ``pack_block`` into document ids, lengths and token ids."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise CorruptBlockError("a block of token ids does not match its checksum")
    _, num_docs, num_null_ids, num_tokens, index_bytes, payload_bytes = (
        _HEADER.unpack_from(body)
    )
    index = np.frombuffer(
        zlib.decompress(body[_HEADER.size : _HEADER.size + index_bytes]), "<i8"
    )
    doc_deltas, lengths, token_deltas = np.split(
        index, np.cumsum([num_docs - num_null_ids, num_docs])
    )
    doc_ids = pa.concat_arrays(
        [pa.nulls(num_null_ids, pa.int64()), pa.array(np.cumsum(doc_deltas))]
    )
    return (
        doc_ids,
        lengths,
        range_coder.decode(np.cumsum(token_deltas), body[-payload_bytes:], num_tokens),
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch["text"]), text_bytes)
    )


def _to_binary_array(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * 4),
        pa.py_buffer(ids.astype("<i4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _format_file_name(file_no: int) -> str:
    return f"part-{file_no:07d}.tok"
