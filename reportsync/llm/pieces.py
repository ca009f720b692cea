"""SentencePiece encoding and decoding of documents, with the tokenizers library as the backend."""

from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reportsync.llm.arrays import (
    BATCH_BYTES,
    rebatch_by_bytes,
    slice_by_size,
    lengths_to_offsets,
)
from reportsync.llm.frames import with_struct_fields
from reportsync.llm.piece_model import SPACE_MARKER, PieceModel, without_normalizer
from reportsync.llm.segments import SegmentCache, concat_segment_lists
from reportsync.llm.workers import configure_session, configure_worker, get_task_cpus

IDS_PER_DECODE_CALL = 1 << 18


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    threads: int | None = None,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tokenize ``text`` with a SentencePiece model file, adding ``ids``, ``n_tokens`` and two validation columns.

    ``parity`` is true if the sentencepiece library, using the unmodified model, normalizes the full raw text
    identically and produces the same ids for every segment. Texts are only split at boundaries that no piece can span.
    ``round_trip`` is true if the ids decode to the original text. It is false if normalization changes the text, or
    if the text already contains the space marker U+2581.

    Each task encodes batches on ``threads`` threads, defaulting to the task's CPU count with a minimum of two.
    No BOS or EOS token is added, and a literal ``<s>`` is treated as ordinary text. Null text is treated as empty
    and produces no ids. Rows are encoded independently, without truncation or a shuffle. Empty input returns no rows.
    Other columns are preserved unless their names collide with an output column.
    """
    codec = _broadcast_codec(docs.sparkSession, model_path, threads)

    @F.arrow_udf("ids array<int>, n_tokens bigint, parity boolean, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            texts = batch.cast(pa.string()).fill_null("")
            ids, parity = codec.value.encode(texts)
            checks = [pa.array(parity), pc.equal(codec.value.decode(ids), texts)]
            field_names = ["ids", "n_tokens", "parity", "round_trip"]
            yield pa.StructArray.from_arrays(
                [ids, ids.value_lengths().cast(pa.int64()), *checks], field_names
            )

    return with_struct_fields(docs, encode_udf("text"))


def decode_pieces(
    df: DataFrame, model_path: str, *, threads: int | None = None
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Control tokens produce no output. Null and out-of-vocabulary ids decode as the unknown piece.
    Invalid UTF-8 bytes become U+FFFD. A null ``ids`` array produces null text, and empty input returns no rows.
    An existing ``text`` column is overwritten; other columns are preserved.
    """
    codec = _broadcast_codec(df.sparkSession, model_path, threads)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn("text", decode_udf("ids"))


class PieceCodec:
    """Codec broadcast as raw model bytes. Workers initialize the remaining state lazily and reuse it across tasks."""

    def __init__(self, model_bytes: bytes, threads: int = 1):
        self._serialized = model_bytes
        self._threads = threads

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Encode non-null texts, returning their ids and a per-text flag for parity with the sentencepiece library."""
        raw_texts = texts.to_pylist()
        normalized_texts = list(map(self._normalize, raw_texts))
        normalization_matches = [
            self._library.normalize(raw) == normalized.replace(" ", SPACE_MARKER)
            for raw, normalized in zip(raw_texts, normalized_texts)
        ]
        segments, offsets = self._cache.lookup(pa.array(normalized_texts, pa.string()))
        cumulative_mismatches = lengths_to_offsets(
            segments.field("disputed").to_numpy(zero_copy_only=False)
        )
        return concat_segment_lists(segments.field("ids"), offsets), (
            np.diff(cumulative_mismatches[offsets]) == 0
        ) & np.array(normalization_matches, bool)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        texts = []
        for chunk in slice_by_size(lengths, IDS_PER_DECODE_CALL):
            flat_ids = ids[chunk].flatten().fill_null(-1).to_numpy()
            flat_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(self._model.pieces)),
                flat_ids,
                self._model.unknown_id,
            )
            rows = [
                row.tolist()
                for row in np.split(flat_ids, np.cumsum(lengths[chunk])[:-1])
            ]
            texts += self._tokenizer.decode_batch(rows, skip_special_tokens=False)
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self._serialized)

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        return self._model.normalizer()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        configure_worker(self._threads)
        return self._model.tokenizer()

    @cached_property
    def _cache(self) -> SegmentCache:
        tokenizer = self._tokenizer
        reference_processor = SentencePieceProcessor(
            model_proto=without_normalizer(self._serialized)
        )

        def encode_and_verify(segments: pa.Array) -> pa.Array:
            texts = segments.to_pylist()
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            mismatches = [
                actual != expected
                for actual, expected in zip(
                    ids, reference_processor.encode(texts, num_threads=1), strict=True
                )
            ]
            fields = [
                pa.array(ids, pa.list_(pa.int32())),
                pa.array(mismatches, pa.bool_()),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "disputed"])

        return SegmentCache(self._model.boundaries(), encode_and_verify)


def _broadcast_codec(
    spark: SparkSession, model_path: str, threads: int | None
) -> Broadcast[PieceCodec]:
    """Read the model on the driver and broadcast its codec, failing on an invalid model before any task starts."""
    model_bytes = Path(model_path).read_bytes()
    PieceModel.parse(model_bytes)
    configure_session(spark)
    return spark.sparkContext.broadcast(
        PieceCodec(model_bytes, threads or max(2, get_task_cpus(spark)))
    )
