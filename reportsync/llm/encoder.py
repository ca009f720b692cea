"""Batch text encoding in Spark tasks, using a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from reportsync.llm.arrays import lengths_to_offsets
from reportsync.llm.segments import (
    PUNCTUATION,
    SEPARATORS,
    SegmentBoundaries,
    SegmentCache,
    concat_segment_lists,
)
from reportsync.llm.workers import configure_session, configure_worker, get_task_cpus

# Matches a single word of Latin, Greek or Cyrillic letters, which the byte-level regex never splits.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_SEPARATOR = "\x01"
_RUN_LENGTH = 64


class TextEncoder:
    """Encodes texts without added special tokens, truncation or padding. Nulls are treated as empty strings.

    Only the JSON definition is serialized. Each worker builds the tokenizer lazily, and the broadcast
    variable keeps the tokenizer and its segment cache alive across tasks.
    """

    def __init__(self, definition: str, threads: int = 1):
        self._definition = definition
        self._threads = threads

    @classmethod
    def broadcast(
        cls, spark: SparkSession, tokenizer_path: str
    ) -> Broadcast[TextEncoder]:
        """Read the tokenizer file on the driver and broadcast the encoder, so executors do not need the file."""
        configure_session(spark)
        return spark.sparkContext.broadcast(
            cls(Path(tokenizer_path).read_text(encoding="utf-8"), get_task_cpus(spark))
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        lengths, offsets = self._length_cache.lookup(texts)
        return np.diff(lengths_to_offsets(lengths.to_numpy())[offsets])

    def ids(self, texts: pa.Array) -> pa.ListArray:
        return concat_segment_lists(*self._id_cache.lookup(texts))

    @cached_property
    def boundaries(self) -> SegmentBoundaries:
        """Boundaries where the byte-level regex always starts a new word. Other tokenizers get unsplit texts."""
        definition = json.loads(self._definition)
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        added_tokens = definition.get("added_tokens", [])
        if (
            definition.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(
                set(token["content"]) & set(SEPARATORS + PUNCTUATION)
                for token in added_tokens
            )
        ):
            return SegmentBoundaries()
        return SegmentBoundaries(SEPARATORS, PUNCTUATION)

    @cached_property
    def _length_cache(self) -> SegmentCache:
        return SegmentCache(
            self.boundaries, lambda segments: self._encode(segments).value_lengths()
        )

    @cached_property
    def _id_cache(self) -> SegmentCache:
        return SegmentCache(self.boundaries, self._encode)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._new_tokenizer()

    @cached_property
    def _word_tokenizer(self) -> Tokenizer | None:
        """The tokenizer with regex splitting disabled, or None unless the separator is a token that never merges."""
        if self.boundaries == SegmentBoundaries():
            return None
        tokenizer = self._new_tokenizer()
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        [(separator_token, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(_SEPARATOR)
        model = tokenizer.model
        is_plain_bpe = isinstance(model, models.BPE) and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        matching_tokens = [
            token
            for token in tokenizer.get_vocab()
            if separator_token in token or _SEPARATOR in token
        ]
        return (
            tokenizer if is_plain_bpe and matching_tokens == [separator_token] else None
        )

    def _new_tokenizer(self) -> Tokenizer:
        configure_worker(self._threads)
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        """Encode each segment as a list of token ids.

        Most segments are single words, for which the library's per-text overhead exceeds the encoding cost.
        These are joined into separator-delimited runs, and the separator ids are removed after encoding.
        """
        if self._word_tokenizer is None:
            return encode_batch(self._tokenizer, segments.to_pylist())
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = segments.filter(is_word)
        runs = pc.binary_join(
            pa.ListArray.from_arrays(
                [*range(0, len(words), _RUN_LENGTH), len(words)], words
            ),
            _SEPARATOR,
        )
        ids = (
            encode_batch(
                self._word_tokenizer, [run + _SEPARATOR for run in runs.to_pylist()]
            )
            .flatten()
            .to_numpy()
        )
        word_ends = np.flatnonzero(ids == ids[-1:])
        word_ids = pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )
        other_ids = encode_batch(self._tokenizer, segments.filter(~is_word).to_pylist())
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays([word_ids, other_ids]).take(indices)


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
