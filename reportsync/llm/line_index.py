"""A file-backed index of distinct 128-bit keys with constant-time lookups from any worker.

Keys are partitioned into shards of about 1,000. Each shard holds a minimal perfect hash and its arrays, about
8 bytes per key, and is fetched from shared storage with one range read. Workers cache a bounded number of shards.
A Bloom filter of the duplicate keys is checked first, which avoids a read for nearly all other keys. The filter
and cache sizes do not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.llm.arrays import lengths_to_offsets
from reportsync.llm.perfect_hash import PerfectHash
from reportsync.operators.joins import single_bit_mask
from reportsync.operators.layout import get_shuffle_partitions
from reportsync.scratch import new_scratch_path
from reportsync.sources.raw_files import RawFolder

KEYS_PER_SHARD = 1000
KEYS_PER_FILE = 2_000_000
MAX_CACHED_SHARDS = 1024
# Four keys per 64-bit word gives a Bloom filter false-positive rate of 0.5%. The filter is capped at 32 MB.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 22

# A key's lowest 32 bits are its fingerprint. The next five 6-bit groups select its bits in a Bloom filter word.
_BLOOM_FILTER_SHIFTS = range(32, 62, 6)
_OFFSET_DTYPE = np.dtype("<i8")
_ARRAY_DTYPES = [np.dtype(code) for code in ("<u8", "<i8", "<i8", "<u4", "<u4")]


class Shard:
    """An index shard storing a 32-bit fingerprint and a document count per slot.

    The id of the document that keeps a line (``keeper``) is stored only for keys found in multiple documents.
    """

    def __init__(self, content: bytes):
        offset = _OFFSET_DTYPE.itemsize * len(_ARRAY_DTYPES)
        arrays = []
        for dtype, length in zip(
            _ARRAY_DTYPES,
            np.frombuffer(content, _OFFSET_DTYPE, len(_ARRAY_DTYPES)).tolist(),
        ):
            arrays.append(np.frombuffer(content, dtype, length, offset))
            offset += arrays[-1].nbytes
        words, level_words, self._keepers, self._fingerprints, self._counts = arrays
        self._function, self._shared_slots = PerfectHash(
            words, level_words
        ), np.flatnonzero(self._counts > 1)

    @staticmethod
    def serialized(
        keys: np.ndarray, counts: np.ndarray, keeper_ids: np.ndarray
    ) -> bytes:
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        counts = np.minimum(counts[slot_order], np.iinfo(np.uint32).max)
        arrays = [
            perfect_hash.words,
            perfect_hash.level_words,
            keeper_ids[slot_order][counts > 1],
            keys[slot_order, 1],
            counts,
        ]
        lengths = np.array([*map(len, arrays)], _OFFSET_DTYPE)
        return b"".join(
            [
                lengths,
                *(array.astype(dtype) for array, dtype in zip(arrays, _ARRAY_DTYPES)),
            ]
        )

    def kept_elsewhere(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        slots = self._function.slots(keys)
        mask = slots >= 0
        fingerprint_matches = self._fingerprints[slots[mask]] == keys[mask, 1].astype(
            np.uint32
        )
        mask[mask] = fingerprint_matches & (self._counts[slots[mask]] >= min_documents)
        mask[mask] = (
            self._keepers[np.searchsorted(self._shared_slots, slots[mask])]
            != doc_ids[mask]
        )
        return mask


@dataclass
class LineIndex:
    """A sharded index of line keys.

    Shard ``s`` is entry ``s // files`` of file ``s % files``. Each file starts with the offsets of its entries.
    """

    folder: RawFolder
    files: int
    shards: int
    bloom: np.ndarray
    min_documents: int
    cached_shards: int

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        min_documents: int,
        cached_shards: int = MAX_CACHED_SHARDS,
    ) -> LineIndex:
        """Build the index from materialized distinct keys (``high``, ``low``) with their ``count`` and ``keeper``."""
        folder = RawFolder.at(
            keys_df.sparkSession, new_scratch_path(keys_df.sparkSession, "line-index")
        )
        is_duplicate = F.col("count") >= min_documents
        num_keys, num_duplicate_keys = keys_df.select(
            F.count("*"), F.count_if(is_duplicate)
        ).first()
        num_files = max(
            get_shuffle_partitions(keys_df), math.ceil(num_keys / KEYS_PER_FILE)
        )
        shards_per_file = max(1, math.ceil(num_keys / num_files / KEYS_PER_SHARD))

        def write_file(group_key: tuple, table: pa.Table) -> pa.Table:
            high, low, counts, keeper_ids = (
                table[name].to_numpy() for name in ("high", "low", "count", "keeper")
            )
            keys = np.stack([high, low], axis=1).view(np.uint64)
            entry_ids = high % (num_files * shards_per_file) // num_files
            indices_by_shard = np.split(
                np.argsort(entry_ids),
                np.cumsum(np.bincount(entry_ids, minlength=shards_per_file))[:-1],
            )
            shards = [
                Shard.serialized(keys[indices], counts[indices], keeper_ids[indices])
                for indices in indices_by_shard
            ]
            offsets = lengths_to_offsets(
                [*map(len, shards)]
            ) + _OFFSET_DTYPE.itemsize * (shards_per_file + 1)
            folder.write(
                f"{group_key[0].as_py()}.shards",
                b"".join([offsets.astype(_OFFSET_DTYPE), *shards]),
            )
            return table.select(["file"]).slice(0, 1)

        grouped_by_file = keys_df.withColumn(
            "file", F.pmod("high", F.lit(num_files))
        ).groupBy("file")
        grouped_by_file.applyInArrow(write_file, "file bigint").write.format(
            "noop"
        ).mode("append").save()
        bloom = _build_bloom_filter(keys_df.filter(is_duplicate), num_duplicate_keys)
        return cls(
            folder,
            num_files,
            num_files * shards_per_file,
            bloom,
            min_documents,
            cached_shards,
        )

    def kept_elsewhere(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that appear in at least ``min_documents`` documents and are kept in another one."""
        high = keys[:, 0].view(np.int64)
        mask = np.zeros(len(keys), bool)
        bits = reduce(
            np.bitwise_or,
            (
                np.uint64(1) << (keys[:, 1] >> shift & 63)
                for shift in _BLOOM_FILTER_SHIFTS
            ),
        )
        candidates = np.flatnonzero(self.bloom[high % len(self.bloom)] & bits == bits)
        candidates = candidates[np.argsort(high[candidates] % self.shards)]
        shard_ids, group_starts = np.unique(
            high[candidates] % self.shards, return_index=True
        )
        for shard_id, indices in zip(
            shard_ids.tolist(), np.split(candidates, group_starts[1:])
        ):
            mask[indices] = self._shard(shard_id).kept_elsewhere(
                keys[indices], doc_ids[indices], self.min_documents
            )
        return mask

    @cached_property
    def _shard(self) -> Callable[[int], Shard]:
        return lru_cache(self.cached_shards)(self._read_shard)

    def _read_shard(self, shard_id: int) -> Shard:
        entry_id, file_id = divmod(shard_id, self.files)
        with self.folder.open(f"{file_id}.shards") as stream:
            start, end = np.frombuffer(
                stream.read_at(
                    2 * _OFFSET_DTYPE.itemsize, entry_id * _OFFSET_DTYPE.itemsize
                ),
                _OFFSET_DTYPE,
            ).tolist()
            return Shard(stream.read_at(end - start, start))


def _build_bloom_filter(keys_df: DataFrame, count: int) -> np.ndarray:
    words = np.zeros(min(count // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS), np.int64)
    bits = (
        single_bit_mask(F.shiftright("low", shift).bitwiseAND(63).cast("int"))
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_masks_df = keys_df.groupBy(F.pmod("high", F.lit(len(words)))).agg(
        F.bit_or(reduce(Column.bitwiseOR, bits))
    )
    word_indices, masks = (
        column.to_numpy() for column in word_masks_df.toArrow().columns
    )
    words[word_indices] = masks
    return words.view(np.uint64)
