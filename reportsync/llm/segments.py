"""Split texts at token-safe boundaries and encode each distinct segment once.

If no token crosses a boundary, a text's token ids equal the concatenated ids of its segments. This bounds the
time and memory of each tokenizer call regardless of text length. Because words repeat across a corpus, only a
few percent of segments miss the cache and reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa

from reportsync.llm.arrays import byte_lengths, slice_by_size, mix64

SEPARATORS = " \n"
PUNCTUATION = "!\"#$%&'()*+,-./"
# Letters are recognised up to the end of the Cyrillic blocks, a range in which two bytes identify a character.
LETTERS = frozenset(filter(str.isalpha, map(chr, range(0x530))))
# Characters a tokenizer may treat as whitespace: Unicode whitespace, the Mongolian vowel separator and the metaspace marker.
BLANK_CHARS = frozenset(
    [
        *map(chr, [*range(0x21), 0x180E, 0x2581]),
        *filter(str.isspace, map(chr, range(0x3001))),
    ]
)

CACHE_CAPACITY_BYTES = 32 << 20
ENCODE_CALL_BYTES = 128 << 10

_BLANK, _VISIBLE, _LETTER = range(3)

_SLOT_BITS = 20
_SEGMENTS_PER_PROBE = 1 << 16
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_KEY_HASH_MULTIPLIERS = mix64(np.arange(1, _KEY_BYTES // 8 + 1, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class SegmentBoundaries:
    """Characters that can start a new segment, either after any visible character or only after a letter."""

    after_visible: str = ""
    after_letter: str = ""

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat, zero-copy array of segments and return it with each text's offset into it."""
        offsets, data = _get_string_buffers(
            texts.cast(pa.large_binary()).fill_null(b"")
        )
        can_split = np.zeros((3, 256), bool)
        can_split[_VISIBLE:, list(self.after_visible.encode())] = True
        can_split[_LETTER, list(self.after_letter.encode())] = True
        positions = np.flatnonzero(data <= ord(max(SEPARATORS + PUNCTUATION)))
        preceding_bytes = data.take(positions - 2, mode="clip").astype(
            np.uint16
        ) << 8 | data.take(positions - 1, mode="clip")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = can_split.take(
            _build_char_class_table().take(preceding_bytes) << 8 | data.take(positions)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, offsets)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from a character's last two bytes to its class. Ambiguous pairs are classed as blank."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint16)
    for characters, char_class in ((LETTERS, _LETTER), (BLANK_CHARS, _BLANK)):
        for encoded in map(str.encode, characters):
            char_classes[
                encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
            ] = char_class
    return char_classes


class SegmentCache:
    """Cache of ``encode`` results for short segments, cleared when the stored values exceed ``capacity`` bytes.

    Each hash table slot stores a segment's bytes and the row index of its value. On a collision, the new entry
    overwrites the adjacent slot. A lookup takes a few vectorised operations and never returns another segment's value.
    """

    def __init__(
        self,
        boundaries: SegmentBoundaries,
        encode: Callable[[pa.Array], pa.Array],
        capacity: int = CACHE_CAPACITY_BYTES,
    ):
        self._boundaries = boundaries
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def lookup(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array with one encoded value per segment, and each text's offset into it."""
        if self._values[0].nbytes > self._capacity:
            self._forget()
        segments, offsets = self._boundaries.cut(texts)
        row_indices = np.empty(len(segments), np.int32)
        for start in range(0, len(segments), _SEGMENTS_PER_PROBE):
            batch_slice = slice(start, start + _SEGMENTS_PER_PROBE)
            row_indices[batch_slice] = self._rows_of(segments[batch_slice])
        self._values = [pa.concat_arrays(self._values)]
        return self._values[0].take(row_indices), offsets

    def _forget(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, f"V{_KEY_BYTES + 8}")
        self._values = [self._encode(pa.array([], pa.string()))]

    def _rows_of(self, segments: pa.Array) -> np.ndarray:
        """Return the row index of each segment's value, encoding any cache misses first."""
        keys, is_cacheable = _build_cache_keys(segments)
        slots = (mix64(keys @ _KEY_HASH_MULTIPLIERS) >> 64 - _SLOT_BITS).astype(np.intp)
        row_indices, is_hit = self._probe(slots, keys)
        misses = np.flatnonzero(~(is_hit & is_cacheable))
        row_indices[misses], is_hit = self._probe(slots[misses] ^ 1, keys[misses])
        misses = misses[~(is_hit & is_cacheable[misses])]

        new_segments = segments.take(misses).dictionary_encode()
        row_indices[misses] = (
            sum(map(len, self._values)) + new_segments.indices.to_numpy()
        )
        texts = _decode_segments(new_segments.dictionary)
        self._values += [
            self._encode(texts[batch_slice])
            for batch_slice in slice_by_size(byte_lengths(texts), ENCODE_CALL_BYTES)
        ]
        inserts = misses[is_cacheable[misses]]
        is_occupied = self._slots.take(slots[inserts]) != np.zeros(1, self._slots.dtype)
        self._slots[slots[inserts] ^ is_occupied] = np.column_stack(
            [keys[inserts], row_indices[inserts]]
        ).view(self._slots.dtype)[:, 0]
        return row_indices

    def _probe(
        self, slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        *stored_keys, row_indices = (
            self._slots.take(slots).view(np.uint64).reshape(-1, keys.shape[1] + 1).T
        )
        return row_indices, reduce(np.logical_and, map(np.equal, stored_keys, keys.T))


def _build_cache_keys(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's leading bytes as 64-bit words, and whether the whole segment fits in the key.

    The bytes are inverted and zero-padded, so padding represents 0xFF, which never occurs in valid UTF-8.
    """
    offsets, data = _get_string_buffers(segments)
    lengths = np.diff(offsets)
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", ~padded, strides=(1,))
    keys = windows[offsets[:-1]].view(np.uint64).reshape(len(lengths), -1)
    return keys & _KEY_MASKS.take(lengths, axis=0, mode="clip"), lengths <= _KEY_BYTES


def _get_string_buffers(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _decode_segments(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [segment.decode(errors="replace") for segment in segments.to_pylist()],
            pa.string(),
        )


def concat_segment_lists(
    segment_lists: pa.ListArray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the per-segment lists into one list per text."""
    return pa.ListArray.from_arrays(
        segment_lists.offsets.take(offsets), segment_lists.values
    )
