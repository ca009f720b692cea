"""A minimal perfect hash of 128-bit keys, using about 3.3 bits per key (Limasset et al., "BBHash", 2017)."""

from __future__ import annotations

import numpy as np

from reportsync.llm.arrays import lengths_to_offsets, mix64

_KEYS_PER_WORD = 32
_MAX_LEVELS = 128


class PerfectHash:
    """Maps n distinct keys, each a row of two unsigned 64-bit integers, one-to-one onto the slots 0 to n - 1.

    Each level is a bit array in which a bit is set if exactly one key hashed to it. Colliding keys move on to the
    next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = -(-len(keys) // _KEYS_PER_WORD)
            bit_positions = _bit_position(keys, len(levels), n_words)
            is_unique = np.bincount(bit_positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_positions]]
        return cls(
            np.concatenate([np.zeros(0, np.uint64), *levels]),
            np.array([*map(len, levels)], np.int64),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key that was not in the build set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            bit_positions = _bit_position(keys[pending], level, n_words)
            word_indices = level_offset + bit_positions // 64
            prefix_bits = self.words[word_indices] << (63 - bit_positions % 64).astype(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._ranks[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            level_offset = level_offset + n_words
        return slots


def _bit_position(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % (64 * words)).astype(
        np.intp
    )
