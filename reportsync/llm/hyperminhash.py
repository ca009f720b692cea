"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed into one of 256 buckets. A bucket's register encodes its minimum hash like a
floating-point number: 6 bits for the leading-zero count and 10 for the bits after the first set bit. This
is a quarter of the size of a standard MinHash value. A register of 0 marks an empty bucket.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

from reportsync.llm.arrays import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# LSH false-negative rate for a pair exactly at the threshold. It drops steeply at higher similarities.
BAND_MISS_RATE = 1e-5
# A candidate pair is verified unless its estimate is this many standard deviations below the threshold.
ESTIMATE_MARGIN = 6.0

_FLOAT_BITS = 53
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << 64 - BUCKET_BITS


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset, multiplier in enumerate(_odd_multipliers(width)):
        shingles += word_hashes[offset : offset + len(shingles)] * multiplier
    shingles = np.sort(mix64(shingles))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a non-empty, sorted array of shingle hashes."""
    min_hashes = shingles.take(np.searchsorted(shingles, _BUCKET_STARTS), mode="clip")
    fraction, bit_length = np.frexp(
        (min_hashes << BUCKET_BITS >> 64 - _FLOAT_BITS | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (_FLOAT_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa
    return (registers * (min_hashes >> 64 - BUCKET_BITS == np.arange(BUCKETS))).astype(
        REGISTER_DTYPE
    )


def choose_band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep the miss rate at ``threshold`` within ``BAND_MISS_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            rows
            for rows in widths
            if (1 - threshold**rows) ** (BUCKETS // rows) <= BAND_MISS_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per LSH band of registers.

    Empty buckets would make all short texts collide, so the sketch is densified first. Each empty bucket copies
    the first non-empty bucket in its own fixed random probe order, which gives it the same collision probability
    as a non-empty bucket.
    """
    nonempty_buckets = np.flatnonzero(registers)
    if len(nonempty_buckets) < BUCKETS:
        registers = registers.take(
            _build_densification_table()[nonempty_buckets].min(axis=0) % BUCKETS
        )
    terms = (registers * _odd_multipliers(BUCKETS))[: BUCKETS // width * width]
    return terms.reshape(-1, width).sum(axis=1).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple:
    """Return the estimated Jaccard similarity of one set to several others, and the bucket count of each estimate.

    Different minimum hashes can round to the same register. The expected number of these collisions is
    derived from the set sizes and subtracted from the match count.
    """
    is_nonempty = registers != 0
    matches = np.count_nonzero((other_registers == registers) & is_nonempty, axis=1)
    shared_buckets = np.count_nonzero((other_registers != 0) & is_nonempty, axis=1)
    union_buckets = np.count_nonzero(other_registers | registers, axis=1)
    collision_rate = (
        size
        * other_sizes
        / (size + other_sizes) ** 2.0
        / (2 * math.log(2) * (1 << MANTISSA_BITS))
    )
    return (matches - shared_buckets * collision_rate) / (
        union_buckets * (1 - collision_rate)
    ), union_buckets


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, bucket_counts: np.ndarray
) -> np.ndarray:
    return estimates >= threshold - ESTIMATE_MARGIN * (
        np.sqrt(threshold * (1 - threshold) / bucket_counts) + 1 / bucket_counts
    )


@cache
def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


@cache
def _build_densification_table() -> np.ndarray:
    """Build a table whose ``[donor, bucket]`` entry is ``rank * BUCKETS + donor``.

    ``rank`` is the donor's position in the bucket's probe order. Every bucket ranks itself first.
    """
    sort_keys = _odd_multipliers(BUCKETS**2).reshape(BUCKETS, BUCKETS) * ~np.eye(
        BUCKETS, dtype=bool
    )
    return (
        sort_keys.argsort(axis=0).argsort(axis=0) * BUCKETS
        + np.arange(BUCKETS)[:, None]
    ).astype(np.uint16)
