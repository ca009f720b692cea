"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance
in lockstep, one id per step, so each step takes only a few vectorized operations. The lanes share one
model, which starts empty and is updated identically during encoding and decoding. Only integer
arithmetic is used, so decoding is deterministic across platforms.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

LANE_LENGTH = 512

_ORDER0_SLOTS_PER_ID = 16
_ORDER2_BITS = 16
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_MAX_TOTAL_FREQUENCY = 1 << 28
_WEIGHT_UPDATE_INTERVAL = 16

# A lane's range fits in 63 bits. When it falls below 31 bits, the lane renormalizes and emits a 32-bit word.
_WORD_BITS = 32
_KEPT_BITS = 31
_FULL_RANGE = (1 << 63) - 1


class _ContextMixer:
    """Model the probability of each lane's next id as a weighted sum of three predictions.

    Order 0 uses the frequency of every id seen so far in the block. Orders 1 and 2 each predict the id that
    recently followed the previous one or two ids, with a confidence. Weights are selected by the mixer context
    (both confidences, and whether the predictions agree) and adapt to the share of probability that each order
    has contributed in that context.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._steps = 0
        self._counts = np.zeros(vocab_size, np.int64)
        self._successors = np.zeros((1 << _ORDER2_BITS) + vocab_size, np.int32)
        self._credits = np.repeat(
            [[1 << 12], [1 << 12], [1 << 15]], _NUM_MIXER_CONTEXTS, axis=1
        )
        self._contexts = np.zeros((2, num_lanes), np.intp)
        self._previous = np.zeros(num_lanes, np.uint32)
        self._rescale_order0()
        self._reweigh()

    def predict(self) -> np.ndarray:
        """Compute the predictions for the next step and return each lane's total frequency."""
        entries = self._successors.take(self._contexts)
        self._guess, self._confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        confidences = self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        self._situation = (
            confidences << 1 | (self._guess[0] == self._guess[1])
        ).astype(np.intp)
        self._mass = self._masses.take(self._situation, axis=1)
        return self._mass[0] + self._mass[1] + self._order0_total

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each target.

        Subtracting the order-1 and order-2 mass below a target gives its slot in the order-0 lookup table.
        """
        prediction_starts = self._starts.take(self._guess)
        second_is_lower = self._guess[1] < self._guess[0]
        prediction_starts[0] += self._mass[1] * second_is_lower
        prediction_starts[1] += self._mass[0] * ~second_is_lower
        mass_below = np.minimum(
            np.maximum(target, prediction_starts) - prediction_starts, self._mass
        )
        return self._id_by_slot.take(target - mass_below[0] - mass_below[1]).astype(
            np.int32
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return each id's interval start and width before the update."""
        delta = self._guess - ids
        hit = (delta == 0).astype(np.int32)
        mass_below = self._mass & (delta >> 31)
        hit_mass = self._mass * hit
        indices = ids.astype(np.intp)
        order0_width = self._widths.take(indices)
        start = self._starts.take(indices) + mass_below[0] + mass_below[1]
        width = order0_width + hit_mass[0] + hit_mass[1]

        self._follow(ids, delta, hit)
        self._steps += 1
        np.add.at(self._counts, indices, 1)
        if self._steps.bit_count() == 1:
            self._rescale_order0()
        if (
            self._steps < _WEIGHT_UPDATE_INTERVAL
            or self._steps % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            for weights, contribution in zip(
                self._credits, (*hit_mass, order0_width), strict=True
            ):
                shares = (contribution.astype(np.int64) << 12) // width
                weights += np.bincount(
                    self._situation, shares, _NUM_MIXER_CONTEXTS
                ).astype(np.int64) - (weights >> 3)
            self._reweigh()
        return start, width

    def _follow(self, ids: np.ndarray, delta: np.ndarray, hit: np.ndarray) -> None:
        """Update the successor table and advance the contexts.

        Confidence rises by 2 on a hit and falls by 1 on a miss. A prediction is replaced when it goes negative.
        """
        confidence = self._confidence + 3 * hit - 1
        replace_mask = confidence >> 31
        prediction = self._guess - (delta & replace_mask)
        entries = prediction << _CONFIDENCE_BITS | np.minimum(
            confidence - replace_mask, _MAX_CONFIDENCE
        )
        # When several lanes share a context, the last lane's write wins.
        self._successors[self._contexts.ravel()] = entries.ravel()
        current_ids = ids.view(np.uint32)
        self._contexts[0] = ids + (1 << _ORDER2_BITS)
        self._contexts[1] = (
            self._previous * 0x85EBCA6B + current_ids * 0x9E3779B1
        ) >> 32 - _ORDER2_BITS
        self._previous = current_ids

    def _rescale_order0(self) -> None:
        """Allocate order-0 slots in proportion to the counts. Every id gets at least one, so any id can be encoded."""
        num_slots = _ORDER0_SLOTS_PER_ID * max(len(self._counts), 1 << 12)
        self._widths = (
            self._counts * num_slots // max(1, self._counts.sum()) + 1
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._order0_total = int(self._widths.sum())
        self.__dict__.pop("_id_by_slot", None)

    def _reweigh(self) -> None:
        odds = (self._credits[:2] << 16) // self._credits[2]
        masses = np.minimum(odds, 1 << 30) * self._order0_total >> 16
        self._masses = np.clip(masses, 1, _MAX_TOTAL_FREQUENCY).astype(np.int32)

    @cached_property
    def _id_by_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._widths), dtype=np.min_scalar_type(len(self._widths))),
            self._widths,
        )


def encode(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Compress a non-empty array of ids, returning the alphabet of distinct ids and the payload.

    The payload holds each lane's word count, followed by the lanes' interleaved words. Ids are modeled by their
    index in the alphabet, so unused ids consume no probability mass or model memory.
    """
    num_steps, num_lanes = _get_lane_shape(len(ids))
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    ids_by_lane = np.pad(ids, (0, num_lanes * num_steps - len(ids)), "edge").reshape(
        num_lanes, num_steps
    )
    mixer = _ContextMixer(len(alphabet), num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    words = np.zeros((num_steps + 1, num_lanes), np.int64)
    cursor = np.arange(num_lanes)
    word_and_carry_mask = (2 << _WORD_BITS) - 1
    for step_ids in _blocked_transpose(ids_by_lane):
        scale = range_size // mixer.predict()
        start, width = mixer.advance(id_to_symbol.take(step_ids))
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << _KEPT_BITS)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words.put(positions, renorm_low >> _KEPT_BITS & word_and_carry_mask)
        cursor[renorm_lanes] = positions + num_lanes
        low[renorm_lanes] = renorm_low << _WORD_BITS & _FULL_RANGE
        range_size[renorm_lanes] <<= _WORD_BITS
    # Flush: the rounded-up lower bound stays within the range, so one final word per lane is enough.
    words.put(cursor, (low + (1 << _KEPT_BITS) - 1) >> _KEPT_BITS & word_and_carry_mask)
    lengths = cursor // num_lanes + 1
    words = words[: lengths.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    return (
        alphabet,
        lengths.astype("<u2").tobytes()
        + words[_build_length_mask(lengths, len(words))].astype("<u4").tobytes(),
    )


def decode(alphabet: np.ndarray, payload: bytes, count: int) -> np.ndarray:
    """Decompress ``count`` ids from the alphabet and payload returned by ``encode``."""
    num_steps, num_lanes = _get_lane_shape(count)
    lengths = np.frombuffer(payload, "<u2", num_lanes)
    raw_words = np.zeros((lengths.max() + 1, num_lanes), np.uint32)
    raw_words[_build_length_mask(lengths, len(raw_words))] = np.frombuffer(
        payload, "<u4", offset=lengths.nbytes
    )
    # The initial code value consumes 63 bits, so shift the stream by one bit to align the words that follow.
    words = raw_words >> 1
    words[1:] |= raw_words[:-1] << _KEPT_BITS
    mixer = _ContextMixer(len(alphabet), num_lanes)
    alphabet = alphabet.astype(np.int32)
    code = words[0].astype(np.int64) << _WORD_BITS | words[1]
    range_size = np.full(num_lanes, _FULL_RANGE)
    ids = np.empty((num_steps, num_lanes), np.int32)
    cursor = np.arange(num_lanes) + 2 * num_lanes
    for step_ids in ids:
        scale = range_size // mixer.predict()
        symbols = mixer.id_at((code // scale).astype(np.int32))
        step_ids[:] = alphabet.take(symbols)
        start, width = mixer.advance(symbols)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << _KEPT_BITS)
        positions = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words.take(positions)
        cursor[renorm_lanes] = positions + num_lanes
        range_size[renorm_lanes] <<= _WORD_BITS
    return _blocked_transpose(ids).ravel()[:count]


def _get_lane_shape(count: int) -> tuple[int, int]:
    num_lanes = -(-count // LANE_LENGTH)
    return -(-count // num_lanes), num_lanes


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, working in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result


def _build_length_mask(lengths: np.ndarray, num_rows: int) -> np.ndarray:
    return np.arange(num_rows)[:, None] < lengths
