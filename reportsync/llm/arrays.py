"""Small helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into runs of about equal total size, each within ``budget`` but for its last row."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    total = int(sizes.sum())
    marks = np.linspace(0, total, -(-total // budget) + 1)[1:-1]
    bounds = np.unique([0, *np.searchsorted(starts, marks), len(sizes)]).tolist()
    return map(slice, bounds, bounds[1:])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.Array], budget: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Regroup a stream of texts, in order, into batches of about ``budget`` bytes instead of equal row counts."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.nbytes
        if size >= budget // 2:
            yield from _split_by_bytes(pending, budget)
            pending, size = [], 0
    if pending:
        yield from _split_by_bytes(pending, budget)


def _split_by_bytes(batches: list[pa.Array], budget: int) -> Iterator[pa.Array]:
    texts = batches[0] if len(batches) == 1 else pa.concat_arrays(batches)
    return (texts[rows] for rows in slice_by_size(byte_lengths(texts), budget))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers in which every bit affects all others (SplitMix64's finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
