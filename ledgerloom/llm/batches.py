"""NumPy and Arrow helpers for processing batches within a task."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about `max_bytes`. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = find_run_starts(np.cumsum(sizes) // max_bytes).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Chunk a task's batches by text size rather than row count to limit working memory."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column], max_bytes):
            yield batch[row_slice]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy vectors to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def get_position_weights(width: int) -> np.ndarray:
    """Return the multipliers that combine `width` hashes into one order-sensitive hash."""
    return np.full(width, _HASH_MULTIPLIER).cumprod()


def compute_window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` words."""
    if not 0 < width <= len(words):
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.correlate(hashes, get_position_weights(width))


def hash_with_positions(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (code point, position) pair with the SplitMix64 finalizer."""
    bits = (positions << 21) | (code_points + 1)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
