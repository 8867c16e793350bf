"""Fit the pivots of a pivot-permutation index on a bounded sample.

Text embeddings often share a dominant direction, which makes their pivot rankings look alike, so
vectors and pivots are centred on the sample mean before comparison. Centring also widens the angle
between near duplicates, so the number of posting lists per vector is increased until synthetic
trial pairs reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import to_list_array
from ledgerloom.llm.frames import hash_sample

_NUM_TRIALS = 2048
_BATCH_ROWS = 64
_MIN_NORM = np.finfo(np.float64).smallest_subnormal


@dataclass(frozen=True)
class PivotIndex:
    """Similarity threshold and candidate generation settings for near-duplicate vectors.

    A vector's signature is its `depth` nearest pivots, and it is added to the posting lists of the
    first `lists` of them. Candidate pairs share a posting list and at least `min_shared` pivots.
    `depth` and `lists` are increased as needed to reach `recall` for pairs at the threshold.

    For n distinct vectors, one pivot is sampled per `vectors_per_pivot` to keep posting list sizes
    stable, with a minimum of 4 * sqrt(n). `max_pivots` and `max_pivot_bytes` cap the pivot count,
    and therefore the broadcast size; at most 2,048 extra vectors are collected for trials.
    `block_rows` bounds per-task memory.
    """

    threshold: float = 0.95
    depth: int = 12
    lists: int = 4
    min_shared: int = 3
    recall: float = 0.95
    vectors_per_pivot: int = 16
    max_pivots: int = 16_384
    max_pivot_bytes: int = 64 << 20
    block_rows: int = 2048

    def __post_init__(self) -> None:
        has_valid_fractions = 0 < self.threshold <= 1 and 0 <= self.recall <= 1
        if (
            not has_valid_fractions
            or not 1 <= self.lists <= self.depth
            or self.min_shared < 1
        ):
            raise ValueError(f"unusable settings: {self}")


def fit_pivots(
    vectors: DataFrame, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray, PivotIndex]:
    """Return the centroid, the centred unit-length pivots, and `index` tuned for its target recall.

    If the required lists would generate more pairs than a brute-force comparison, as on very small
    inputs, fall back to a single list of all vectors, which finds every link.
    """
    single_list_index = replace(index, lists=1, depth=1)
    count, dimensions = vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if not count:
        return np.zeros(1), np.ones((1, 1)), single_list_index
    pivot_limit = max(
        min(index.max_pivots, index.max_pivot_bytes // (8 * dimensions)), 1
    )
    n_pivots = min(
        max(4 * math.isqrt(count), count // index.vectors_per_pivot), pivot_limit
    )
    modal_dim_vectors = vectors.where(F.size("embedding") == dimensions)
    sampled_embeddings = hash_sample(
        modal_dim_vectors, "vector_key", n_pivots + _NUM_TRIALS
    ).toArrow()["embedding"]
    sample = to_normalized_matrix(sampled_embeddings.combine_chunks(), dimensions)
    centroid = sample.mean(axis=0)
    pivots = _deduplicate_directions(sample[:n_pivots], centroid, index.threshold)
    n_lists = max(
        _estimate_required_lists(sample[-_NUM_TRIALS:] - centroid, pivots, index),
        index.lists,
    )
    if n_lists**2 >= len(pivots):
        return centroid, pivots[:1], single_list_index
    depth = min(math.ceil(n_lists * index.depth / index.lists), len(pivots))
    return centroid, pivots, replace(index, lists=n_lists, depth=depth)


def find_nearest_pivots(
    vectors: pa.ListArray, centroid: np.ndarray, pivots: np.ndarray, depth: int
) -> pa.ListArray:
    """Return the indices of each vector's `depth` nearest pivots, nearest first."""
    return to_list_array(
        _top_k_pivots(
            to_normalized_matrix(vectors, len(centroid)) - centroid, pivots, depth
        )
    )


def to_normalized_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `dimensions` and return them as L2-normalized rows."""
    resized = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    matrix = (
        resized.flatten()
        .fill_null(0)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    return _l2_normalize(
        matrix / np.abs(matrix).max(axis=1, keepdims=True).clip(min=_MIN_NORM)
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=_MIN_NORM)


def _top_k_pivots(centred: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    distance = -centred @ pivots.T
    nearest = np.argpartition(distance, depth - 1, axis=1)[:, :depth]
    order = np.take_along_axis(distance, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _deduplicate_directions(
    sample: np.ndarray, centroid: np.ndarray, threshold: float
) -> np.ndarray:
    """Return unit directions from the centroid, dropping near duplicates of earlier vectors.

    Otherwise a large near-duplicate group would contribute many pivots, which its members would
    rank arbitrarily. Vectors count as duplicates only if they are close both before and after
    centring, so pivots are not dropped just for sharing one or more dominant directions.
    """
    centred_threshold = math.cos(min(3 * math.acos(threshold), math.pi / 3))
    directions = _l2_normalize(sample - centroid)
    is_duplicate = np.zeros(len(sample), bool)
    for start in range(0, len(sample), _BATCH_ROWS):
        end = start + _BATCH_ROWS
        is_close = sample[start:end] @ sample[:end].T >= threshold**2
        is_close &= directions[start:end] @ directions[:end].T >= centred_threshold
        is_duplicate[start:end] = np.tril(is_close, start - 1).any(axis=1)
    return directions[~is_duplicate]


def _estimate_required_lists(
    centred: np.ndarray, pivots: np.ndarray, index: PivotIndex
) -> int:
    """Estimate the number of lists needed to reach `index.recall` on synthetic trial pairs.

    Each trial pairs a vector with a copy rotated about the centroid, towards another vector, until
    their similarity equals the threshold.
    """
    anchors = _l2_normalize(centred)
    targets = np.roll(anchors, 1, axis=0)
    orthogonal = _l2_normalize(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    max_distance = 1 - index.threshold
    squared_norms = (centred**2).sum(axis=1, keepdims=True)
    cosine = 1 - max_distance / np.maximum(squared_norms, max_distance + _MIN_NORM)
    trials = np.stack(
        [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal], axis=1
    )

    # Cap the depth, since more than sqrt(len(pivots)) lists would never be used.
    depth_per_list = index.depth / index.lists
    max_depth = min(math.ceil(depth_per_list * math.sqrt(len(pivots))), len(pivots))
    required_lists = []
    for batch in np.array_split(trials, math.ceil(len(trials) / _BATCH_ROWS)):
        anchor_pivots, rotated_pivots = (
            _top_k_pivots(batch[:, side], pivots, max_depth) for side in (0, 1)
        )
        ranks = np.full((len(batch), len(pivots)), max_depth)
        np.put_along_axis(ranks, rotated_pivots, np.arange(max_depth), axis=1)
        depths = np.sort(
            np.maximum(
                np.take_along_axis(ranks, anchor_pivots, axis=1), np.arange(max_depth)
            )
        )
        first_match_depth, min_shared_depth = (
            depths[:, : index.min_shared][:, [0, -1]].T + 1
        )
        required_lists.append(
            np.maximum(first_match_depth, min_shared_depth / depth_per_list)
        )
    return math.ceil(np.quantile(np.concatenate(required_lists), index.recall))
