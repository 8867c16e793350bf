"""Sparse logistic regression over millions of features, using a working set method.

The feature matrix stays in a Spark table, sharded by feature. An L1 penalty keeps a weight at zero
unless its gradient magnitude exceeds the penalty. In each pass, Spark computes the gradients of all
features and collects the columns with the largest violations, and the model is refit on those plus
the active features. Training stops when no violations remain, at which point the result equals a
fit on all features at once (Johnson and Guestrin, "Blitz", 2015). The number of features is not
fixed in advance.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import find_run_starts
from ledgerloom.llm.word_features import SparseEntries, unpack_keys_and_rows
from ledgerloom.workspace import materialize

log = logging.getLogger(__name__)

SPARSE_BLOCK_SCHEMA = "shard long, cells binary, values binary"

# Each shard is stored as many small blocks, because large rows inflate the executor heap.
_SHARD_BITS, _PARCEL_BITS = 6, 12
_BIAS_KEY = -1
_MIN_NEW_PER_SHARD = 16
_NEW_CELLS_PER_SHARD = 5_000
_MAX_PASSES = 50
_MAX_NEWTON_STEPS = 40
_MAX_SOLVER_STEPS = 25
_MAX_HALVINGS = 30


class Objective(NamedTuple):
    """The training objective: a per-row loss on the logits plus L1 and L2 weight penalties.

    Rows flagged in `is_labelled` contribute their log loss against `labels`. Other rows contribute
    `stiffness * logit**2 / 2`. `sparsity` holds the L1 penalties for positive and negative weights.
    The fit has converged when no gradient component exceeds `tolerance` in magnitude.
    """

    is_labelled: np.ndarray
    labels: np.ndarray
    stiffness: np.ndarray
    sparsity: tuple[float, float]
    ridge: float
    tolerance: float

    def cost(self, logits: np.ndarray) -> float:
        log_loss = np.logaddexp(0, logits) - self.labels * logits
        return np.where(
            self.is_labelled, log_loss, self.stiffness * logits**2 / 2
        ).sum()

    def l1_slopes(self, signs: np.ndarray) -> np.ndarray:
        return np.where(signs > 0, self.sparsity[0], -self.sparsity[1])

    def slopes_and_bends(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = (1 + np.tanh(logits / 2)) / 2
        grad = np.where(self.is_labelled, probs - self.labels, self.stiffness * logits)
        return grad, np.where(self.is_labelled, probs * (1 - probs), self.stiffness)


def pack_sparse_blocks(
    cells: np.ndarray, values: np.ndarray, bits: int = _SHARD_BITS
) -> pa.RecordBatch:
    """Pack sorted feature matrix cells into `SPARSE_BLOCK_SCHEMA` rows by their leading `bits`."""
    shards = (cells >> 64 - _SHARD_BITS).view(np.int64)
    starts = find_run_starts(cells >> 64 - bits)
    packed = (
        pa.array([part.tobytes() for part in np.split(column, starts)[1:]], pa.binary())
        for column in (cells, values.astype(np.float32))
    )
    return pa.record_batch([shards[starts], *packed], ["shard", "cells", "values"])


def fit_sparse(
    blocks: DataFrame, objective: Objective, min_doc_freq: int
) -> tuple[dict[int, float], float]:
    """Fit the model and return the non-zero weights by feature key, along with the bias.

    Features that occur in fewer than `min_doc_freq` labelled rows are dropped.
    """

    def drop_rare_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, values in _iter_shard_entries(batches):
            order = np.argsort(cells)
            keys, rows = unpack_keys_and_rows(cells[order])
            column = np.cumsum(np.diff(keys, prepend=keys[:1]) > 0)
            frequent = order[
                np.bincount(column, objective.is_labelled[rows])[column] >= min_doc_freq
            ]
            yield pack_sparse_blocks(cells[frequent], values[frequent], _PARCEL_BITS)

    sorted_blocks = blocks.repartition("shard").sortWithinPartitions("shard")
    shards = materialize(
        sorted_blocks.mapInArrow(drop_rare_features, SPARSE_BLOCK_SCHEMA)
    )
    model, converged = _WorkingSet(objective), False
    for _ in range(_MAX_PASSES):
        logits = model.logits(model.weights)
        select_features = partial(
            _select_candidate_features,
            objective=objective,
            logits=logits,
            known=model.keys,
        )
        candidates = (
            shards.mapInArrow(select_features, SPARSE_BLOCK_SCHEMA)
            .toArrow()
            .sort_by("shard")
        )
        if converged and not len(candidates):
            break
        model.add(*_unpack_sparse_blocks(candidates.to_pylist()))
        converged = model.settle()
        model.drop_unused()
    else:
        log.warning("the weights have not settled after %d passes", _MAX_PASSES)
    weights = dict(zip(model.keys.tolist(), model.weights.tolist()))
    return weights, weights.pop(_BIAS_KEY)


def _iter_shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[SparseEntries]:
    blocks = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    return (
        _unpack_sparse_blocks([*group])
        for _, group in itertools.groupby(blocks, itemgetter("shard"))
    )


def _unpack_sparse_blocks(blocks: list[dict]) -> SparseEntries:
    cells, values = (
        b"".join(map(itemgetter(name), blocks)) for name in ("cells", "values")
    )
    return np.frombuffer(cells, np.uint64), np.frombuffer(values, np.float32)


def _select_candidate_features(
    batches: Iterator[pa.RecordBatch],
    objective: Objective,
    logits: np.ndarray,
    known: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the top-scoring new features: up to twice as many as are `known`, fewer if dense.

    The remaining features are reconsidered in the next pass.
    """
    top_k = max(2 * len(known) >> _SHARD_BITS, _MIN_NEW_PER_SHARD)
    row_grad, _ = objective.slopes_and_bends(logits)
    for cells, values in _iter_shard_entries(batches):
        keys, rows = unpack_keys_and_rows(cells)
        starts = find_run_starts(keys)
        grad = np.add.reduceat(values * row_grad[rows], starts)
        violation = (
            np.abs(grad) - np.abs(objective.l1_slopes(-grad)) - objective.tolerance
        )
        scores = violation / np.sqrt(np.add.reduceat(values**2, starts))
        scores[np.isin(keys[starts], known)] = 0
        lengths = np.diff(starts, append=len(keys))
        top_indices = np.argsort(-scores)[:top_k]
        cells_before = np.cumsum(lengths[top_indices]) - lengths[top_indices]
        is_selected = np.zeros(len(starts), bool)
        is_selected[top_indices] = (scores[top_indices] > 0) & (
            cells_before < _NEW_CELLS_PER_SHARD
        )
        cell_mask = np.repeat(is_selected, lengths)
        yield pack_sparse_blocks(cells[cell_mask], values[cell_mask])


class _WorkingSet:
    """The active and candidate feature columns. The first column is the bias."""

    def __init__(self, objective: Objective) -> None:
        self._objective = objective
        self._rows = np.flatnonzero(objective.is_labelled)
        self._columns, self._values = np.zeros_like(self._rows), np.ones(
            len(self._rows)
        )
        n_positive = objective.labels.sum()
        self.keys = np.array([_BIAS_KEY])
        self.weights = np.array(
            [math.log((n_positive + 0.01) / (len(self._rows) - n_positive + 1))]
        )

    def add(self, cells: np.ndarray, values: np.ndarray) -> None:
        keys, rows = unpack_keys_and_rows(cells)
        unique_keys, columns = np.unique(keys, return_inverse=True)
        self._columns = np.append(self._columns, columns + len(self.keys))
        self._rows, self._values = np.append(self._rows, rows), np.append(
            self._values, values
        )
        self.keys = np.append(self.keys, unique_keys)
        self.weights = np.append(self.weights, np.zeros(len(unique_keys)))

    def drop_unused(self) -> None:
        is_active = (self.weights != 0) | (self.keys == _BIAS_KEY)
        cell_mask = is_active[self._columns]
        self._columns = (np.cumsum(is_active) - 1)[self._columns[cell_mask]]
        self._rows, self._values = self._rows[cell_mask], self._values[cell_mask]
        self.keys, self.weights = self.keys[is_active], self.weights[is_active]

    def logits(self, weights: np.ndarray) -> np.ndarray:
        terms = self._values * weights[self._columns]
        return np.bincount(self._rows, terms, len(self._objective.labels))

    def settle(self) -> bool:
        """Run Newton steps, clipping sign changes to zero, and return whether the fit converged."""
        objective = self._objective
        is_feature = self.keys != _BIAS_KEY
        ridge = objective.ridge * is_feature

        def compute_loss(weights: np.ndarray) -> float:
            penalties = (
                is_feature * objective.l1_slopes(weights) * weights
                + ridge * weights**2 / 2
            )
            return objective.cost(self.logits(weights)) + penalties.sum()

        for _ in range(_MAX_NEWTON_STEPS):
            row_grad, row_hess = objective.slopes_and_bends(self.logits(self.weights))
            smooth_grad = (
                self._per_column(self._values, row_grad) + ridge * self.weights
            )
            signs = np.where(
                self.weights != 0, np.sign(self.weights), -np.sign(smooth_grad)
            )
            l1_grad = is_feature * objective.l1_slopes(signs)
            is_free = (self.weights != 0) | (np.abs(smooth_grad) > np.abs(l1_grad))
            grad = (smooth_grad + l1_grad) * is_free
            if np.abs(grad).max() <= objective.tolerance:
                return True
            step = self._newton_step(grad, row_hess, ridge, is_free)
            prev_loss = compute_loss(self.weights)
            for halvings in range(_MAX_HALVINGS):
                new_weights = self.weights + step / 2**halvings
                new_weights[is_feature & (new_weights * signs < 0)] = 0
                if compute_loss(new_weights) < prev_loss:
                    break
            self.weights = new_weights
        return False

    def _per_column(self, values: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, values * row_weights[self._rows], len(self.keys)
        )

    def _newton_step(
        self,
        grad: np.ndarray,
        row_hess: np.ndarray,
        ridge: np.ndarray,
        is_free: np.ndarray,
    ) -> np.ndarray:
        """Solve for the Newton step by conjugate gradients, damped while the gradient is large."""
        damping = ridge + min(np.abs(grad).max(), 1)
        preconditioner = is_free / (
            self._per_column(self._values**2, row_hess) + damping
        )
        step, residual = np.zeros_like(grad), -grad
        direction = preconditioner * residual
        initial_norm_sq = norm_sq = (residual * direction).sum()
        for _ in range(_MAX_SOLVER_STEPS):
            hess_product = self._per_column(
                self._values, row_hess * self.logits(direction)
            )
            hess_product += damping * direction
            alpha = norm_sq / (direction * hess_product).sum()
            step = step + alpha * direction
            residual = residual - alpha * hess_product
            norm_sq, prev_norm_sq = (preconditioner * residual**2).sum(), norm_sq
            if norm_sq < 0.01 * initial_norm_sq:
                break
            direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
        return step
