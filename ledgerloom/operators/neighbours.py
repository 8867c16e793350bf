"""Approximate nearest neighbour search in low dimensions, with cost linear in the number of points.

Points are sorted along several shifted Z-order curves. Each curve is split into blocks of roughly
equal size, regardless of clustering, and neighbours are searched within each block. Two nearby
points that are separated on one curve almost always share a block on another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.order_statistics import with_ranks

_CURVE_BITS = 48


def nearest_neighbours(
    points: DataFrame,
    group_col: str,
    id_col: str,
    coordinate_cols: Sequence[str],
    k: int,
    num_curves: int = 3,
    block_size: int = 384,
) -> DataFrame:
    """Find each point's `k` approximate nearest neighbours in its group, or all others if fewer.

    Coordinates must be in [-1, 1]. The result has `group_col`, `id_col`, `rank` (1-based),
    `neighbour` and the exact Euclidean `distance`; ties are broken by `neighbour`.

    A block has between `block_size` and twice as many points, so a smaller group fits in one block
    and is searched exactly. Increasing `num_curves` or `block_size` improves recall.
    """
    schema_template = points.select(
        group_col,
        id_col,
        F.col(id_col).alias("neighbour"),
        F.lit(0.0).alias("distance"),
    )
    candidates = (
        _blocks(
            _with_z_order(points, coordinate_cols, num_curves),
            group_col,
            id_col,
            block_size,
        )
        .select(group_col, "_curve", "_block", id_col, *coordinate_cols)
        .groupBy(group_col, "_curve", "_block")
        .applyInArrow(
            _make_block_search(group_col, id_col, coordinate_cols, k),
            schema_template.schema,
        )
    )
    # The collected set is bounded: a point has at most `k` candidates per curve.
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    )
    return (
        candidates.groupBy(group_col, id_col)
        .agg(top_k.alias("best"))
        .select(group_col, id_col, F.posexplode("best"))
        .select(
            group_col,
            id_col,
            (F.col("pos") + 1).alias("rank"),
            "col.neighbour",
            "col.distance",
        )
    )


def _with_z_order(
    points: DataFrame, coordinate_cols: Sequence[str], num_curves: int
) -> DataFrame:
    """Return one row per point and `_curve`, with its shifted grid cell's Z-order value as `_z`."""
    num_dims = len(coordinate_cols)
    bits_per_dim = _CURVE_BITS // num_dims
    cells = {}
    for axis, name in enumerate(coordinate_cols):
        # Irrational shifts keep the curves' cell boundaries from aligning at any scale.
        shift = F.pmod(F.col("_curve") * math.sqrt(4 * axis + 2), F.lit(1.0))
        cells[f"_cell{axis}"] = F.floor(
            ((F.col(name) + 1) / 2 + shift) * 2 ** (bits_per_dim - 1)
        )
    interleave_sql = " + ".join(
        f"shiftleft(_cell{axis} & {1 << bit}, {bit * (num_dims - 1) + axis})"
        for bit in range(bits_per_dim)
        for axis in range(num_dims)
    )
    curve_points = points.withColumn(
        "_curve", F.explode(F.sequence(F.lit(1), F.lit(num_curves)))
    )
    return (
        curve_points.withColumns(cells)
        .withColumn("_z", F.expr(interleave_sql))
        .drop(*cells)
    )


def _blocks(
    curve_points: DataFrame, group_col: str, id_col: str, block_size: int
) -> DataFrame:
    ranked = with_ranks(curve_points, [group_col, "_curve"], "_z", id_col)
    # Hash points in the same cell, such as duplicate profiles, across their tied rank positions.
    position = F.col("smaller") + F.pmod(F.xxhash64(id_col), F.col("equal"))
    num_blocks = F.greatest(F.floor(F.col("value_count") / block_size), F.lit(1))
    block_id = F.floor(position / F.col("value_count") * num_blocks)
    points_to_search = ranked.where((num_blocks > 1) | (F.col("_curve") == 1))
    return points_to_search.withColumn("_block", block_id)


def _make_block_search(
    group_col: str, id_col: str, coordinate_cols: Sequence[str], k: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the per-block search as a closure so that executors need not import this package."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(id_col)
        row_indices = np.arange(block.num_rows)
        points = np.column_stack([block[name] for name in coordinate_cols])
        centred = points - points.mean(axis=0)
        # Squared distances minus a per-row constant, which preserves the order within each row.
        distance_scores = centred @ (-2 * centred.T)
        distance_scores += (centred**2).sum(axis=1)
        distance_scores[row_indices, row_indices] = np.inf
        nearest = np.empty(
            (min(k, len(row_indices) - 1), len(row_indices)), dtype=np.int64
        )
        for indices_at_rank in nearest:
            indices_at_rank[:] = distance_scores.argmin(axis=1)
            distance_scores[row_indices, indices_at_rank] = np.inf
        query_indices = np.tile(row_indices, len(nearest))
        neighbour_indices = nearest.ravel()
        return pa.table(
            {
                group_col: block[group_col].take(query_indices),
                id_col: block[id_col].take(query_indices),
                "neighbour": block[id_col].take(neighbour_indices),
                "distance": np.linalg.norm(
                    points[query_indices] - points[neighbour_indices], axis=1
                ),
            }
        )

    return search_block
