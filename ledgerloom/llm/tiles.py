"""Compare the members of a candidate group without sending the whole group to one task.

A large group is split into blocks of bounded size, and a tile is one block or a pair of blocks.
Each task compares a tile's members in memory and emits at most one row per member, never one per
pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame, block: Column, partners_from: Column | int, partners_to: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing `block` with `[partners_from, partners_to)`."""
    first = F.lit(partners_from)
    last = partners_to - 1
    partner = F.explode(F.when(first <= last, F.sequence(first, last)))
    paired = members.select("*", block.alias("block"), partner.alias("partner"))
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return paired.withColumns(dict(zip(TILE_KEY, (low, high)))).drop("partner")


def merge_labels(labels: np.ndarray, member: int, neighbours: np.ndarray) -> None:
    """Merge the clusters of `member` and its `neighbours` in place, keeping the smallest label."""
    cluster_labels = np.append(labels[neighbours], labels[member])
    min_label = cluster_labels.min()
    if cluster_labels.max() > min_label:
        labels[np.isin(labels, cluster_labels)] = min_label
