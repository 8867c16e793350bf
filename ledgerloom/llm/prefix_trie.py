"""Build a prefix trie of conversations to measure the tokens saved by prefix sharing.

Each turn is hashed to an id, and each conversation becomes a path of those ids. Paths are
range-partitioned, so a shard holds adjacent paths in the trie and even identical paths can span
many shards. A shard's paths form the rows of a padded matrix in lexicographic order. A node starts
wherever a row differs from the previous row in the current or an earlier column, and `reduceat`
over those offsets computes the statistics for all nodes at all depths.

Only nodes on the first or last path of a matrix can extend into an adjacent matrix. The partial
results for these boundary nodes are merged afterwards; all other nodes are fully computed locally.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored
from ledgerloom.operators.skew import get_shuffle_partitions

_ID_BYTES = 16
_PADDING = -1
_PIVOT_CANDIDATES = 31
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = """
    block long, depth long, conv_id long, parent_conv_id long, tokens long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, ending_ids array<long>, prefix binary
"""


class PrefixTrie(NamedTuple):
    """A trie as two tables, with each node keyed by its `depth` and minimum `conv_id`.

    `nodes` also has `parent_conv_id`, `tokens` (for the node's own turn), `n_convs`, `n_children`,
    `n_leaves` (in its subtree) and `saved_tokens`: the tokens saved by storing each node of the
    subtree once instead of once per conversation.

    `endings` has `ending_ids`, the ascending ids of the conversations that end at a node. Unless
    `is_whole` is set, the list may be split across multiple rows with non-overlapping ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 250_000,
) -> PrefixTrie:
    """Build a prefix trie from `turns`, which has columns `conv_id`, `turn`, `role` and `text`.

    Each distinct prefix of d turns, compared by role and text, is a node at depth d, under a root
    at depth 0. Its members are the conversations with that prefix. `conversations` may supply
    additional `conv_id`s; those without turns end at the root. `tokens` is the size of a turn and
    defaults to its length in code points. Each task processes about `shard_turns` turns, at 24
    bytes each regardless of text length, and conversations are never split across tasks.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    first, ties are broken by hash, and duplicate rows count as repeated turns. Rows with a null id
    are dropped. With no conversations the trie is empty and has no root. Other input columns are
    ignored, regardless of name.
    """
    paths = stored(_build_paths(turns, conversations, tokens), "turn-paths")
    n_cells = paths.agg(F.sum(F.size("tokens") + 1)).first()[0] or 0
    n_shards = max(math.ceil(n_cells / shard_turns), get_shuffle_partitions(paths))
    partitioned = paths.repartitionByRange(n_shards, "path", "conv_id")
    partial_nodes = partitioned.withColumn("shard", F.spark_partition_id()).mapInArrow(
        lambda batches: _build_shard_tries(batches, max_cells=2 * shard_turns),
        _PARTIAL_NODE_SCHEMA,
    )
    partial_nodes = stored(
        partial_nodes.withColumn("is_whole", F.isnull("prefix")), "trie-parts"
    )
    complete_nodes = partial_nodes.where("is_whole").withColumn(
        "node_id", F.col("conv_id")
    )
    boundary_nodes = stored(
        _reconcile_boundary_nodes(partial_nodes.where("NOT is_whole")),
        "trie-boundaries",
    )
    endings = complete_nodes.unionByName(boundary_nodes).where(F.size("ending_ids") > 0)
    return PrefixTrie(
        _merge_nodes(complete_nodes, boundary_nodes),
        endings.select(
            F.col("node_id").alias("conv_id"), "depth", "ending_ids", "is_whole"
        ),
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return each conversation's concatenated turn ids (`path`) and per-turn sizes (`tokens`)."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    checksum = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    step = F.struct(
        "turn",
        F.substring(checksum, 1, 2 * _ID_BYTES).alias("id"),
        F.zeroifnull(F.length(text) if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
    )
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return (
        steps.where(conv_id.isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.array_join("steps.id", "")).alias("path"),
            "steps.tokens",
        )
    )


def _build_shard_tries(
    batches: Iterator[pa.RecordBatch], max_cells: int
) -> Iterator[pa.RecordBatch]:
    if shard := list(batches):
        first_block_id = shard[0]["shard"][0].as_py() << 32
        blocks = _blocks(pa.Table.from_batches(shard), max_cells)
        yield from itertools.starmap(
            _build_block_trie, enumerate(blocks, first_block_id)
        )


def _blocks(paths: pa.Table, max_cells: int) -> Iterator[pa.Table]:
    """Bisect a path range until each matrix fits `max_cells`, limiting padding from long paths."""
    width = pc.max(pc.list_value_length(paths["tokens"])).as_py() + 1
    if len(paths) == 1 or len(paths) * width <= max_cells:
        yield paths
        return
    sample = paths.take(
        np.arange(0, len(paths), max(len(paths) // _PIVOT_CANDIDATES, 1))
    )
    upper_half = sample.sort_by(
        [("path", "ascending"), ("conv_id", "ascending")]
    ).slice(len(sample) // 2)
    path = pc.field("path")
    pivot = upper_half["path"][0]
    is_before_pivot = (path < pivot) | (
        (path == pivot) & (pc.field("conv_id") < upper_half["conv_id"][0])
    )
    yield from _blocks(paths.filter(is_before_pivot), max_cells)
    yield from _blocks(paths.filter(~is_before_pivot), max_cells)


def _build_sorted_matrices(
    paths: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order and the sorted turn id and token matrices, indexed by [depth, path]."""
    lengths = pc.list_value_length(paths["tokens"]).to_numpy()
    is_turn = np.arange(lengths.max()) < lengths[:, None]
    ids = np.full((len(paths), is_turn.shape[1] + 1), _PADDING, np.int32)
    tokens = np.zeros(ids.shape, np.int64)
    # Encode ids by rank to preserve the sort order used for range partitioning.
    turn_hashes = np.frombuffer(b"".join(paths["path"].to_pylist()), f"S{_ID_BYTES}")
    ids[:, 0] = 0
    ids[:, 1:][is_turn] = np.unique(turn_hashes, return_inverse=True)[1]
    tokens[:, 1:][is_turn] = pc.list_flatten(paths["tokens"]).to_numpy()
    varying_columns = ids.T[(ids != ids[0]).any(axis=0)]
    order = np.lexsort([paths["conv_id"].to_numpy(), *varying_columns[::-1]])
    return order, ids[order].T, tokens[order].T


def _build_block_trie(number: int, paths: pa.Table) -> pa.RecordBatch:
    """Build the local trie for one block. Nodes that may span blocks carry a `prefix` hash."""
    order, ids, tokens = _build_sorted_matrices(paths)
    conv_ids = paths["conv_id"].to_numpy()[order]
    n_paths = len(paths)
    id_changed = np.ones(ids.shape, bool)
    id_changed[:, 1:] = ids[:, 1:] != ids[:, :-1]
    is_run_start = np.logical_or.accumulate(id_changed)
    is_filled = ids != _PADDING
    run_starts = np.flatnonzero(is_run_start)
    is_node = is_filled.ravel()[run_starts]
    node_starts = run_starts[is_node]
    depths, first_paths = np.divmod(node_starts, n_paths)

    def reduce_by_node(values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        flat = np.broadcast_to(values, ids.shape).ravel()
        return reducer.reduceat(flat, run_starts, dtype=np.int64)[is_node]

    def get_next_depth(mask: np.ndarray) -> np.ndarray:
        return np.pad(mask[1:], ((0, 1), (0, 0)))

    min_conv_ids = reduce_by_node(conv_ids, np.minimum)
    n_convs = reduce_by_node(is_filled)
    n_children = reduce_by_node(get_next_depth(is_run_start & is_filled))
    leaf_counts = np.bincount(first_paths[n_children == 0], minlength=n_paths)
    suffix_savings = np.cumsum((tokens * ~is_run_start)[::-1], axis=0)[::-1]
    is_terminal = is_filled & ~get_next_depth(is_filled)
    ending_offsets = np.append(0, np.cumsum(reduce_by_node(is_terminal))).astype(
        np.int32
    )
    ending_ids = conv_ids[is_terminal.nonzero()[1]]
    parents = np.searchsorted(node_starts, node_starts - n_paths, "right") - 1

    prefixes = np.full(len(node_starts), None)
    for path_idx, is_boundary in (
        (0, first_paths == 0),
        (-1, first_paths + n_convs == n_paths),
    ):
        prefixes[is_boundary] = _compute_prefix_hashes(
            paths["path"][order[path_idx]].as_py()
        )
    return pa.record_batch(
        {
            "block": np.full(len(node_starts), number),
            "depth": depths,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=depths == 0),
            "tokens": tokens[depths, first_paths],
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": reduce_by_node(leaf_counts),
            "saved_tokens": reduce_by_node(suffix_savings),
            "ending_ids": pa.ListArray.from_arrays(ending_offsets, ending_ids),
            "prefix": pa.array(prefixes, pa.binary()),
        }
    )


def _compute_prefix_hashes(path: bytes) -> np.ndarray:
    """Return a chained 128-bit hash per node on the path, starting with empty bytes for the root."""
    hashes = [b""]
    for offset in range(0, len(path), _ID_BYTES):
        hashes.append(
            xxhash.xxh3_128_digest(hashes[-1] + path[offset : offset + _ID_BYTES])
        )
    return np.array(hashes, object)


def _reconcile_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Adjust partial boundary nodes so their statistics sum correctly, and assign each a `node_id`.

    Partial nodes continued from the previous block form a chain along a block's first path. Each
    double-counts the storage of its turn and counts the next node in the chain as a new child. If
    the preceding partial node had no children, it was also counted as an extra leaf.
    """
    node_window = Window.partitionBy("prefix").orderBy("block")
    full_node_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bottom_up_window = Window.partitionBy("block", "continues").orderBy(F.desc("depth"))
    flagged_nodes = partial_nodes.withColumns(
        {
            "node_id": F.min("conv_id").over(full_node_window),
            "continues": (F.row_number().over(node_window) > 1).cast("long"),
            "follows_leaf": F.lag("n_children")
            .over(node_window)
            .eqNullSafe(0)
            .cast("long"),
        }
    )
    duplicate_tokens = F.sum(F.col("continues") * F.col("tokens")).over(
        bottom_up_window
    )
    corrected_columns = {
        "n_children": F.col("n_children")
        - F.lag("continues", default=0).over(bottom_up_window),
        "n_leaves": F.col("n_leaves") - F.sum("follows_leaf").over(bottom_up_window),
        "saved_tokens": F.col("saved_tokens") + duplicate_tokens,
    }
    return flagged_nodes.withColumns(corrected_columns).drop(
        "continues", "follows_leaf"
    )


def _merge_nodes(complete_nodes: DataFrame, boundary_nodes: DataFrame) -> DataFrame:
    """Merge all nodes. Parent ids are joined per block, so even the root is not a hot key."""
    first_partial = F.min(F.struct("block", "parent_conv_id")).alias("first")
    merged = boundary_nodes.groupBy("node_id", "depth", "tokens").agg(
        first_partial, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    merged = merged.select("*", "first.*").drop("first")
    parents = boundary_nodes.selectExpr(
        "block",
        "depth + 1 AS depth",
        "conv_id AS parent_conv_id",
        "node_id AS parent_id",
    )
    nodes = complete_nodes.select(*merged.columns).union(merged)
    return nodes.join(parents, ["block", "depth", "parent_conv_id"], "left").select(
        F.col("node_id").alias("conv_id"),
        "depth",
        F.coalesce("parent_id", "parent_conv_id").alias("parent_conv_id"),
        "tokens",
        *_SUM_COLUMNS,
    )
