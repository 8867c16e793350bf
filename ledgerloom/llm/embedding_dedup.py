"""Detect near-duplicate vectors with a pivot-permutation index.

Similar vectors rank a set of reference points, the pivots, in nearly the same order (Chavez,
Figueroa and Navarro, 2008; Amato and Savino, 2008). A vector's signature is its nearest pivots, in
order, and the vector is added to the posting lists of the first few. Two vectors in a list are
candidates if their signatures share enough pivots, and are verified by exact cosine similarity.

Only the pivots come from a sample; every vector is indexed. Identical vectors are indexed once,
with their count. A long posting list is split by secondary pivot if that yields fewer pairs. Lists
that remain long are compared tile by tile, and each tile emits counts and clusters, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored, with_lookup_columns
from ledgerloom.llm.pivots import (
    PivotIndex,
    fit_pivots,
    find_nearest_pivots,
    to_normalized_matrix,
)
from ledgerloom.llm.tiles import TILE_KEY, replicate_to_tiles, merge_labels
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.skew import join_on_used_salts

_BATCH_ROWS = 256
_TILE_RESULT_SCHEMA = "vector_key string, first_id long, label long, n_links long"
_POSTING_LIST_KEY = ("pivot", "further")
# Sentinel secondary pivot (`further`) for a posting list that is not split.
_WHOLE_LIST = -1


def group_similar_vectors(
    rows: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to `rows`, which have `vec_id` and `embedding`.

    Candidates are linked if their double-precision cosine similarity is at least the threshold;
    identical vectors are always linked. `n_links` counts the other rows linked directly,
    `component_id` is the smallest `vec_id` in the connected component, and that vector is `kept`.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and
    vectors of different dimensions are never linked. A row with a null id has no links and a null
    component, and is kept. A duplicate row counts as another vector, and rows that share an id
    share their component. Empty input gives an empty result. Input columns with the same name as an
    output column are overwritten, and all others pass through.
    """
    vector_key = F.when(_is_valid_vector(), _vector_fingerprint())
    keyed_rows = rows.where(_is_valid_vector()).select(
        F.col("vec_id").cast("long"),
        _vector_fingerprint().alias("vector_key"),
        "embedding",
    )
    vectors = keyed_rows.groupBy("vector_key").agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    vectors = stored(vectors, "vectors")
    tile_results = stored(_find_similar_vectors(vectors, index), "vector-links")

    duplicated_vectors = vectors.where(F.col("copies") > 1)
    duplicate_rows = join_on_used_salts(
        keyed_rows, duplicated_vectors, ["vector_key"], "vec_id", "inner"
    )
    edges = tile_results.select("first_id", "label").union(
        duplicate_rows.select("vec_id", "first_id")
    )
    components = connected_components(edges, "first_id", "label")
    link_counts = (
        tile_results.select("vector_key", "n_links")
        .union(duplicated_vectors.select("vector_key", F.col("copies") - 1))
        .groupBy("vector_key")
        .agg(F.sum("n_links").alias("n_links"))
    )
    rows_with_counts = with_lookup_columns(
        rows,
        stored(link_counts, "link-counts"),
        lambda match: {"n_links": F.coalesce(match["n_links"], F.lit(0))},
        key={"vector_key": vector_key},
    )

    def build_columns(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["component"], "vec_id")
        return {
            "component_id": component,
            "kept": component.eqNullSafe(F.col("vec_id")),
        }

    return with_lookup_columns(
        rows_with_counts, components, build_columns, key={"node": F.col("vec_id")}
    )


def _is_valid_vector() -> Column:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("vec_id").isNotNull() & F.forall("embedding", is_finite) & is_nonzero


def _vector_fingerprint() -> Column:
    """Return a 128-bit fingerprint of `embedding`."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in (1, 2))
    )


def _find_similar_vectors(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Return the link count and local cluster `label` of each linked vector in each tile."""
    centroid, pivots, index = fit_pivots(vectors, index)
    pivots_broadcast = vectors.sparkSession.sparkContext.broadcast((centroid, pivots))

    @F.arrow_udf("array<int>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield find_nearest_pivots(
                    batch.slice(start, _BATCH_ROWS),
                    *pivots_broadcast.value,
                    index.depth,
                )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile_vectors(tile, index)

    vectors_with_pivots = stored(
        vectors.withColumn("pivots", compute_signatures("embedding")), "descriptions"
    )
    n_blocks = F.ceil(F.col("count") / index.block_rows)
    tiles = replicate_to_tiles(
        _postings(vectors_with_pivots, index).withColumn(
            "dimensions", F.size("embedding")
        ),
        block=F.pmod(F.xxhash64("vector_key"), n_blocks),
        partners_from=0,
        partners_to=n_blocks,
    )
    return tiles.groupBy(*_POSTING_LIST_KEY, "dimensions", *TILE_KEY).applyInArrow(
        compare_tile, _TILE_RESULT_SCHEMA
    )


def _postings(described: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row per vector and non-singleton posting list, with the list's size as `count`.

    Candidates share secondary pivots, so splitting a list by those loses no candidate pairs.
    """
    list_size = F.col("count")
    postings = described.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.lists))
    )
    # One row per pivot, so at most `max_pivots` rows.
    list_sizes = stored(
        postings.groupBy("pivot").count().where(list_size > 1), "list-lengths"
    )

    def get_unsplit_postings(lists: DataFrame) -> DataFrame:
        return postings.join(F.broadcast(lists), "pivot").withColumn(
            "further", F.lit(_WHOLE_LIST)
        )

    # Below this size, tiling replicates each vector fewer times than splitting would.
    long_lists = list_sizes.where(list_size > index.depth * index.block_rows)
    if min(index.min_shared, index.depth) < 2 or long_lists.isEmpty():
        return get_unsplit_postings(list_sizes)
    secondary_postings = postings.join(
        F.broadcast(long_lists), "pivot", "left_semi"
    ).withColumn("further", F.explode(F.array_remove("pivots", F.col("pivot"))))
    sublist_sizes = stored(
        secondary_postings.groupBy(*_POSTING_LIST_KEY).count().where(list_size > 1),
        "split-lengths",
    )
    pair_counts = sublist_sizes.groupBy("pivot").agg(F.sum(list_size**2).alias("pairs"))
    pivots_to_split = F.broadcast(
        long_lists.join(pair_counts, "pivot")
        .where(F.col("pairs") < list_size**2)
        .select("pivot")
    )
    split_postings = join_on_used_salts(
        secondary_postings.join(pivots_to_split, "pivot"),
        sublist_sizes,
        _POSTING_LIST_KEY,
        "vector_key",
        "inner",
    )
    return get_unsplit_postings(
        list_sizes.join(pivots_to_split, "pivot", "left_anti")
    ).unionByName(split_postings)


def _build_inverted_index(signatures: np.ndarray, n_pivots: int) -> np.ndarray:
    """Build an indicator matrix with one row per pivot, marking the signatures that contain it."""
    membership = np.zeros((n_pivots, len(signatures)), np.uint8)
    membership[signatures.T, np.arange(len(signatures))] = 1
    return membership


def _compare_tile_vectors(tile: pa.Table, index: PivotIndex) -> pa.Table:
    pivot, secondary_pivot, left_block, right_block = (
        tile[key][0].as_py() for key in (*_POSTING_LIST_KEY, *TILE_KEY)
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (left_block, right_block)
    )
    unit_vectors = to_normalized_matrix(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    copy_counts = tile["copies"].to_numpy()
    labels = tile["first_id"].to_numpy().copy()
    unique_pivots, pivot_codes = np.unique(
        pc.list_flatten(tile["pivots"]).to_numpy(), return_inverse=True
    )
    signatures = pivot_codes.reshape(len(tile), -1)
    indexed_pivots = signatures[:, : index.lists]
    by_pivot = _build_inverted_index(signatures[right], len(unique_pivots))
    # A pair that shares several posting lists is counted only in the one with the lowest pivot ids.
    by_lower_pivot = _build_inverted_index(indexed_pivots[right], len(unique_pivots))
    by_lower_pivot[unique_pivots >= pivot] = 0
    by_lower_secondary = (
        by_pivot
        * ((unique_pivots < secondary_pivot) & (unique_pivots != pivot))[:, None]
    )

    n_links = np.zeros(len(tile), np.int64)
    for start in range(0, len(left), _BATCH_ROWS):
        left_batch = left[start : start + _BATCH_ROWS]
        n_shared = by_pivot[signatures[left_batch]].sum(axis=1, dtype=np.uint16)
        pair_mask = n_shared >= min(index.min_shared, signatures.shape[1])
        pair_mask &= ~by_lower_pivot[indexed_pivots[left_batch]].any(axis=1)
        if secondary_pivot != _WHOLE_LIST:
            pair_mask &= ~by_lower_secondary[signatures[left_batch]].any(axis=1)
        if left_block == right_block:
            pair_mask &= left_batch[:, None] < right
        is_candidate = pair_mask.any(axis=0)
        candidates = right[is_candidate]
        is_linked = pair_mask[:, is_candidate] & (
            unit_vectors[left_batch] @ unit_vectors[candidates].T >= index.threshold
        )
        for row in np.flatnonzero(is_linked.any(axis=1)):
            node = left_batch[row]
            neighbours = candidates[is_linked[row]]
            n_links[node] += copy_counts[neighbours].sum()
            n_links[neighbours] += copy_counts[node]
            merge_labels(labels, node, neighbours)
    result = tile.select(["vector_key", "first_id"]).append_column("label", [labels])
    return result.append_column("n_links", [n_links]).filter(n_links > 0)
