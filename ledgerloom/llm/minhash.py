"""Near-duplicate document detection with circulant MinHash and LSH banding.

Signatures use C-MinHash (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation", 2022). An initial permutation shuffles the shingles, and circular shifts of a second
permutation produce the signature values. Documents that match on a band are candidates, and are
linked only after verifying the exact Jaccard similarity of their full shingle sets.

Candidate pairs are never materialized:

1. Link documents with identical shingle sets and keep one representative per set.
2. Merge LSH buckets with the same leader (minimum document id) into one cell.
3. Partition each cell into bounded-size blocks, replicate the leader to each, and cluster each
   block. This resolves single-block cells and connects large near-duplicate groups in linear time.
4. If a multi-block cell still has multiple components (e.g. templated pages), regroup its members
   by their rarest shared shingles. This is the prefix filter of Xiao et al., "Efficient Similarity
   Joins for Near Duplicate Detection" (2008), which has no false negatives. Only documents that can
   still reach the threshold are then compared, tile by tile.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    to_list_array,
    get_position_weights,
    find_run_starts,
    iter_text_chunks,
    compute_window_hashes,
)
from ledgerloom.llm.frames import (
    SHUFFLE_HASH_HINT,
    ROW_KEY,
    stored,
    text_bytes,
    text_key,
    with_lookup_columns,
)
from ledgerloom.llm.tiles import TILE_KEY, replicate_to_tiles, merge_labels
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.skew import join_on_used_salts, with_group_aggregates

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 512
# Fixed per-document overhead, in shingles, so that blocks of short texts are bounded too.
_MEMBER_WEIGHT = 200
_SHINGLE_SET_SCHEMA = "doc_id long, text_key long, label long, set array<long>"
_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    The false negative probability at similarity s is (1 - s ** band_rows) ** bands. With the
    defaults that is 1 in 80,000 at 0.8 and 1 in 100 million at 0.85. `block_shingles` bounds
    per-task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_rows: int = 7
    block_shingles: int = 250_000
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"unusable settings: {self}")

    @property
    def threshold_fraction(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparison at the boundary."""
        return Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        words = text.lower().split()
        hashes = np.sort(
            compute_window_hashes(words, min(self.shingle_words, len(words)))
        )
        return hashes[find_run_starts(hashes)]


class CirculantSignature:
    """Computes MinHash signatures of length `size` from two permutations."""

    def __init__(self, size: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32)
        self._scatter = rng.permutation(universe)
        circulant = rng.permutation(universe)
        # Zero-copy view: row i holds the value of i under each shift of the second permutation.
        self._shifts = sliding_window_view(
            np.concatenate([circulant, circulant[:size]]), size
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        indices = self._scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        signature = np.full(self._shifts.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            batch_min = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(
                axis=0
            )
            np.minimum(signature, batch_min, out=signature)
        return signature


def group_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates, adding `n_shingles`, `n_rows`, `component_id` and `kept` to `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of `shingle_words` words; a shorter text is one shingle. Two documents are linked if the
    Jaccard similarity of their shingle sets is greater than or equal to the threshold.
    `component_id` is the minimum `doc_id` in the connected component, and that document is `kept`.

    A null or blank text has no shingles and no links. Texts are never truncated. A row with a null
    id has no links and a null component, and is kept. Rows with the same id share a component, and
    all are returned; `n_rows` counts those with the same id and text. Empty input produces an empty
    result. Input columns with the same name as an added column are overwritten, and all others pass
    through.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key(), text_bytes())
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, settings), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = stored(_deduplicate_shingle_sets(valid_sketches), "originals")
    members = _assign_lsh_buckets(representatives, settings)
    distinct_texts = texts.dropDuplicates(ROW_KEY)
    candidates = stored(
        distinct_texts.join(
            members.hint(SHUFFLE_HASH_HINT), list(ROW_KEY), "left_semi"
        ),
        "texts",
    )

    similarity_links = _find_similarity_links(_blocks(members), candidates, settings)
    links = _link_identical_sets(valid_sketches, representatives).union(
        similarity_links
    )
    components = stored(connected_components(links, "one", "other"), "components")
    unresolved = stored(_find_unresolved_members(members, components), "unsettled")
    if not unresolved.isEmpty():
        tiles = _tiles(
            _bucket_by_rare_shingles(unresolved, candidates, settings), settings
        )
        merged = connected_components(
            _find_similarity_links(tiles, candidates, settings), "one", "other"
        )
        components = _relabel_components(components, merged)

    lookup = (
        sketches.groupBy(*ROW_KEY, "n_shingles")
        .agg(F.count("*").alias("n_rows"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        component = F.coalesce(lookup_row["component"], "doc_id")
        return {
            "n_shingles": lookup_row["n_shingles"],
            "n_rows": lookup_row["n_rows"],
            "component_id": component,
            "kept": component.eqNullSafe(F.col("doc_id")),
        }

    return with_lookup_columns(docs, lookup, build_output_columns)


def select_group_representatives(grouped: DataFrame) -> DataFrame:
    """Return the `kept` rows from `group_near_duplicates`, deduplicated by id and text."""
    representatives = grouped.where("kept")
    has_duplicates = F.col("n_rows") > 1
    deduplicated = representatives.where(has_duplicates).dropDuplicates(
        ["doc_id", "text"]
    )
    return representatives.where(~has_duplicates).union(deduplicated)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: MinHash
) -> Iterator[pa.RecordBatch]:
    signature = CirculantSignature(settings.bands * settings.band_rows, settings.seed)
    weights = get_position_weights(settings.bands * settings.band_rows)
    for chunk in iter_text_chunks(batches):
        shingle_sets = [settings.shingles(text) for text in chunk["text"].to_pylist()]
        weighted = (
            np.stack([signature.of(shingles) for shingles in shingle_sets]) * weights
        )
        band_keys = weighted.reshape(len(shingle_sets), settings.bands, -1).sum(axis=2)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": to_list_array(band_keys.view(np.int64)),
            }
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the lowest-id document per shingle set, with its `weight` and number of `copies`."""
    weight = (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    first_doc = F.min(F.struct(*ROW_KEY, weight, "bands")).alias("first")
    aggregated = sketches.groupBy("set_key").agg(
        first_doc, F.count("*").alias("copies")
    )
    return aggregated.select("set_key", "copies", "first.*")


def _link_identical_sets(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    duplicate_sets = representatives.where(F.col("copies") > 1).select(
        "set_key", F.col("doc_id").alias("other")
    )
    duplicate_docs = join_on_used_salts(
        sketches, duplicate_sets, ["set_key"], "doc_id", "inner"
    )
    return duplicate_docs.select(F.col("doc_id").alias("one"), "other")


def _assign_lsh_buckets(representatives: DataFrame, settings: MinHash) -> DataFrame:
    """Return one row per (cell, member), with the cell's block count in `blocks`."""
    doc_bands = representatives.select("doc_id", F.explode("bands").alias("band"))
    aggregates = [F.min("doc_id").alias("leader"), F.count("*").alias("size")]
    collisions = with_group_aggregates(
        doc_bands, ["band"], aggregates, "doc_id", F.col("size") > 1
    )
    weighted_members = (
        collisions.select("leader", "doc_id").distinct().join(representatives, "doc_id")
    )
    members = stored(weighted_members.select("leader", *ROW_KEY, "weight"), "cells")
    n_blocks = F.ceil(F.sum("weight") / settings.block_shingles).alias("blocks")
    large_cells = stored(
        members.groupBy("leader").agg(n_blocks).where(F.col("blocks") > 1),
        "large-cells",
    )
    return members.join(large_cells, "leader", "left").fillna({"blocks": 1})


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", *ROW_KEY), blocks)


def _blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each cell's members into blocks, replicating the leader to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("blocks")))
    block_ids = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        assigned_block
    )
    assignments = members.withColumns(
        {"label": F.col("doc_id"), "block": F.explode(block_ids)}
    )
    return assignments.withColumns(dict.fromkeys(TILE_KEY, F.col("block")))


def _has_multiple_labels() -> Column:
    return (F.min("label") < F.max("label")).alias("is_mixed")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-block, multi-component cells, with their component as `label`."""
    labelled = (
        members.where(F.col("blocks") > 1)
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("label", F.coalesce("component", "doc_id"))
    )
    unresolved = with_group_aggregates(
        labelled, ["leader"], [_has_multiple_labels()], "doc_id", F.col("is_mixed")
    )
    return unresolved.select(*ROW_KEY, "label").distinct()


def _bucket_by_rare_shingles(
    unresolved: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Regroup documents so that every similar pair shares a cell, with the smaller one `leading`.

    A pair is bucketed by its rarest common shingle. Its entire overlap lies in the suffix starting
    at that shingle, so the suffix length (`left`) must be large enough in both documents.
    """

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            chunk_sets = [
                settings.shingles(text).view(np.int64)
                for text in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "set", to_list_array(chunk_sets)
            )

    members = texts.join(unresolved, list(ROW_KEY))
    shingle_sets = stored(
        members.mapInArrow(add_shingle_sets, _SHINGLE_SET_SCHEMA), "shingle-sets"
    )
    postings = shingle_sets.selectExpr(
        "* EXCEPT (set)", "bigint(size(set)) AS size", "explode(set) AS shingle"
    )
    doc_freq = F.count("*").alias("holders")
    shared_shingles = with_group_aggregates(
        postings, ["shingle"], [doc_freq], "doc_id", F.col("holders") > 1
    )

    (numerator, denominator), size, suffix_length = (
        settings.threshold_fraction,
        F.col("size"),
        F.col("left"),
    )

    def can_reach_threshold(other_size: Column) -> Column:
        return (denominator + numerator) * suffix_length >= numerator * (
            size + other_size
        )

    frequency_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.desc("holders"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "left", F.row_number().over(frequency_window).cast("long")
    )
    rare_shingles = stored(
        ranked.where(denominator * suffix_length >= numerator * size), "rare-shingles"
    )
    is_leading = can_reach_threshold(size)
    aggregates = [
        _has_multiple_labels(),
        F.min(F.when(is_leading, F.col("doc_id"))).alias("leader"),
        F.min(F.when(is_leading, size)).alias("smallest"),
    ]
    needs_comparison = F.col("is_mixed") & F.isnotnull("leader")
    cells = (
        with_group_aggregates(
            rare_shingles, ["shingle"], aggregates, "doc_id", needs_comparison
        )
        .where(can_reach_threshold(F.col("smallest")))
        .groupBy("leader", *unresolved.columns, (size + _MEMBER_WEIGHT).alias("weight"))
        .agg(F.bool_or(is_leading).alias("leading"))
    )
    return stored(cells, "rare-shingle-cells")


def _tiles(members: DataFrame, settings: MinHash) -> DataFrame:
    """Build tiles covering pairs with a leading member and a member outside the cell's main label.

    The main label has the largest total weight. A cell's blocks are numbered by category: main
    leading, non-main leading, non-main non-leading, main non-leading. This order lets each category
    be compared against one contiguous range of blocks.
    """
    main = F.max(F.struct("weight", "led", "label"))
    main_non_leading = main["weight"] - main["led"]
    other_non_leading = F.sum("weight") - F.sum("led") - main_non_leading
    weights = [
        main["led"],
        F.sum("led") - main["led"],
        other_non_leading,
        main_non_leading,
    ]
    block_counts = (F.ceil(weight / settings.block_shingles) for weight in weights)
    cells = (
        members.groupBy("leader", "label")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(weight * int(leading))").alias("led"),
        )
        .groupBy("leader")
        .agg(
            _has_multiple_labels(),
            main["label"].alias("main"),
            F.array(*itertools.accumulate(block_counts, initial=F.lit(0))).alias(
                "borders"
            ),
            (F.sum("weight") <= settings.block_shingles).alias("is_small"),
        )
        .where("is_mixed")
    )
    category = F.expr("if(leading, int(label <> main), 2 + int(label = main))")

    def get_block_offset(
        index_by_category: list[int], small_cell_offset: int
    ) -> Column:
        offset = F.col("borders")[F.lit(index_by_category)[category]]
        return F.when(F.col("is_small"), small_cell_offset).otherwise(offset)

    start = get_block_offset([0, 1, 2, 3], 0)
    end = get_block_offset([1, 2, 3, 4], 1)
    return replicate_to_tiles(
        join_on_used_salts(members, cells, ["leader"], "doc_id", "inner"),
        block=start + _assign_block(end - start),
        partners_from=get_block_offset([1, 0, 0, 1], 0),
        partners_to=get_block_offset([3, 4, 2, 2], 1),
    )


def _find_similarity_links(
    tiles: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Cluster each tile and return links between the labels that were merged."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        shingle_sets = [settings.shingles(text) for text in tile["text"].to_pylist()]
        merged = _cluster_similar_sets(
            shingle_sets, labels.copy(), *settings.threshold_fraction
        )
        return pa.table(
            {"one": labels[merged != labels], "other": merged[merged != labels]}
        )

    tile_texts = tiles.join(texts, list(ROW_KEY)).select(
        "leader", *TILE_KEY, "label", "text"
    )
    return tile_texts.groupBy("leader", *TILE_KEY).applyInArrow(
        cluster_tile, "one long, other long"
    )


def _cluster_similar_sets(
    sets: list[np.ndarray], labels: np.ndarray, numerator: int, denominator: int
) -> np.ndarray:
    """Merge the `labels` of similar sets in place and return them. Same-label pairs are skipped."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, codes, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = [
        doc_codes[doc_freq[doc_codes] > 1]
        for doc_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    n_shared = np.array([len(doc_codes) for doc_codes in shared])

    def filter_by_threshold(
        probe: int, others: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return others[
            denominator * overlap
            >= numerator * (sizes[probe] + sizes[others] - overlap)
        ]

    candidates = np.flatnonzero(denominator * n_shared >= numerator * sizes)
    probe_mask = np.zeros(len(doc_freq), bool)
    for i, probe in enumerate(candidates):
        others = candidates[i + 1 :]
        others = others[labels[others] != labels[probe]]
        others = filter_by_threshold(
            probe, others, np.minimum(n_shared[probe], n_shared[others])
        )
        if len(others):
            probe_mask[shared[probe]] = True
            hits = probe_mask[np.concatenate([shared[other] for other in others])]
            probe_mask[shared[probe]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(n_shared[others]) - n_shared[others]
            )
            merge_labels(labels, probe, filter_by_threshold(probe, others, overlap))
    return labels


def _relabel_components(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel `components` using `merged`, adding any newly linked singleton documents."""
    joined = components.join(merged.toDF("component", "into"), "component", "left")
    relabelled = joined.select(
        "node", F.coalesce("into", "component").alias("component")
    ).union(merged)
    return relabelled.distinct()
