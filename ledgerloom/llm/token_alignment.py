"""Align two tokenizations of each text for cross-tokenizer distillation.

Each tokenization is a sorted list of token end offsets, in bytes. Offsets from the shorter list are
located in the longer one by galloping search (Bentley and Yao, 1976). An offset present in both
ends a group: the shortest run of tokens on each side that covers the same bytes. Consecutive search
results give the range of tokens that a token overlaps, and each overlapping pair is a link.

Alignment runs within each partition. Only the counts of linked id pairs are shuffled, and the
number of distinct pairs is bounded by the two vocabulary sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import iter_chunk_slices
from ledgerloom.llm.frames import (
    extract_fields,
    limit_arrow_batches,
    stored,
    with_derived_columns,
    with_lookup_columns,
)
from ledgerloom.llm.tokenizer_pair import TokenizerPair, unpacked
from ledgerloom.operators.skew import join_group_values

_CHUNK_BYTES = 1 << 19
_STEPS_PER_RUNNER = 64
_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_SCORES = ("n_best", "count_sum")
_LINK_ARRAY_COLUMNS = ("a_ids", "b_ids", "b_from", "b_to")

TokenSizes = tuple[np.ndarray, np.ndarray]


class Alignment(NamedTuple):
    """Token indices of each group's exclusive end (cuts) and of each link's endpoints (links)."""

    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray


def galloping_search(needles: np.ndarray, haystack: np.ndarray) -> np.ndarray:
    """Return the number of `haystack` values smaller than each needle.

    Both arrays must be sorted ascending and end with the same value. Each search starts at the
    previous result, doubles its stride until it reaches the target, then runs a binary search. The
    needles are split into blocks that advance in lockstep, so that numpy can vectorize the work.
    """
    padded = np.pad(needles, (0, -len(needles) % _STEPS_PER_RUNNER), "edge")
    steps = padded.reshape(-1, _STEPS_PER_RUNNER).T.copy()
    ranks = np.empty_like(steps)
    low = np.zeros(steps.shape[1], np.int64)
    for step, targets in enumerate(steps):
        high, stride = low.copy(), 1
        active = np.flatnonzero(haystack[high] < targets)
        while len(active):
            prev_high = high[active]
            next_high = np.minimum(prev_high + stride, len(haystack) - 1)
            low[active], high[active] = prev_high + 1, next_high
            active = active[haystack[next_high] < targets[active]]
            stride = 2 * stride
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_below = haystack[mid] < targets[pending]
            low[pending[is_below]], high[pending[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            pending = pending[low[pending] < high[pending]]
        ranks[step] = low
    return ranks.T.ravel()[: len(needles)]


def align_token_offsets(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given their token end offsets."""
    if len(b_ends) < len(a_ends):
        b_cuts, a_cuts, b_links, a_links = align_token_offsets(b_ends, a_ends)
        return Alignment(a_cuts, b_cuts, a_links, b_links)
    last = galloping_search(a_ends, b_ends)
    is_common = b_ends[last] == a_ends
    first = np.append(0, last + is_common)[:-1]
    overlaps = last - first + 1
    a_links = np.repeat(np.arange(len(a_ends)), overlaps)
    b_links = np.arange(len(a_links)) + (last + 1 - np.cumsum(overlaps))[a_links]
    return Alignment(
        np.flatnonzero(is_common) + 1, last[is_common] + 1, a_links, b_links
    )


def count_links(encoded: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per linked (`a_id`, `b_id`) pair in the output of `encode_with_pair`.

    `count` is the pair's number of links, and `is_best` marks the pairs with the highest count for
    their `b_id`. Duplicate rows are counted each time.
    """
    limit_arrow_batches(encoded.sparkSession)
    sizes = pair.token_sizes()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_aligned_chunks(
                batch["a_packed"], batch["b_packed"], sizes
            ):
                yield pa.record_batch(
                    pc.value_counts(chunk.id_pairs()).flatten(), ["pair", "count"]
                )

    partial_counts = encoded.select("a_packed", "b_packed").mapInArrow(
        count_pairs, "pair long, count long"
    )
    counts = partial_counts.groupBy(
        F.shiftright("pair", 32).cast("int").alias("a_id"),
        F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b_id"),
    ).agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return stored(
        counts.withColumn("is_best", F.col("count") == max_count), "link-counts"
    )


def align_tokens(
    encoded: DataFrame,
    pair: TokenizerPair,
    counts: DataFrame,
    details: Sequence[str] = (*_LINK_ARRAY_COLUMNS, "a_cuts", "b_cuts"),
    max_broadcast_pairs: int = 4_000_000,
) -> DataFrame:
    """Add alignment columns to the output of `encode_with_pair`, scored by `count_links` counts.

    `n_a`, `n_b`, `n_groups` and `n_links` are the token, group and link counts. `n_best` counts the
    links whose pair `is_best`, including ties, and `count_sum` sums the links' counts; pairs missing
    from `counts` contribute 0. `details` selects from these columns (0-based, end-exclusive):

    - `a_ids`, `b_ids`: the token ids.
    - `a_cuts`, `b_cuts`: group g contains the tokens of A from `a_cuts[g - 1]` to `a_cuts[g]`.
    - `b_from`, `b_to`: token i of A is linked to the tokens of B from `b_from[i]` to `b_to[i]`.
    - `groups`: the ids in each group as a string, formatted as `a1,a2|b1;a3|b2,b3`.

    `counts` is broadcast if it has at most `max_broadcast_pairs` rows (17 bytes each). Otherwise it
    is joined to each text's distinct pairs, and the id and range columns are always added because
    the join needs them.

    Rows without tokens get zeros and empty details. All rows are preserved regardless of id, and
    empty input gives an empty result. Added columns overwrite input columns of the same name; all
    others pass through.
    """
    spark, sizes, lookup = encoded.sparkSession, pair.token_sizes(), None
    limit_arrow_batches(spark)
    if counts.count() <= max_broadcast_pairs:
        id_pair = (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias(
            "pair"
        )
        table = counts.select(id_pair, "is_best", "count").toArrow().sort_by("pair")
        lookup = spark.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )
    else:
        details = list(dict.fromkeys([*details, *_LINK_ARRAY_COLUMNS]))
    field_types = dict.fromkeys([*_SIZES, *_SCORES] if lookup else _SIZES, "long")
    field_types |= {
        name: "string" if name == "groups" else "array<int>" for name in details
    }

    @F.arrow_udf(", ".join(map(" ".join, field_types.items())))
    def align(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a_packed, b_packed in batches:
            for chunk in _iter_aligned_chunks(a_packed, b_packed, sizes):
                scores = chunk.scores(*lookup.value) if lookup else []
                columns = [
                    *chunk.sizes(),
                    *scores,
                    *(getattr(chunk, name)() for name in details),
                ]
                yield pa.StructArray.from_arrays(columns, list(field_types))

    aligned = with_derived_columns(
        encoded, align("a_packed", "b_packed"), extract_fields(*field_types)
    )
    return aligned if lookup else _with_joined_scores(aligned, counts)


class _AlignedChunk:
    """A chunk of texts, concatenated and aligned in one pass.

    Every text ends on a token boundary in both tokenizations, so links never span two texts.
    """

    def __init__(
        self, a_packed: pa.Array, b_packed: pa.Array, sizes: TokenSizes
    ) -> None:
        self._a_ids, self._a_borders = unpacked(a_packed, len(sizes[0]))
        self._b_ids, self._b_borders = unpacked(b_packed, len(sizes[1]))
        self._found = align_token_offsets(
            np.cumsum(sizes[0][self._a_ids]), np.cumsum(sizes[1][self._b_ids])
        )
        self._group_borders = np.searchsorted(
            self._found.a_cuts, self._a_borders, "right"
        )
        self._link_borders = np.searchsorted(self._found.a_links, self._a_borders)

    def id_pairs(self) -> np.ndarray:
        """Return each link's two token ids packed into one int64."""
        a_ids = self._a_ids[self._found.a_links].astype(np.int64)
        return a_ids << 32 | self._b_ids[self._found.b_links]

    def sizes(self) -> np.ndarray:
        return np.diff(
            [self._a_borders, self._b_borders, self._group_borders, self._link_borders]
        )

    def a_ids(self) -> pa.Array:
        return _list_array_from_offsets(self._a_borders, self._a_ids.astype(np.int32))

    def b_ids(self) -> pa.Array:
        return _list_array_from_offsets(self._b_borders, self._b_ids.astype(np.int32))

    def a_cuts(self) -> pa.Array:
        return _to_relative_positions(
            self._found.a_cuts, self._group_borders, self._a_borders
        )

    def b_cuts(self) -> pa.Array:
        return _to_relative_positions(
            self._found.b_cuts, self._group_borders, self._b_borders
        )

    def b_from(self) -> pa.Array:
        first_indices = self._found.b_links[
            np.diff(self._found.a_links, prepend=-1) > 0
        ]
        return _to_relative_positions(first_indices, self._a_borders, self._b_borders)

    def b_to(self) -> pa.Array:
        last_indices = self._found.b_links[
            np.diff(self._found.a_links, append=len(self._a_ids)) > 0
        ]
        return _to_relative_positions(
            last_indices + 1, self._a_borders, self._b_borders
        )

    def groups(self) -> pa.Array:
        sides = (
            pc.binary_join(
                _list_array_from_offsets(
                    np.append(0, cuts), pa.array(ids).cast(pa.string())
                ),
                ",",
            )
            for ids, cuts in (
                (self._a_ids, self._found.a_cuts),
                (self._b_ids, self._found.b_cuts),
            )
        )
        group_strings = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(
            _list_array_from_offsets(self._group_borders, group_strings), ";"
        )

    def scores(
        self, known_pairs: np.ndarray, *metrics: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Sum each metric over each text's links. Metrics are parallel to the sorted `known_pairs`."""
        encoded_pairs = pc.dictionary_encode(self.id_pairs())
        distinct_pairs = encoded_pairs.dictionary.to_numpy()
        indices = np.searchsorted(known_pairs, distinct_pairs)
        is_known = np.searchsorted(known_pairs, distinct_pairs, "right") > indices
        for metric in metrics:
            pair_values = np.zeros(len(distinct_pairs), np.int64)
            pair_values[is_known] = metric[indices[is_known]]
            prefix_sums = np.append(
                0, np.cumsum(pair_values[encoded_pairs.indices.to_numpy()])
            )
            yield np.diff(prefix_sums[self._link_borders])


def _iter_aligned_chunks(
    a_packed: pa.Array, b_packed: pa.Array, sizes: TokenSizes
) -> Iterator[_AlignedChunk]:
    return (
        _AlignedChunk(a_packed[rows], b_packed[rows], sizes)
        for rows in iter_chunk_slices(a_packed, _CHUNK_BYTES)
    )


def _to_relative_positions(
    positions: np.ndarray, offsets: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Split `positions` at `offsets` into one list per text, relative to the start of that text."""
    relative = positions - np.repeat(text_offsets[:-1], np.diff(offsets))
    return _list_array_from_offsets(offsets, relative.astype(np.int32))


def _list_array_from_offsets(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _with_joined_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score the links with a salted join, because a few hot pairs dominate any corpus."""
    join_key = {
        "doc_id": F.col("doc_id"),
        "ids_key": F.xxhash64("a_packed", "b_packed"),
    }

    def build_links(a_id: Column, a_index: Column) -> Column:
        return F.transform(
            F.sequence(F.get("b_from", a_index), F.get("b_to", a_index) - 1),
            lambda b_index: F.struct(
                a_id.alias("a_id"), F.get("b_ids", b_index).alias("b_id")
            ),
        )

    links = aligned.withColumns(join_key).select(
        *join_key, "n_links", F.inline(F.flatten(F.transform("a_ids", build_links)))
    )
    pair_uses = links.groupBy(*links.columns).agg(F.count("*").alias("uses"))
    # Duplicate rows share a join key and inflate `uses`, so divide by the number of copies.
    score_exprs = {
        "n_best": "uses * int(is_best)",
        "count_sum": "decimal(uses) * count",
    }
    scores = (
        join_group_values(
            pair_uses, counts, ["a_id", "b_id"], spread_by="ids_key", size="count"
        )
        .groupBy(*join_key, "n_links")
        .agg(
            *(
                F.expr(f"sum({score_exprs[n]}) div (sum(uses) div n_links)").alias(n)
                for n in _SCORES
            )
        )
    )
    return with_lookup_columns(
        aligned,
        scores,
        lambda matched: {n: F.zeroifnull(matched[n]) for n in _SCORES},
        key=join_key,
    )
