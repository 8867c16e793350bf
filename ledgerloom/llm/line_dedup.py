"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within k edits if and only if deleting characters makes them equal with gaps in at
most k positions (Mor and Fraenkel, 1982; Bocek, Hunt and Stiller, 2007). A variant is a line with k
marked gaps, each representing zero or one deleted character. All lines that share a variant are
within k edits of each other, so each only needs to be verified against the earliest of them, which
avoids all-pairs comparison within a group.

A line of n characters has about (2n) ** k variants, so two lossless pruning steps run first.
Identical lines are deduplicated to their first occurrence. Then, since an edit affects at most two
of 2k + 1 character classes, near-duplicates must match exactly on at least one class: a line with
no such match needs no variants.
"""

from __future__ import annotations

import itertools
import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    hash_with_positions,
    iter_chunk_slices,
    iter_text_chunks,
)
from ledgerloom.llm.frames import (
    SHUFFLE_HASH_HINT,
    ROW_KEY,
    extract_fields,
    sanitize_text,
    stored,
    text_key,
    with_lookup_columns,
)
from ledgerloom.operators.skew import with_group_aggregates

_LINE_POSITION_KEY = (*ROW_KEY, "line_no")
_LINE_SCHEMA = "doc_id long, text_key long, line_no int, line_key binary, chars int, traits array<long>"
# Outside the Unicode range, so it cannot collide with a real character.
_GAP_SENTINEL = np.uint64(0x110000)
_KEYS_PER_BATCH = 1 << 18


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 0
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_lines_removed` to `docs`.

    Lines are split on line feeds and compared without normalization. A line is removed if it equals
    an earlier line, ordered by `doc_id` and then by line number, or is within `max_edits` character
    insertions, deletions or substitutions of one. Lines shorter than `min_near_chars`, such as
    numbered steps, are exempt from near-duplicate matching. The earlier line counts even if it is
    itself removed. A `max_edits` above 1 is only practical for short lines.

    Blank lines are kept and not counted. A null text stays null and has no lines. Texts and lines
    are never truncated. A row with a null id cannot be ordered: it is left unchanged and does not
    affect other rows. Duplicate rows get the same result, and different texts with the same id are
    ordered by their hash. All rows are returned, and empty input gives an empty result. Input
    columns with the same name as an output column are overwritten, and all others pass through.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_key(), sanitize_text()
    )
    lines = texts.mapInArrow(
        lambda batches: _fingerprint_lines(batches, max_edits), _LINE_SCHEMA
    )
    first_occurrences = lines.groupBy("line_key").agg(
        F.min(F.struct(*_LINE_POSITION_KEY, "chars", "traits")).alias("at")
    )
    retained_lines = first_occurrences = stored(
        first_occurrences.select("at.*"), "first-lines"
    )
    if max_edits:
        candidate_positions = _find_candidate_lines(
            first_occurrences.where(F.col("chars") >= min_near_chars), max_edits
        )
        candidates = stored(
            _get_lines_at(texts, stored(candidate_positions, "suspect-places")),
            "suspect-lines",
        )
        near_duplicates = stored(
            _find_near_duplicate_lines(candidates, max_edits), "near-repeats"
        )
        retained_lines = first_occurrences.join(
            near_duplicates.hint(SHUFFLE_HASH_HINT),
            list(_LINE_POSITION_KEY),
            "left_anti",
        )
    retained_by_doc = retained_lines.groupBy(*ROW_KEY).agg(
        F.collect_list("line_no").alias("line_nos")
    )

    def apply_line_filter(match: Column) -> Column:
        line_nos = F.when(
            F.col("doc_id").isNotNull(), F.coalesce(match["line_nos"], F.array())
        )
        filter_lines_udf = F.arrow_udf(
            _filter_lines, "text string, n_lines long, n_lines_removed long"
        )
        return filter_lines_udf(F.make_valid_utf8("text"), line_nos)

    return with_lookup_columns(
        docs,
        retained_by_doc,
        extract_fields("text", "n_lines", "n_lines_removed"),
        apply_line_filter,
    )


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each non-blank line's position, hash, length and character-class hashes (`traits`)."""
    classes = range(2 * max_edits + 1)
    excluded_bytes = [
        bytes(code for code in range(256) if code % len(classes) != c) for c in classes
    ]
    for chunk in iter_text_chunks(batches):
        line_records = [
            (row_index, line_no, line)
            for row_index, text in enumerate(chunk["text"].to_pylist())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        if not line_records:
            continue
        row_indices, line_nos, lines = zip(*line_records)
        low_bytes = (line.encode("utf-32-le")[::4] for line in lines)
        class_hashes = [
            [
                xxhash.xxh3_64_intdigest(
                    line_bytes.translate(None, excluded_bytes[c]), c
                )
                >> 1
                for c in classes
            ]
            for line_bytes in low_bytes
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(pa.array(row_indices)) for name in ROW_KEY},
                "line_no": pa.array(line_nos, pa.int32()),
                "line_key": [xxhash.xxh3_128_digest(line.encode()) for line in lines],
                "chars": pa.array(map(len, lines), pa.int32()),
                "traits": class_hashes,
            }
        )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each document's `line_nos` that share a character-class hash with another line."""
    class_hashes = lines.select(
        *_LINE_POSITION_KEY, "chars", F.explode("traits").alias("trait")
    )
    aggregates = [
        F.count("*").alias("holders"),
        (F.max("chars") - F.min("chars")).alias("spread"),
    ]
    group_size = F.col("holders")
    is_candidate = (group_size > 2) | (
        (group_size == 2) & (F.col("spread") <= max_edits)
    )
    candidates = with_group_aggregates(
        class_hashes, ["trait"], aggregates, "text_key", is_candidate
    )
    return candidates.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("line_nos"))


def _get_lines_at(texts: DataFrame, positions: DataFrame) -> DataFrame:
    matched_texts = texts.join(positions.hint(SHUFFLE_HASH_HINT), list(ROW_KEY))
    split_texts = matched_texts.withColumn("lines", F.split("text", "\n"))
    exploded = split_texts.withColumn("line_no", F.explode("line_nos"))
    return exploded.select(
        *_LINE_POSITION_KEY, F.get("lines", "line_no").alias("line")
    ).distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of `lines` that are within `max_edits` of an earlier line."""
    position = F.struct(*_LINE_POSITION_KEY).alias("place")
    variants = lines.mapInArrow(
        lambda batches: _generate_variant_rows(batches, max_edits),
        "doc_id long, text_key long, line_no int, variants array<long>",
    ).select(position, F.explode("variants").alias("variant"))
    aggregates = [F.min("place").alias("earliest"), F.count("*").alias("holders")]
    shared_variants = with_group_aggregates(
        variants, ["variant"], aggregates, "place", F.col("holders") > 1
    )
    candidate_pairs = (
        shared_variants.where(F.col("earliest") < F.col("place"))
        .select("place", "earliest")
        .distinct()
    )
    # Use a sort-merge join: near-duplicates compress so well that their files can look small enough
    # to broadcast.
    lines_by_position = lines.select(position, "line").hint("merge")

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = (
            _is_within_edit_distance(a.as_py(), b.as_py(), max_edits)
            for a, b in zip(left, right)
        )
        return pa.array(matches, pa.bool_())

    return (
        candidate_pairs.join(lines_by_position, "place")
        .join(lines_by_position.toDF("earliest", "earlier_line"), "earliest")
        .where(is_near_duplicate("line", "earlier_line"))
        .select("place.*")
    )


def _is_within_edit_distance(one: str, other: str, max_edits: int) -> bool:
    """Check if the edit distance is at most `max_edits`, in linear time unlike `F.levenshtein`."""
    if one == other or not max_edits:
        return one == other
    prefix_len = len(os.path.commonprefix([one, other]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        _is_within_edit_distance(
            one[prefix_len + a :], other[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def _generate_variant_rows(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        chunk: pa.RecordBatch, buffer: list[tuple[int, np.ndarray]]
    ) -> pa.RecordBatch:
        row_indices, keys = zip(*buffer)
        positions = chunk.select(_LINE_POSITION_KEY).take(pa.array(row_indices))
        return positions.append_column("variants", pa.array(keys, pa.list_(pa.int64())))

    for chunk in iter_text_chunks(batches, "line"):
        buffer, n_buffered_keys = [], 0
        for row_index, line in enumerate(chunk["line"].to_pylist()):
            code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(
                np.uint64
            )
            for keys in _generate_variant_keys(code_points, max_edits):
                buffer.append((row_index, keys.view(np.int64)))
                n_buffered_keys += len(keys)
                if n_buffered_keys >= _KEYS_PER_BATCH:
                    yield build_batch(chunk, buffer)
                    buffer, n_buffered_keys = [], 0
        if buffer:
            yield build_batch(chunk, buffer)


def _generate_variant_keys(
    code_points: np.ndarray, n_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield hashes of all variants of `code_points` with `n_gaps` more gaps at or after `start`.

    A variant's hash is a sum over its positions, so prefix sums give the hashes for every position
    of the last gap at once, without materializing those variants.
    """
    if n_gaps > 1:
        for pos, n_deleted in itertools.product(
            range(start, len(code_points) + 1), (0, 1)
        ):
            if pos + n_deleted <= len(code_points):
                variant = np.concatenate(
                    [code_points[:pos], [_GAP_SENTINEL], code_points[pos + n_deleted :]]
                )
                yield from _generate_variant_keys(variant, n_gaps - 1, pos + 1)
        return
    positions = np.arange(len(code_points) + 1, dtype=np.uint64)
    gap_hashes = hash_with_positions(_GAP_SENTINEL, positions)
    char_hashes = hash_with_positions(code_points, positions[:-1])
    shifted_hashes = hash_with_positions(code_points, positions[1:])
    substitution_keys = char_hashes.sum() - char_hashes + gap_hashes[:-1]
    insertion_keys = (
        shifted_hashes.sum()
        + np.insert(np.cumsum(char_hashes - shifted_hashes), 0, 0)
        + gap_hashes
    )
    yield np.concatenate([substitution_keys[start:], insertion_keys[start:]])


def _filter_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Keep each text's blank lines and those in `line_nos`, or all lines if `line_nos` is null."""
    result_type = pa.struct(
        {"text": pa.string(), "n_lines": pa.int64(), "n_lines_removed": pa.int64()}
    )

    def filter_text(
        text: str | None, line_nos: list[int] | None
    ) -> tuple[str | None, int, int]:
        lines = text.split("\n") if text else []
        nonblank_line_nos = {
            line_no for line_no, line in enumerate(lines) if line.strip()
        }
        removed_line_nos = (
            set() if line_nos is None else nonblank_line_nos.difference(line_nos)
        )
        if removed_line_nos:
            text = "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_line_nos
            )
        return text, len(nonblank_line_nos), len(removed_line_nos)

    for texts, line_nos in batches:
        for chunk_slice in iter_chunk_slices(texts):
            pairs = zip(
                texts[chunk_slice].to_pylist(), line_nos[chunk_slice].to_pylist()
            )
            yield pa.array(itertools.starmap(filter_text, pairs), result_type)
