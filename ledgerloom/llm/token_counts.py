"""Count tokens by field or section of a document.

Tokenizing sections separately gives counts that do not sum to the document total, because tokens
can cross section boundaries. Instead, each document is encoded once, as it would be for training.
Token character spans are then matched to section spans, and an attribution rule assigns the tokens
that cross a boundary. Both lists are ordered and in the same row, so no shuffle is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import iter_chunk_slices
from ledgerloom.llm.frames import (
    extract_fields,
    limit_arrow_batches,
    sanitize_text,
    with_derived_columns,
)
from ledgerloom.llm.vocabularies import broadcast_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the default vocabulary. Whitespace is matched in blocks, so that a run
# of a million spaces does not overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1000})*\s{1,1000}(?!\S)|\s+"
)

# Each rule maps a token's first and last character offsets to the offset that decides its section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, length: long>>"
_RESULT_SCHEMA = """
    n_tokens long, n_unassigned long,
    sections array<
        struct<name: string, start: long, length: long, n_tokens: long, n_crossing: long>
    >
"""


def build_line_sections(
    first_name: str = "title", rest_name: str = "paragraph"
) -> Column:
    """Build one section per line of `text`, including its trailing newline."""
    lines = F.regexp_extract_all("text", F.lit(r"[^\n]*\n|[^\n]+"), 0)
    return F.transform(
        lines,
        lambda line, i: _build_next_section(
            F.when(i == 0, first_name).otherwise(rest_name), line
        ),
    )


def concat_fields_with_sections(
    names: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the named columns, each followed by `separator`, and return (text, sections).

    A null field adds nothing to the text and produces an empty section.
    """
    parts = [F.coalesce(F.concat(name, F.lit(separator)), F.lit("")) for name in names]
    return F.concat(*parts), F.array(
        *map(_build_next_section, map(F.lit, names), parts)
    )


def _build_next_section(name: Column, part: Column) -> Column:
    return F.struct(name, F.lit(None).cast("long"), F.length(part))


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "middle",
    ranks_file: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `n_tokens`, `n_unassigned` and `sections` to `docs`, using a byte-level BPE rank file.

    `sections` is an array of (name, start, length) in characters, with 0-based starts. A null start
    means the end of the previous section, and a null length means the rest of the text. Each section
    is returned with its `n_tokens` and `n_crossing`, the number of tokens only partly inside it.

    A token is assigned to every section that contains its first, middle or last character,
    depending on `rule`. The midpoint rounds down, so by default a token goes to the section that
    contains most of it, with ties going to the earlier section. `n_unassigned` counts tokens assigned
    to no section, so the counts sum to the document total unless sections overlap.

    Null or empty texts have no tokens, and null sections are skipped. Texts are never truncated.
    All rows are preserved, including duplicates, and empty input gives an empty result. Added
    columns overwrite input columns of the same name; all others pass through.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    limit_arrow_batches(docs.sparkSession)
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_file, DEFAULT_RANKS)
    schema = StructType.fromDDL(_RESULT_SCHEMA)

    @F.arrow_udf(schema)
    def count_by_section(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = SpanTokenizer(ranks.value, split_pattern)
        arrow_type = to_arrow_type(schema)
        for texts, spans in batches:
            for rows in iter_chunk_slices(texts):
                documents = zip(texts[rows].to_pylist(), spans[rows].to_pylist())
                results = [
                    _assign_tokens_to_sections(tokenizer, text, doc_spans or [], rule)
                    for text, doc_spans in documents
                ]
                yield pa.array(results, arrow_type)

    counts = count_by_section(sanitize_text(), sections.cast(_SECTIONS_SCHEMA))
    return with_derived_columns(docs, counts, extract_fields(*schema.names))


class SpanTokenizer:
    """A byte-level BPE tokenizer that reports the character span of each token."""

    def __init__(self, rank_lines: bytes, split_pattern: str) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._byte_lengths[list(ranks.values())] = [len(token) for token in ranks]

    def count(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character offsets. Tokens can share a character."""
        lengths = self._byte_lengths[
            self._encoding.encode_to_numpy(text, disallowed_special=())
        ]
        ends = np.cumsum(lengths)
        # UTF-8 continuation bytes have the form 10xxxxxx.
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
        )
        first, last = (
            pos - continuation_offsets.searchsorted(pos, "right")
            for pos in (ends - lengths, ends - 1)
        )
        return first, last


def _assign_tokens_to_sections(
    tokenizer: SpanTokenizer, text: str, sections: list[dict], rule: str
) -> tuple:
    resolved, end = [], 0
    for section in filter(None, sections):
        start = end if section["start"] is None else section["start"]
        end = max(
            len(text) if section["length"] is None else start + section["length"], start
        )
        resolved.append((section["name"], start, end - start))
    bounds = (
        np.array([(start, start + length) for _, start, length in resolved])
        .reshape(-1, 2)
        .T
    )

    first, last = tokenizer.spans(text)
    # Each start/end pair is a range of token indices per section.
    assigned_start, assigned_end = np.searchsorted(
        ATTRIBUTION_RULES[rule](first, last), bounds
    )
    contained_start, overlap_end = np.searchsorted(first, bounds)
    overlap_start, contained_end = np.searchsorted(last, bounds)
    overlap_counts = np.where(bounds[0] < bounds[1], overlap_end - overlap_start, 0)
    crossing_counts = overlap_counts - np.maximum(contained_end - contained_start, 0)

    is_assigned = np.zeros(len(first), bool)
    for start, end in zip(assigned_start, assigned_end):
        is_assigned[start:end] = True
    counts = zip(
        resolved, (assigned_end - assigned_start).tolist(), crossing_counts.tolist()
    )
    return (
        len(first),
        int((~is_assigned).sum()),
        [(*span, n_tokens, n_crossing) for span, n_tokens, n_crossing in counts],
    )
