"""Remove passages duplicated from earlier documents, using Aho-Corasick phrase matching.

1. Each sliding window of words is hashed and shuffled by hash to find the first document containing
   it. Large corpora use a multi-step shuffle, from coarse hash ranges to fine ones.
2. Duplicate windows that are consecutive in both the source and the later document are merged into
   a passage, whose words are read from the source document.
3. Documents are grouped into shards. Each shard receives the passages its hashes matched, compiles
   them into an Aho-Corasick automaton and scans its documents with it. This verifies each passage
   word by word and locates every full occurrence.
4. A document may also contain only part of a passage. The individual windows of its passages that
   could cover a remaining word are therefore compiled into a second, per-document automaton.

As a result, automaton size does not grow with the corpus, and each document is scanned by at most
two automata.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    find_run_starts,
    iter_chunk_slices,
    iter_text_chunks,
    compute_window_hashes,
)
from ledgerloom.llm.frames import (
    SHUFFLE_HASH_HINT,
    stored,
    text_bytes,
    text_key,
    with_lookup_columns,
)
from ledgerloom.operators.skew import get_shuffle_partitions

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
# Bytes of text hashed per chunk, and bytes of text represented by each hash bucket.
_CHUNK_BYTES = _BUCKET_BYTES = 4 << 20
_MIN_BUCKETS_PER_TASK = 4
_MAX_BUCKETS_PER_TASK = 16
# An automaton searches the first words of its phrases linearly, so small shards are faster.
_SHARD_BYTES = 128 << 10
# Passages are split at multiples of this many windows so that each bitmask fits in one long.
_STRETCH = 64
_SHUFFLE_BLOCK_SCHEMA = "bucket long, has_arrived boolean, parcel binary"
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: int, length: int>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32()})
_ARROW_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class WindowOccurrences(NamedTuple):
    """Occurrences of word windows in columnar form."""

    hash: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def at(self, rows: np.ndarray | slice) -> WindowOccurrences:
        return WindowOccurrences(*(column[rows] for column in self))

    def with_firsts(self) -> tuple[WindowOccurrences, np.ndarray, np.ndarray]:
        """Sort the windows by hash and locate duplicates.

        Return the sorted windows, the indices of rows with a non-unique hash, and the index of the
        first occurrence for each of those rows.
        """
        ordered = self.at(np.argsort(self.hash))
        same_hash = ordered.hash[1:] == ordered.hash[:-1]
        rows = np.flatnonzero(np.append(same_hash, False) | np.append(False, same_hash))
        duplicates = ordered.at(rows)
        rows = rows[np.lexsort((duplicates.start, duplicates.doc_id, duplicates.hash))]
        starts = find_run_starts(duplicates.hash)
        return ordered, rows, np.repeat(rows[starts], np.diff(starts, append=len(rows)))

    def packed(self) -> np.ndarray:
        """Transpose the columns into byte planes, one row per byte position, to aid compression."""
        return np.vstack(
            [column.view(np.uint8).reshape(-1, column.itemsize).T for column in self]
        )

    @classmethod
    def unpacked(cls, blocks: Iterable[bytes]) -> WindowOccurrences:
        dtypes = [np.dtype(dtype) for dtype in (np.uint64, np.int64, np.int32)]
        ends = np.cumsum([dtype.itemsize for dtype in dtypes])
        planes = np.hstack(
            [np.frombuffer(block, np.uint8).reshape(ends[-1], -1) for block in blocks]
        )
        return cls(
            *(
                column.T.ravel().view(dtype)
                for column, dtype in zip(np.split(planes, ends), dtypes)
            )
        )


class BucketRouter(NamedTuple):
    """Routes hashes to buckets whose ids have `steps` digits in base `fan_out`.

    Each shuffle step takes one more leading digit from the hash and keeps the source bucket's other
    digits. Buckets therefore stay roughly balanced after every step, and each one sends to at most
    `fan_out` target buckets.
    """

    fan_out: int
    steps: int

    @classmethod
    def to(cls, min_buckets: int, max_fan_out: int) -> BucketRouter:
        """Create a router that reaches at least `min_buckets` buckets in the fewest steps."""
        if max_fan_out < 2:
            raise ValueError(f"max_fan_out must be at least 2, not {max_fan_out}")
        steps = next(n for n in itertools.count(1) if max_fan_out**n >= min_buckets)
        return cls(
            next(n for n in itertools.count(2) if n**steps >= min_buckets), steps
        )

    @property
    def buckets(self) -> int:
        return self.fan_out**self.steps

    def send(
        self, occurrences: WindowOccurrences, source_bucket: int, step: int
    ) -> pa.RecordBatch:
        """Build the shuffle blocks that `source_bucket` emits in the given 1-based `step`.

        Only the first occurrence of each hash is forwarded, so even a passage found in a third of
        all documents causes no bucket skew. The other occurrences stay in the source bucket, with a
        copy of the first, in a block flagged `has_arrived`.
        """
        windows, dup_rows, first_rows = occurrences.with_firsts()
        distinct = windows.at(
            np.delete(
                np.arange(len(occurrences.hash)), dup_rows[dup_rows != first_rows]
            )
        )
        stride = self.fan_out ** (self.steps - step)
        prefixes = (
            distinct.hash // np.uint64(2**64 // self.buckets + 1) // np.uint64(stride)
        )
        starts = find_run_starts(prefixes)
        targets = [
            prefix * stride + source_bucket % stride
            for prefix in prefixes[starts].tolist()
        ]
        payloads = [
            *np.hsplit(distinct.packed(), starts[1:]),
            windows.at(dup_rows).packed(),
        ]
        blocks = pa.record_batch(
            {
                "bucket": [*targets, source_bucket],
                "has_arrived": [False] * len(targets) + [True],
                "parcel": [payload.tobytes() for payload in payloads],
            }
        )
        return blocks if len(dup_rows) else blocks[:-1]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, max_fan_out: int = 1024
) -> DataFrame:
    """Remove duplicate passages from `text` and add `n_words`, `n_removed` and `removed_spans`.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if the word is part of a run of `window_words` words that also occurs in a document with
    a smaller `doc_id`. All matching is against the original input. `removed_spans` holds the
    0-based `start` and the `length` of each run of removed words. `max_fan_out` only affects the
    query plan: by default, hashes are shuffled once for up to 4 GiB of text, twice for up to 4 TiB
    and three times for up to 4 PiB.

    Null text stays null and has no words. Texts are never truncated, and passages repeated only
    within one document are kept. Rows that share an id are not deduplicated against each other.
    Rows with a null id are left unchanged and do not affect other rows. All rows are returned, and
    empty input yields an empty result. Input columns with the same name as an output column are
    overwritten, and all others pass through.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    windows = _find_duplicate_windows(texts, window_words, max_fan_out)
    passages = stored(_merge_adjacent_windows(windows, window_words), "passages")
    phrases = stored(_extract_phrases(texts, passages, window_words), "phrases")
    doc_phrases = (
        passages.join(phrases, ["source_id", "passage"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("source_id", "phrase")).alias("phrases"))
    )

    def remove_phrases(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _remove_phrases(batches, window_words)

    def deduplicate(matches: Column) -> Column:
        inputs = F.col("doc_id").cast("long"), text_bytes(), matches["phrases"]
        return F.arrow_udf(remove_phrases, _RESULT_SCHEMA)(*inputs)

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "text": F.when(F.col("text").isNotNull(), result["text"].cast("string")),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
            "removed_spans": result["spans"],
        }

    return with_lookup_columns(
        docs,
        doc_phrases,
        build_columns,
        deduplicate,
        {"doc_id": F.col("doc_id")},
        "merge",
    )


def normalize_whitespace(text: str) -> Column:
    """Trim a text column and collapse each run of whitespace into a single space."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
        )
    )


def _find_duplicate_windows(
    texts: DataFrame, width: int, max_fan_out: int
) -> DataFrame:
    """Match each duplicate window in `doc_id` to an earlier `source_id` and its `start` there.

    `shift` is the window's position in `doc_id` minus `start`. A window that occurs several times
    in `doc_id` is listed at least once, but not necessarily once per occurrence.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts)
    router = BucketRouter.to(
        max(total_bytes // _BUCKET_BYTES, _MIN_BUCKETS_PER_TASK * n_partitions),
        max_fan_out,
    )
    n_tasks = max(n_partitions, router.buckets // _MAX_BUCKETS_PER_TASK)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartition(n_tasks, "bucket").groupBy("bucket")

    # Sort for determinism, so a retried task builds the same chunks and emits the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", text_key()).select(
        "doc_id", text_bytes()
    )
    blocks = sorted_texts.mapInArrow(
        lambda batches: _build_shuffle_blocks(batches, width, router),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    for step in range(2, router.steps + 1):
        blocks = group_by_bucket(blocks).applyInArrow(
            _make_shuffle_step(router, step), _SHUFFLE_BLOCK_SCHEMA
        )
    output_schema = "doc_id long, source_id long, start int, shift int"
    return group_by_bucket(blocks).applyInArrow(
        _find_duplicates_in_bucket, output_schema
    )


def _build_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], width: int, router: BucketRouter
) -> Iterator[pa.RecordBatch]:
    """Hash each chunk's windows, assign it a source bucket and yield its first-step blocks."""
    for chunk in iter_text_chunks(batches, max_bytes=_CHUNK_BYTES):
        hashes = [
            compute_window_hashes(text.split(), width)
            for text in chunk["text"].to_pylist()
        ]
        counts = [len(doc_hashes) for doc_hashes in hashes]
        if not any(counts):
            continue
        windows = WindowOccurrences(
            np.concatenate(hashes),
            np.repeat(chunk["doc_id"].to_numpy(), counts),
            np.concatenate([np.arange(count, dtype=np.int32) for count in counts]),
        )
        yield router.send(
            windows, hash((chunk["doc_id"][0].as_py(), sum(counts))) % router.buckets, 1
        )


def _make_shuffle_step(
    router: BucketRouter, step: int
) -> Callable[[pa.Table], pa.Table]:
    def forward_blocks(bucket: pa.Table) -> pa.Table:
        arrived = bucket.filter(bucket["has_arrived"])
        if len(arrived) == len(bucket):
            return bucket
        pending = bucket["parcel"].filter(pc.invert(bucket["has_arrived"])).to_pylist()
        routed = router.send(
            WindowOccurrences.unpacked(pending), bucket["bucket"][0].as_py(), step
        )
        return pa.concat_tables([arrived, pa.table(routed).cast(bucket.schema)])

    return forward_blocks


def _find_duplicates_in_bucket(bucket: pa.Table) -> pa.Table:
    windows, dup_rows, first_rows = WindowOccurrences.unpacked(
        bucket["parcel"].to_pylist()
    ).with_firsts()
    is_later = windows.doc_id[dup_rows] > windows.doc_id[first_rows]
    duplicate = windows.at(dup_rows[is_later])
    source = windows.at(first_rows[is_later])
    return pa.table(
        {
            "doc_id": duplicate.doc_id,
            "source_id": source.doc_id,
            "start": source.start,
            "shift": duplicate.start - source.start,
        }
    )


def _merge_adjacent_windows(windows: DataFrame, width: int) -> DataFrame:
    """Merge windows that are consecutive in both documents into a `passage` of the source."""
    bitmasks = windows.groupBy(
        "doc_id",
        "source_id",
        "shift",
        (F.col("start") - F.col("start") % _STRETCH).alias("base"),
    ).agg(F.expr(f"bit_or(shiftleft(1L, start % {_STRETCH}))").alias("bits"))

    def find_run_edges(neighbours: Column) -> Column:
        edges = F.col("bits").bitwiseAND(F.bitwise_not(neighbours))
        positions = F.sequence(F.lit(0), F.lit(_STRETCH - 1))
        return F.filter(positions, lambda position: F.getbit(edges, position) == 1)

    def build_passage(first: Column, last: Column) -> Column:
        return F.struct(
            (F.col("base") + first).alias("start"),
            (last - first + width).alias("length"),
        )

    edges = find_run_edges(F.shiftleft("bits", 1)), find_run_edges(
        F.shiftrightunsigned("bits", 1)
    )
    runs = F.explode_outer(F.zip_with(*edges, build_passage))
    return bitmasks.select("doc_id", "source_id", runs.alias("passage")).distinct()


def _extract_phrases(texts: DataFrame, passages: DataFrame, width: int) -> DataFrame:
    """Extract the words of each distinct passage, joined by spaces.

    A passage's windows may come from several rows that share an id, so a row that ends partway
    through the passage yields only the part it contains.
    """
    source_passages = passages.groupBy("source_id").agg(
        F.collect_set("passage").alias("passages")
    )
    words = F.slice("words", F.col("passage.start") + 1, F.col("passage.length"))
    return (
        texts.toDF("source_id", "text")
        .join(source_passages.hint(SHUFFLE_HASH_HINT), "source_id")
        .withColumn("words", F.split(normalize_whitespace("text"), " "))
        .withColumn("passage", F.explode("passages"))
        .where(F.size(words) >= width)
        .select(
            "source_id",
            "passage",
            F.array_join(words, " ").cast("binary").alias("phrase"),
        )
        .distinct()
    )


class PhraseAutomaton:
    """A word-level Aho-Corasick automaton."""

    def __init__(self, source_ids: Iterable[int], phrases: Iterable[bytes]) -> None:
        self._letters: dict[bytes, int] = {}
        self._automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        by_source_desc = sorted(zip(phrases, source_ids), key=lambda pair: -pair[1])
        id_counter = itertools.count(1)
        for phrase, source_id in dict(by_source_desc).items():
            word_ids = tuple(map(self._letters.setdefault, phrase.split(), id_counter))
            self._automaton.add_word(word_ids, (source_id, len(word_ids)))
        self._automaton.make_automaton()

    def covered(self, doc_id: int, words: Sequence[bytes]) -> np.ndarray:
        """Return a mask of the `words` covered by a phrase from a document before `doc_id`."""
        covered = np.zeros(len(words), bool)
        if self._letters and doc_id is not None:
            word_ids = tuple(map(self._letters.get, words, itertools.repeat(0)))
            for last, (source_id, length) in self._automaton.iter(word_ids):
                if source_id < doc_id:
                    covered[last + 1 - length : last + 1] = True
        return covered


def _remove_phrases(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]], width: int
) -> Iterator[pa.Array]:
    for ids, texts, phrases in batches:
        for shard in iter_chunk_slices(texts, _SHARD_BYTES):
            entries = phrases[shard].flatten()
            automaton = PhraseAutomaton(
                *(column.to_pylist() for column in entries.flatten())
            )
            results = []
            for id_, text, doc_phrases in zip(
                *(column[shard].to_pylist() for column in (ids, texts, phrases))
            ):
                words = text.split()
                covered = automaton.covered(id_, words)
                if doc_phrases and len(words) >= width and not covered.all():
                    covered |= _build_window_automaton(
                        doc_phrases, words, covered, width
                    ).covered(id_, words)
                results.append(_remove_covered_words(text, covered))
            yield pa.array(results, _ARROW_RESULT_TYPE)


def _build_window_automaton(
    entries: Sequence[dict], words: Sequence[bytes], covered: np.ndarray, width: int
) -> PhraseAutomaton:
    """Build an automaton from the phrase windows in `entries` that may cover more of `words`.

    A window is skipped only if its hash matches no window containing an uncovered word. This loses
    no matches and avoids compiling each word of a passage `width` times.
    """
    phrases = [entry["phrase"].split() for entry in entries]
    phrase_words = list(itertools.chain.from_iterable(phrases))
    phrase_ids = np.repeat(np.arange(len(phrases)), [len(phrase) for phrase in phrases])
    uncovered_hashes = compute_window_hashes(words, width)[
        np.correlate(~covered, np.ones(width, bool))
    ]
    starts = np.flatnonzero(
        np.isin(compute_window_hashes(phrase_words, width), uncovered_hashes)
    )
    starts = starts[phrase_ids[starts] == phrase_ids[starts + width - 1]]
    return PhraseAutomaton(
        [entries[phrase_id]["source_id"] for phrase_id in phrase_ids[starts]],
        [b" ".join(phrase_words[start : start + width]) for start in starts],
    )


def _remove_covered_words(
    text: bytes, covered: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    if not covered.any():
        return text, len(covered), 0, []
    edges = (
        np.flatnonzero(np.diff(covered, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    indent = text[: len(text) - len(text.lstrip())]
    remaining_text = b"".join(
        itertools.compress(_WORD_AND_SPACE.findall(text), (~covered).tolist())
    )
    spans = [(start, end - start) for start, end in edges]
    return indent + remaining_text, len(covered), int(covered.sum()), spans
