"""Hashed text features: unigrams, word prefixes, and bigrams within a sentence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import regex

from ledgerloom.llm.batches import hash_with_positions, find_run_starts

WORD = r"[\p{L}\p{M}]+"
SENTENCE_ENDS = ".!?\n"
# A feature matrix index is packed into one integer: feature key in the high bits, row in the low.
KEY_BITS, ROW_BITS = 38, 26

_PREFIX_LENGTHS = (3, 4, 5, 6)
_NUM_CODE_POINTS = 0x110000
_FILTER_SIZE = 1 << 22

SparseEntries = tuple[np.ndarray, np.ndarray]


class WordFeatures:
    """Vectorized text feature extractor. If `only` is set, a prefilter drops most other keys."""

    def __init__(self, only: np.ndarray | None = None) -> None:
        is_letter = np.zeros(_NUM_CODE_POINTS, bool)
        for match in regex.finditer(WORD, "".join(map(chr, range(_NUM_CODE_POINTS)))):
            is_letter[match.start() : match.end()] = True
        self._letter_bits = np.packbits(is_letter)
        self._only = only

    def key(self, name: str) -> int:
        """Return the hash key of a unigram (`word`), prefix (`pref-`) or bigram (`two words`)."""
        unigrams, *_, bigrams = (keys for _, keys in self._occurrences([name]))
        return int(bigrams[0] if len(bigrams) else unigrams[0] ^ name.endswith("-"))

    def cells(self, texts: Sequence[str], rows: np.ndarray) -> SparseEntries:
        """Return the sorted, packed (key, row) indices of `texts`, each with log(1 + count)."""
        occurrences = self._occurrences(texts)
        if self._only is not None:
            is_candidate = np.zeros(_FILTER_SIZE, bool)
            is_candidate[self._only % _FILTER_SIZE] = True
            masked = (
                (text_ids, keys, is_candidate[keys % _FILTER_SIZE])
                for text_ids, keys in occurrences
            )
            occurrences = (
                (text_ids[mask], keys[mask]) for text_ids, keys, mask in masked
            )
        rows = rows.astype(np.uint64)
        packed = np.sort(
            np.concatenate(
                [keys << ROW_BITS | rows[text_ids] for text_ids, keys in occurrences]
            )
        )
        starts = find_run_starts(packed)
        return packed[starts], np.log1p(np.diff(starts, append=len(packed)))

    def _occurrences(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and keys of all occurrences, one feature type at a time."""
        lowered = [f"{text.lower()}\n" for text in texts]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
        is_letter = np.unpackbits(self._letter_bits).view(bool)[codes]
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        text_ids = np.searchsorted(
            np.cumsum([len(text) for text in lowered]), starts, "right"
        )

        # A word's hash is a sum of per-position hashes, so cumulative sums also give prefix hashes.
        word_offsets = np.repeat(
            np.append(0, starts), np.diff(starts, prepend=0, append=len(codes))
        )
        positions = (np.arange(len(codes)) - word_offsets).view(np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(hash_with_positions(codes, positions)))
        start_sums, shift = sums[starts], 64 - KEY_BITS
        word_hashes = sums[ends] - start_sums
        yield text_ids, word_hashes >> shift
        for length in _PREFIX_LENGTHS:
            eligible = np.flatnonzero(ends - starts >= length)
            yield text_ids[eligible], (
                sums[starts[eligible] + length] - start_sums[eligible]
            ) >> shift ^ 1
        sentence_ids = np.cumsum(
            np.isin(codes, list(map(ord, SENTENCE_ENDS)), kind="sort")
        )[starts]
        bigram_starts = np.flatnonzero(np.diff(sentence_ids) == 0)
        yield text_ids[bigram_starts], hash_with_positions(
            word_hashes[bigram_starts] - 3 * word_hashes[bigram_starts + 1],
            np.uint64(0),
        ) >> shift


def unpack_keys_and_rows(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (packed >> ROW_BITS).view(np.int64), (packed & (1 << ROW_BITS) - 1).view(
        np.int64
    )
