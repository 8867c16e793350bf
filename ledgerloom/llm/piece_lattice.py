"""Tokenize text into SentencePiece pieces with a streaming Viterbi search."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping

# A unigram model scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 18

# One entry per character boundary: the last piece of the best path ending there (its length is the
# backpointer), that path's score, and the longest suffix so far that is a proper prefix of a piece.
Window = list[tuple[str, float, str]]
_START = ("", 0.0, "")


class PieceLattice:
    """Viterbi decoder for a vocabulary, given as a mapping from piece to score.

    For a unigram model, the best path has the highest total score. A BPE model (`merges=True`) does
    not score paths. Its output is the unique path where each pair of adjacent pieces is also the
    result of running BPE on just that pair's characters, so only those transitions are allowed.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._beginnings = {
            piece[:size] for piece in scores for size in range(len(piece))
        }
        self._extend = self._extend_by_merges if merges else self._extend_by_score
        self._advance = functools.lru_cache(_CACHE_SIZE)(self._endings)
        self._may_follow = functools.lru_cache(_CACHE_SIZE)(self._survives_merging)
        self._course_of = functools.lru_cache(_CACHE_SIZE)(self._merging)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces as they become final. Each unknown character is one piece.

        A path stays active only if it ends where a partially matched piece could start, which is
        within the maximum piece length of the current position. Everything before the point where
        all active paths converge is final and is evicted from the window.
        """
        window, stream = [_START], iter(characters)
        # Grow the chunk with the window so runtime stays linear even when paths do not converge.
        while chunk := "".join(
            itertools.islice(stream, max(self._longest, len(window)))
        ):
            self._extend(window, chunk)
            convergence_point = _find_convergence_point(window)
            yield from _backtrack_path(window, convergence_point)
            del window[:convergence_point]
        yield from _backtrack_path(window, len(window) - 1)

    def pieces_of_each(self, texts: Iterable[str]) -> Iterator[Iterable[str]]:
        """Tokenize sorted texts, reusing the search state for common prefixes of short texts."""
        window, decoded_prefix = [_START], ""
        for text in texts:
            if len(text) > self._longest:
                yield self.pieces(text)
                continue
            while not text.startswith(decoded_prefix):
                decoded_prefix = decoded_prefix[:-1]
            del window[len(decoded_prefix) + 1 :]
            self._extend(window, text[len(decoded_prefix) :])
            decoded_prefix = text
            yield _backtrack_path(window, len(text))

    def _extend_by_score(self, window: Window, characters: str) -> None:
        for character in characters:
            partial_match, matches = self._advance(window[-1][2] + character)
            pieces = [*matches, character]
            path_scores = [
                window[-len(p)][1] + self._scores.get(p, self._unknown_score)
                for p in pieces
            ]
            window.append(
                (
                    pieces[path_scores.index(max(path_scores))],
                    max(path_scores),
                    partial_match,
                )
            )

    def _extend_by_merges(self, window: Window, characters: str) -> None:
        for character in characters:
            partial_match, matches = self._advance(window[-1][2] + character)
            for piece in matches:
                if self._may_follow(window[-len(piece)][0], piece):
                    break
            else:
                piece = character
            window.append((piece, 0.0, partial_match))

    def _endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest partial match and all multi-character pieces among the suffixes."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        partial_match = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return partial_match, tuple(
            suffix for suffix in suffixes[:-2] if suffix in self._scores
        )

    def _merging(self, text: str) -> list[tuple[str, str, float]]:
        """Return each BPE state for `text`, merging the best pair first (leftmost on ties).

        A state is (first symbol, last symbol, score of the next merge).
        """
        symbols, states = list(text) or [""], []
        while True:
            pairs = map("".join, itertools.pairwise(symbols))
            scores = [*(self._scores.get(pair, -math.inf) for pair in pairs), -math.inf]
            states.append((symbols[0], symbols[-1], max(scores)))
            if max(scores) == -math.inf:
                return states
            best_idx = scores.index(max(scores))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE produces `piece` without merging across its left boundary."""
        left_states = iter(self._course_of(prev_piece))
        right_states = iter(self._course_of(piece))
        (_, last, left_score), (first, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = (
                self._scores.get(last + first, -math.inf) if prev_piece else -math.inf
            )
            if left_score < boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return first == piece
            if left_score >= right_score:
                _, last, left_score = next(left_states)
            else:
                first, _, right_score = next(right_states)


def _find_convergence_point(window: Window) -> int:
    """Return the last boundary shared by all active paths."""
    heads = set(range(len(window) - 1 - len(window[-1][2]), len(window)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(window[latest][0]))
    return heads.pop()


def _backtrack_path(window: Window, end: int) -> list[str]:
    pieces = []
    while end:
        pieces.append(window[end][0])
        end -= len(pieces[-1])
    return pieces[::-1]
