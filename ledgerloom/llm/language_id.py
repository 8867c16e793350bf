"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Counts are pre-aggregated per partition, so each
task emits only one row per language and bucket. The log-probability matrix is broadcast, and texts
are scored map-side as sparse count vectors, one chunk at a time.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import find_run_starts, iter_chunk_slices, iter_text_chunks
from ledgerloom.llm.frames import (
    limit_arrow_batches,
    sanitize_text,
    with_derived_columns,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_BMP_SIZE = 1 << 16
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CharNgramHasher:
    """Hashes character n-grams of length 1 to `max_n` into 2 ** `bucket_bits` buckets.

    Text is lowercased, and each run of characters other than letters and marks becomes one space.
    """

    def __init__(self, max_n: int = 4, bucket_bits: int = 18) -> None:
        self.longest = max_n
        self.bucket_bits = bucket_bits
        self.n_buckets = 1 << bucket_bits
        categories = (unicodedata.category(chr(code))[0] for code in range(_BMP_SIZE))
        # The last entry covers all code points beyond the Basic Multilingual Plane.
        self._is_spelling = np.array(
            [*(category in "LM" for category in categories), True]
        )

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty buckets for `text` (always at least one) and their n-gram counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_word_char = self._is_spelling.take(code_points, mode="clip")
        code_points = np.where(is_word_char, code_points, _SPACE)[
            is_word_char | np.append(True, is_word_char[:-1])
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for prefix_len in range(1, self.longest):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[prefix_len:])
                * _HASH_MULTIPLIER
            )
        buckets = np.concatenate(hashes) >> (32 - self.bucket_bits)
        buckets.sort()
        starts = find_run_starts(buckets)
        return buckets[starts], np.diff(starts, append=len(buckets))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log-priors and per-bucket log-probabilities for the sorted `languages`."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_chances: np.ndarray
    grams: CharNgramHasher

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """Return the posterior probability of each language, with one row per text."""
        buckets, counts = zip(*map(self.grams.counts, texts))
        row_starts = np.cumsum([0, *map(len, buckets[:-1])])
        buckets = np.concatenate(buckets, dtype=np.intp)
        counts = np.concatenate(counts, dtype=float)
        log_likelihoods = [
            np.add.reduceat(row[buckets] * counts, row_starts)
            for row in self.log_chances
        ]
        log_joint = np.transpose(log_likelihoods) + self.log_priors
        unnormalized_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    grams: CharNgramHasher | None = None,
    smoothing: float = 0.1,
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Train a model on `text` and `lang` in `docs`, skipping rows with a null `lang` or no letters.

    Duplicate rows are counted each time. Raises `ValueError` if there are too many languages to fit
    in `max_model_bytes`; use fewer buckets to shrink the model.
    """
    limit_arrow_batches(docs.sparkSession)
    grams = grams or CharNgramHasher()
    labelled_docs = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", sanitize_text()
    )
    max_languages = max_model_bytes // (np.float32().nbytes * grams.n_buckets)
    docs_per_lang = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"over {max_languages} languages do not fit into {max_model_bytes} bytes"
        )
    lang_to_index = {lang: i for i, lang in enumerate(docs_per_lang)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(
            chunk.to_pylist() for chunk in iter_text_chunks(batches)
        )
        for lang, group in itertools.groupby(rows, lambda row: row["lang"]):
            totals = np.zeros(grams.n_buckets, np.int64)
            for row in group:
                np.add.at(totals, *grams.counts(row["text"]))
            nonzero_buckets = np.flatnonzero(totals)
            flat_indices = lang_to_index[lang] * grams.n_buckets + nonzero_buckets
            yield pa.record_batch(
                {"cell": flat_indices, "grams": totals[nonzero_buckets]}
            )

    partial_counts = labelled_docs.sortWithinPartitions("lang").mapInArrow(
        count_ngrams, "cell long, grams long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("grams").toArrow().columns
    counts = np.full((len(docs_per_lang), grams.n_buckets), smoothing, np.float32)
    counts.flat[flat_indices.to_numpy()] += totals.to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=float)
    doc_counts = np.array(list(docs_per_lang.values()))
    return LanguageModel(
        tuple(docs_per_lang),
        np.log(doc_counts / doc_counts.sum()),
        np.log(counts),
        grams,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability, `score`, to `docs`, based only on the full text.

    A text that is null or has no letters gets `und` with a score of 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. All rows are returned,
    including duplicates, and empty input gives an empty result. Input columns with the same name as
    an output column are overwritten, and all others pass through.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    limit_arrow_batches(docs.sparkSession)
    # Broadcast variables hold plain values, so send the matrix separately from the other fields.
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(model.log_chances)
    languages = model.languages
    log_priors = model.log_priors
    hasher = model.grams

    @F.arrow_udf("lang string, chance double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(
            languages, log_priors, log_probs_broadcast.value, hasher
        )
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                probs = local_model.posteriors(texts[chunk_slice].to_pylist())
                predicted_langs = pa.array(languages).take(probs.argmax(axis=1))
                yield pa.StructArray.from_arrays(
                    [predicted_langs, probs.max(axis=1)], ["lang", "chance"]
                )

    def build_columns(prediction: Column) -> dict[str, Column]:
        return {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["chance"]).otherwise(0.0),
        }

    return with_derived_columns(docs, predict_language(sanitize_text()), build_columns)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
