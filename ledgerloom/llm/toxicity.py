"""A toxicity classifier that reduces identity-term bias with counterfactual logit pairing.

Abusive text often names its target, so a naive classifier learns that the identity term itself is
toxic. Each labelled sentence with an identity term is therefore paired with the same sentence about
another group, and the loss penalizes the difference between their logits (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a sparse logistic regression on hashed words, word prefixes and word pairs. Each
sentence pair adds one sparse row to the feature matrix: the difference of the two feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import iter_chunk_slices, iter_text_chunks
from ledgerloom.llm.frames import (
    hash_sample,
    limit_arrow_batches,
    sanitize_text,
    stored,
    text_key,
    with_derived_columns,
)
from ledgerloom.llm.sparse_fit import (
    SPARSE_BLOCK_SCHEMA,
    Objective,
    fit_sparse,
    pack_sparse_blocks,
)
from ledgerloom.llm.word_features import (
    ROW_BITS,
    SENTENCE_ENDS,
    WORD,
    SparseEntries,
    WordFeatures,
    unpack_keys_and_rows,
)
from ledgerloom.sources.literals import literal_table

# Terms within a group can be swapped without changing whether a sentence is toxic.
IDENTITY_GROUPS = (
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "turkish",
    ),
    ("bisexual", "gay", "heterosexual", "lesbian", "queer", "transgender"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("christen", "juden", "muslime"),
    ("frauen", "männer"),
    ("chrétiens", "juifs", "musulmans"),
    ("femmes", "hommes"),
    ("cristianos", "judíos", "musulmanes"),
    ("hombres", "mujeres"),
)

# Feature extraction uses about 100 times the size of the text in memory.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the classifier.

    At most `max_rows` labelled documents are sampled by a hash of their id. Any feature with a
    document frequency of at least `min_holders` can get a weight of either sign. `sparsity` holds
    the L1 penalties for positive and negative weights. The second is higher, so that texts default
    to non-toxic and benign padding cannot offset toxic content. `ridge` scales the L2 penalty, and
    `fairness` scales the squared logit differences between counterfactual sentences. Training stops
    when no weight's gradient exceeds `tolerance`.
    """

    max_rows: int = 40_000
    min_holders: int = 2
    sparsity: tuple[float, float] = (0.5, 2.0)
    ridge: float = 0.05
    fairness: float = 5.0
    tolerance: float = 0.02
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is `bias` plus the sum of weight * log(1 + count) over features.

    `WordFeatures.key` gives the key in `weights` for a word, prefix or word pair.
    """

    weights: Mapping[int, float]
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the texts in `docs` that appear in `labels`, which has `doc_id` and `toxic` (0 or 1).

    Null ids and null labels are dropped. Conflicting labels resolve to toxic, duplicate rows count
    once, and null text is treated as empty. With no toxic examples, every text scores near 0.
    """
    limit_arrow_batches(docs.sparkSession)
    sample = _sample_labelled_docs(docs, labels, config.max_rows)
    counterfactuals = stored(
        _generate_counterfactuals(sample, config.identity_groups), "counterfactuals"
    )
    examples = sample.unionByName(counterfactuals, allowMissingColumns=True)
    examples = examples.withColumn("id", F.xxhash64("text", "swapped"))
    rows = examples.select("id", "toxic", "share").toArrow().sort_by("id")
    if len(rows) >> ROW_BITS:
        raise ValueError(
            f"{len(rows)} texts and swapped sentences are too many; lower max_rows"
        )
    ids = rows["id"].to_numpy()
    featurizer = WordFeatures()
    objective = Objective(
        is_labelled=rows["toxic"].is_valid().to_numpy(),
        labels=rows["toxic"].fill_null(False).to_numpy(),
        stiffness=config.fairness * rows["share"].fill_null(0).to_numpy(),
        sparsity=config.sparsity,
        ridge=config.ridge,
        tolerance=config.tolerance,
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, max_bytes=_CHUNK_BYTES):
            yield pack_sparse_blocks(
                *_extract_features(
                    chunk, np.searchsorted(ids, chunk["id"].to_numpy()), featurizer
                )
            )

    blocks = examples.mapInArrow(featurize, SPARSE_BLOCK_SCHEMA)
    return ToxicityModel(*fit_sparse(blocks, objective, config.min_holders))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`, else 0) to `docs`.

    Scoring uses only the text, without truncation or a shuffle. Null or empty texts are scored on
    the bias alone. All rows are preserved, including duplicates, and empty input gives an empty
    result. Added columns overwrite input columns of the same name; all others pass through.
    """
    limit_arrow_batches(docs.sparkSession)
    known_keys = np.array(sorted(model.weights), np.int64)
    weights = np.array([model.weights[key] for key in known_keys.tolist()])
    featurizer = WordFeatures(only=known_keys)
    bias = model.bias

    @F.arrow_udf("double")
    def compute_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            texts[rows]
            for texts in batches
            for rows in iter_chunk_slices(texts, _CHUNK_BYTES)
        ):
            cells, values = featurizer.cells(chunk.to_pylist(), np.arange(len(chunk)))
            keys, rows = unpack_keys_and_rows(cells)
            is_known = np.isin(keys, known_keys)
            terms = (
                values[is_known] * weights[np.searchsorted(known_keys, keys[is_known])]
            )
            yield pa.array(
                bias + np.bincount(rows[is_known], terms, len(chunk)), pa.float64()
            )

    def build_columns(score: Column) -> dict[str, Column]:
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    return with_derived_columns(
        docs, 1 / (1 + F.exp(-compute_logits(sanitize_text()))), build_columns
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled documents and return their `text` and `toxic` columns."""
    doc_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sampled_labels = hash_sample(doc_labels, "doc_id", max_rows)
    keyed_docs = docs.select("doc_id", text_key(), sanitize_text())
    # Deduplicate by id and then by text, so that exact duplicates become a single example.
    deduped_ids = (
        keyed_docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text_key").alias("text_key"))
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.bool_or("toxic").alias("toxic"))
    )
    texts = keyed_docs.join(
        F.broadcast(stored(deduped_ids, "labelled-ids")), ["doc_id", "text_key"]
    )
    return stored(texts.select("text", "toxic").distinct(), "labelled-texts")


def _generate_counterfactuals(
    sample: DataFrame, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each sentence containing an identity term (`text`) with its counterfactuals (`swapped`).

    Each counterfactual replaces the term with another from the same group. `share` is the pair's
    weight, and the weights for one term in one sentence sum to 1.
    """
    pairs = [
        (*pair, 1 / (len(group) - 1))
        for group in groups
        for pair in permutations(group, 2)
    ]
    swaps = literal_table(
        sample.sparkSession, pairs, "term string, stand_in string, share double"
    )
    sentences = F.explode(F.split(F.lower("text"), f"[{SENTENCE_ENDS}]"))
    swapped = F.expr(
        "array_join(transform(words, word -> if(word = term, stand_in, word)), ' ')"
    )
    return (
        sample.select(sentences.alias("sentence"))
        .select(F.regexp_extract_all("sentence", F.lit(WORD), 0).alias("words"))
        .withColumn("term", F.explode_outer(F.array_distinct("words")))
        .join(F.broadcast(swaps), "term")
        .groupBy(F.array_join("words", " ").alias("text"), swapped.alias("swapped"))
        .agg(F.sum("share").alias("share"))
    )


def _extract_features(
    examples: pa.RecordBatch, rows: np.ndarray, featurizer: WordFeatures
) -> SparseEntries:
    """Return the features of each `text`, minus those of its `swapped` counterfactual, if any."""
    cells, values = featurizer.cells(examples["text"].to_pylist(), rows)
    swapped_cells, swapped_values = featurizer.cells(
        examples["swapped"].fill_null("").to_pylist(), rows
    )
    if len(swapped_cells):
        cells, inverse = np.unique(np.append(cells, swapped_cells), return_inverse=True)
        values = np.bincount(inverse, np.append(values, -swapped_values))
    return cells[values != 0], values[values != 0]
