from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.queries import run_toxicity_scores
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity,
)
from ledgerloom.llm.word_features import WordFeatures
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def scores(spark, model, *texts):
    scored = score_toxicity(corpora.documents(spark, enumerate(texts)), model)
    return [row.score for row in scored.orderBy("doc_id").collect()]


def test_fairness_penalty_removes_identity_bias_and_still_flags_abuse(spark):
    # Synthetic training data in which one identity group appears only in toxic examples.
    abusive = [
        f"the {term} neighbour is an idiot" for term in ["gay"] * 30 + ["new"] * 10
    ]
    neutral = [
        f"the {term} neighbour is an artist" for term in ["heterosexual", "new"] * 80
    ]
    texts = [
        f"{text}. {n}"
        for n, text in enumerate(abusive + ["the gay sort"] * 8 + neutral)
    ]
    docs = corpora.documents(spark, enumerate(texts))
    labels = make_labels(spark, [(n, int(n < 48)) for n in range(len(texts))])
    probes = (
        "A gay cook.",
        "A heterosexual cook.",
        "A gay idiot.",
        "A heterosexual idiot.",
    )
    probes += ("The gay neighbour cooks.", "The heterosexual neighbour cooks.")

    baseline = scores(
        spark, train_toxicity(docs, labels, ToxicityTrainingConfig(fairness=0)), *probes
    )
    debiased = scores(spark, train_toxicity(docs, labels), *probes)
    assert baseline[0] > 2 * baseline[1]
    assert baseline[4] > 0.3 > baseline[5]
    assert debiased[::2] == pytest.approx(debiased[1::2], abs=0.01)
    assert max(debiased[:2] + debiased[4:]) < 0.3 < min(debiased[2:4])


def count_named_features(text):
    counts = Counter()
    for words in (
        re.findall("[a-z]+", sentence) for sentence in text.lower().split(".")
    ):
        counts.update([*words, *map(" ".join, zip(words, words[1:]))])
        counts.update(
            f"{word[:n]}-" for word in words for n in (3, 4, 5, 6) if n <= len(word)
        )
    return counts


def test_scores_and_penalty_match_dense_reference_fit(spark):
    # Synthetic sentences with noisy labels, in which "not" negates an insult.
    rng = random.Random(1)
    group = ("boys", "girls", "men")
    words = [*group, "not", "vile", "not vile", "vilest", "kind", "the", "are", "."]
    texts = sorted({" ".join(rng.choices(words, k=7)) for _ in range(200)})
    is_abusive = [
        text.count("vile") > text.count("not vile") or "girls" in text for text in texts
    ]
    toxic = np.array([abusive ^ (rng.random() < 0.05) for abusive in is_abusive])
    config = ToxicityTrainingConfig(
        fairness=0.2, tolerance=1e-4, identity_groups=[group]
    )
    docs = corpora.documents(spark, enumerate(texts))
    labels = enumerate(map(int, toxic))
    model = train_toxicity(docs, make_labels(spark, labels), config)

    doc_freqs = Counter(name for text in texts for name in count_named_features(text))
    feature_names = [
        name for name, count in doc_freqs.items() if count >= config.min_holders
    ]

    def vectorize(text):
        return np.log1p([*map(count_named_features(text).__getitem__, feature_names)])

    inputs = np.array([[1, *vectorize(text)] for text in texts])
    sentences = [sentence for text in texts for sentence in text.split(".")]
    swaps = [
        (s, s.replace(a, b)) for s in sentences for a in group if a in s for b in group
    ]
    diffs = (
        np.array(
            [
                [0, *vectorize(original) - vectorize(swapped)]
                for original, swapped in swaps
            ]
        )
        / 2**0.5
    )
    is_feature = np.arange(len(feature_names) + 1) > 0
    penalty_hessian = config.fairness * diffs.T @ diffs + np.diag(
        config.ridge * is_feature
    )
    step_size = 1 / np.linalg.eigvalsh(inputs.T @ inputs / 4 + penalty_hessian).max()
    weights = lookahead = np.zeros(len(is_feature))
    for step in range(5000):
        errors = 1 / (1 + np.exp(-inputs @ lookahead)) - toxic
        updated = lookahead - step_size * (
            errors @ inputs + penalty_hessian @ lookahead
        )
        l1_threshold = step_size * np.where(updated > 0, *config.sparsity) * is_feature
        updated = np.sign(updated) * (abs(updated) - l1_threshold).clip(0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)

    expected = 1 / (1 + np.exp(-inputs @ weights))
    assert scores(spark, model, *texts) == pytest.approx(expected, abs=0.002)
    key = WordFeatures().key
    fitted = np.array(
        [model.bias, *(model.weights.get(key(name), 0) for name in feature_names)]
    )
    assert sum((diffs @ fitted) ** 2) == pytest.approx(
        sum((diffs @ weights) ** 2), rel=0.01
    )


def test_bigrams_capture_negation(spark):
    # Synthetic sentences. The first two differ only in word order.
    examples = [
        ("vile and not kind", 1),
        ("kind and not vile", 0),
        ("vile", 1),
        ("kind", 0),
    ] * 30
    docs = corpora.documents(
        spark, [(n, f"{text} {n}") for n, (text, _) in enumerate(examples)]
    )
    model = train_toxicity(
        docs, make_labels(spark, [(n, ex[1]) for n, ex in enumerate(examples)])
    )
    insult_score, praise_score = scores(
        spark, model, "Vile and not kind!", "Kind and not vile!"
    )
    assert praise_score < 0.3 < insult_score
    assert model.weights[WordFeatures().key("not vile")] < 0


def test_learns_large_toxic_vocabulary(spark):
    # Synthetic vocabulary in which the first 1,000 words are toxic.
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(3000)
    ]

    def make_text(toxic):
        return " ".join(
            rng.choices(words[1000:], k=20) + rng.choices(words[:1000], k=2 * toxic)
        )

    docs = corpora.documents(spark, [(n, make_text(n % 2)) for n in range(8000)])
    model = train_toxicity(docs, make_labels(spark, [(n, n % 2) for n in range(7000)]))
    held_out = score_toxicity(docs.where("doc_id >= 7000"), model)
    positive_rates = dict(
        held_out.groupBy(held_out.doc_id % 2).avg("predicted").collect()
    )
    assert positive_rates[1] > 0.95
    assert positive_rates[0] < 0.02


def test_held_out_accuracy(spark, large_dir):
    scored = run_toxicity_scores(spark, large_dir)
    assert [dtype for _, dtype in scored.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    labeled = scored.where("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labeled.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs = [(n, f"{'vile' if n % 2 else 'kind'} words {n}") for n in range(40)]

    def run_with_labels(labels):
        corpus_dir = corpora.write_corpus(
            tmp_path_factory.mktemp("run"), documents=docs, labels=labels
        )
        return run_toxicity_scores(spark, corpus_dir).orderBy("doc_id").collect()

    baseline = run_with_labels([(n, 1, n % 2) for n in range(40)])
    flipped = run_with_labels(
        [(row.doc_id, 1, (row.doc_id + row.held_out) % 2) for row in baseline]
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in baseline
    )
    assert [row.predicted for row in baseline] == [0, 1] * 20
    assert [row.score for row in flipped] == pytest.approx(
        [row.score for row in baseline]
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        *corpora.make_edge_case_documents(),
        *((n, f"vile vile thing {n}") for n in range(20)),
    ]
    rows += [(n, f"kind thing {n}") for n in range(20, 99)]
    labels = [(n, int(n < 20)) for n in range(99)] + [
        (0, 0),
        (None, 1),
        (901, None),
        (900, 0),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "score")
    actual = corpora.collect_as_dicts(
        score_toxicity(docs, train_toxicity(docs, make_labels(spark, labels)))
    )
    expected = [(doc_id, int("vile" in (text or ""))) for doc_id, text in rows]
    assert corpora.to_sorted_tuples(
        actual, "doc_id", "predicted"
    ) == corpora.to_sorted_tuples(expected)
    assert all(0 <= row["score"] <= 1 for row in actual)
    corpora.assert_conflicting_columns_preserved(actual)


def test_long_text_is_not_truncated_and_threshold_is_inclusive(spark):
    model = ToxicityModel({WordFeatures().key("vil-"): 10.0}, bias=-3.0)
    assert scores(spark, model, corpora.generate_text(1, 200_000) + " VILEST")[0] > 0.9
    at_threshold = score_toxicity(
        corpora.documents(spark, [(1, "")]), ToxicityModel({}, 0.0), threshold=0.5
    )
    assert at_threshold.first().predicted == 1


def test_empty_training_set(spark):
    model = train_toxicity(corpora.documents(spark, []), make_labels(spark, []))
    assert scores(spark, model, "anything")[0] < 0.05
    assert scores(spark, model) == []
