from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from ledgerloom.llm.language_id import identify_language, train_language_model
from ledgerloom.llm.queries import run_languages
from ledgerloom.llm.tables import read_table
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora

TRAINING_SAMPLES = [
    ("en", "the cat"),
    ("en", "that hat"),
    ("de", "die katze"),
    ("ru", "это кот"),
]


def train_model(spark, rows, **options):
    return train_language_model(
        literal_table(spark, rows, "lang string, text string"), **options
    )


def grams(text):
    padded = f" {text} "
    return [padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)]


def compute_joint_score(lang, text, samples=TRAINING_SAMPLES):
    lang_samples = [sample for label, sample in samples if label == lang]
    counts = Counter(ngram for sample in lang_samples for ngram in grams(sample))
    likelihoods = (
        (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**18) for ngram in grams(text)
    )
    return len(lang_samples) * math.prod(likelihoods)


def test_job_matches_naive_bayes_fit_on_training_split(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"aa": "abc", "bb": "bcd"}
    langs = rng.choices(list(alphabets), k=40)
    rows = [
        (n, "".join(rng.choices(alphabets[lang], k=3)), lang)
        for n, lang in enumerate(langs)
    ]
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(40)]
    samples = [(lang, text) for n, text, lang in rows if not held_out[n]]
    actual = sorted(
        run_languages(spark, corpora.write_corpus(tmp_path, documents=rows)).collect()
    )
    assert [row.held_out for row in actual] == held_out
    for row, (_, text, _) in zip(actual, rows):
        scores = {lang: compute_joint_score(lang, text, samples) for lang in alphabets}
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-3
        )


def test_posteriors_match_unhashed_naive_bayes(spark):
    model = train_model(
        spark, [*TRAINING_SAMPLES, (None, "the"), ("fr", None), ("fr", "123")]
    )
    assert model.languages == ("de", "en", "ru")
    scores = [compute_joint_score(lang, "e kat") for lang in model.languages]
    expected = [score / sum(scores) for score in scores]
    assert model.posteriors(["", "E, 12 Kat!"])[1] == pytest.approx(expected, rel=1e-3)


def test_held_out_accuracy(spark, small_dir):
    predictions_df = run_languages(spark, small_dir)
    assert [dtype for _, dtype in predictions_df.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    held_out_df = predictions_df.where("held_out").join(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95


def test_handles_edge_case_rows(spark):
    rows = [
        *corpora.make_edge_case_documents(),
        (1, "12 ½ !?"),
        (2, "1 " * 100_000 + "ЭТО КОТ"),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "score")
    actual = corpora.collect_as_dicts(
        identify_language(docs, train_model(spark, TRAINING_SAMPLES))
    )
    assert corpora.to_sorted_tuples(
        actual, "doc_id", "text"
    ) == corpora.to_sorted_tuples(rows)
    corpora.assert_conflicting_columns_preserved(actual)
    for row in actual:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in (
                ["ru"] if row["doc_id"] == 2 else ["de", "en", "ru"]
            )
            assert 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)


def test_tie_resolves_to_first_language_alphabetically(spark):
    model = train_model(spark, [("nn", "hus"), ("nb", "hus")])
    row = identify_language(corpora.documents(spark, [(1, "hus")]), model).first()
    assert (row.lang_pred, row.score) == ("nb", 0.5)


def test_handles_empty_tables_and_rejects_oversized_model(spark):
    docs = corpora.documents(spark, [(1, "the cat")])
    assert identify_language(docs, train_model(spark, [])).first().lang_pred == "und"
    assert (
        identify_language(docs.limit(0), train_model(spark, TRAINING_SAMPLES)).collect()
        == []
    )
    with pytest.raises(ValueError, match="do not fit"):
        train_model(spark, TRAINING_SAMPLES, max_model_bytes=2 << 20)
