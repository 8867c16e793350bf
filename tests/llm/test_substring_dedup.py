from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerloom.llm import substring_dedup
from ledgerloom.llm.queries import run_repeated_passages
from ledgerloom.llm.substring_dedup import (
    PhraseAutomaton,
    BucketRouter,
    _build_shuffle_blocks,
    _make_shuffle_step,
    remove_repeated_passages,
)
from tests.llm import corpora


def brute_force_substring_dedup(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    doc_ids_by_window = {}
    for doc_id, words in tokenized:
        for start in range((len(words) - width + 1) * (doc_id is not None)):
            doc_ids_by_window.setdefault(
                tuple(words[start : start + width]), []
            ).append(doc_id)
    for doc_id, words in tokenized:
        removed_positions = {
            pos
            for start in range((len(words) - width + 1) * (doc_id is not None))
            if min(doc_ids_by_window[tuple(words[start : start + width])]) < doc_id
            for pos in range(start, start + width)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(("width", "vocabulary"), [(13, 2), (3, 25)])
def test_matches_brute_force(spark, width, vocabulary):
    rng = random.Random(width)
    texts = [
        corpora.generate_text(seed, rng.randint(0, 150), vocabulary)
        for seed in range(60)
    ]
    for _ in range(40):
        words = rng.choice(texts).split()
        texts.append(" \n".join(["new", *words[rng.randint(0, 30) :], "end"]))
    rows = [
        *zip(rng.sample(range(800), 100), texts),
        (801, "a " * 999),
        (802, "a " * 500),
    ]
    rows += corpora.make_edge_case_documents()
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "n_words")
    actual = corpora.collect_as_dicts(remove_repeated_passages(docs, width))
    corpora.assert_conflicting_columns_preserved(actual)
    assert corpora.to_sorted_tuples(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            (row["text"] or "").encode().split(),
        )
        for row in actual
    ) == corpora.to_sorted_tuples(brute_force_substring_dedup(rows, width))


def assert_matches_brute_force(docs, rows, width, **options):
    assert corpora.to_sorted_tuples(
        (row["doc_id"], row["n_words"], row["n_removed"], row["text"].encode().split())
        for row in corpora.collect_as_dicts(
            remove_repeated_passages(docs, width, **options)
        )
    ) == corpora.to_sorted_tuples(brute_force_substring_dedup(rows, width))


def test_removes_partial_repeat_when_source_is_in_another_partition(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "x", *words[:55]]))]
    docs = corpora.documents(spark, rows).repartitionByRange(2, "doc_id")
    assert docs.rdd.glom().map(len).collect() == [1, 1]
    assert_matches_brute_force(docs, rows, 13)


@pytest.mark.parametrize(
    ("partitions", "max_fan_out"), [(1, 1024), (7, 1024), (7, 4), (7, 2)]
)
def test_removes_excerpts_regardless_of_partitioning_and_fan_out(
    spark, partitions, max_fan_out
):
    rng = random.Random(0)
    sources = [corpora.generate_text(seed, 200).split() for seed in range(20)]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(sources)]
    for doc_id in range(20, 60):
        words, starts = rng.choice(sources), rng.choices(range(190), k=5)
        excerpts = [
            " ".join(words[start : start + rng.randint(10, 90)]) for start in starts
        ]
        rows.append((doc_id, " x ".join(excerpts)))
    docs = corpora.documents(spark, rows).repartition(partitions)
    assert_matches_brute_force(docs, rows, 13, max_fan_out=max_fan_out)


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "a b c"), (1, "y b c d"), (2, "a b c d")],
        [(1, "a b c d"), (2, "a b c x"), (2, "y b c d"), (2, "a")],
    ],
    ids=["earlier", "later"],
)
def test_handles_passage_split_across_rows_with_same_doc_id(spark, rows):
    assert_matches_brute_force(corpora.documents(spark, rows), rows, 3)


def test_windows_do_not_cross_passage_boundaries(spark):
    rows = [(1, "a b c"), (2, "d e f"), (3, "a b c x d e f x b c d x e f a")]
    assert_matches_brute_force(corpora.documents(spark, rows), rows, 3)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d a b c"), (2, " x\n\na  b\tc y A b c\nb c d"), (3, None)]
    result_df = remove_repeated_passages(corpora.documents(spark, rows), window_words=3)
    assert corpora.to_sorted_tuples(result_df.collect()) == [
        (1, "a b c d a b c", 7, 0, []),
        (2, " x\n\ny A b c\n", 11, 6, [(1, 3), (8, 3)]),
        (3, None, 0, 0, []),
    ]


def test_phrase_matches_only_in_documents_after_earliest_source():
    automaton = PhraseAutomaton([7, 3, 9], [b"a b", b"a b", b"c d"])
    assert automaton.covered(5, b"a b c d a x".split()).tolist() == [1, 1, 0, 0, 0, 0]


def test_frequent_passage_does_not_cause_bucket_skew():
    text = corpora.generate_text(1, 13).encode()
    batches = [
        pa.record_batch({"doc_id": range(start, start + 100), "text": [text] * 100})
        for start in range(0, 20_000, 100)
    ]
    bucket_sizes = [0] * 50
    for block in pa.Table.from_batches(
        _build_shuffle_blocks(iter(batches), 13, BucketRouter(len(bucket_sizes), 1))
    ).to_pylist():
        bucket_sizes[block["bucket"]] += len(block["parcel"])
    assert max(bucket_sizes) < 0.1 * sum(bucket_sizes)


@pytest.mark.parametrize(
    ("text_bytes", "steps"), [(2**32, 1), (10**12, 2), (10**14, 3)]
)
def test_shuffle_blocks_per_batch_are_bounded_for_any_corpus_size(text_bytes, steps):
    router = BucketRouter.to(text_bytes >> 22, 1024)
    assert router.steps == steps
    assert 1 <= router.buckets / (text_bytes >> 22) < 1.1
    batch = pa.record_batch(
        {"doc_id": [1], "text": [corpora.generate_text(1, 50_000).encode()]}
    )
    assert (
        sum(map(len, _build_shuffle_blocks(iter([batch]), 13, router)))
        == router.fan_out
    )


def test_each_shuffle_step_balances_buckets_despite_duplicates():
    router = BucketRouter(fan_out=4, steps=3)
    texts = [
        corpora.generate_text(n if n % 3 else 0, 200).encode() for n in range(1500)
    ]
    batches = (
        pa.record_batch({"doc_id": [n], "text": [text]}) for n, text in enumerate(texts)
    )
    blocks = pa.Table.from_batches(_build_shuffle_blocks(batches, 13, router))
    for step in range(1, router.steps + 1):
        buckets = [
            blocks.filter(pc.field("bucket") == n) for n in range(router.buckets)
        ]
        bucket_sizes = [bucket["parcel"].nbytes for bucket in buckets]
        assert max(bucket_sizes) < 2 * sum(bucket_sizes) / router.buckets
        if step < router.steps:
            blocks = pa.concat_tables(
                map(_make_shuffle_step(router, step + 1), buckets)
            )


def test_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_BUCKET_BYTES", 1)
    docs = corpora.documents(spark, [(1, "a " * 800)])
    assert ", 100), REPARTITION" in corpora.get_executed_plan(
        substring_dedup._find_duplicate_windows(docs, 3, 40)
    )


def test_empty_table(spark):
    assert remove_repeated_passages(corpora.documents(spark, [])).collect() == []


def test_sample_and_edge_case_documents_match_reference_sql(spark, tiny_dir, tmp_path):
    for corpus_dir in (
        tiny_dir,
        corpora.write_corpus(tmp_path, documents=corpora.make_edge_case_documents()),
    ):
        corpora.assert_matches_sql(
            run_repeated_passages(spark, corpus_dir), "repeated_passages", corpus_dir
        )
