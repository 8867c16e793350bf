from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from ledgerloom.llm import minhash
from ledgerloom.llm.minhash import CirculantSignature, MinHash, group_near_duplicates
from ledgerloom.llm.queries import run_near_duplicate_documents
from tests.llm import corpora

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_document_dedup(rows, width):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    find_root = corpora.build_component_lookup(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(candidates, 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    )
    return corpora.to_sorted_tuples(
        (id_, len(shingles), find_root(id_), find_root(id_) == id_)
        for id_, shingles in shingle_sets
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    signature = CirculantSignature(2000, seed=3)
    matches = signature.of(shingles[:900]) == signature.of(shingles[100:])
    assert matches.mean() == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize(("width", "block_shingles"), [(5, 250_000), (2, 1_500)])
def test_components_match_brute_force(spark, width, block_shingles):
    rng = random.Random(width)
    texts = [corpora.generate_text(seed, 30 * width) for seed in range(3)]
    for _ in range(300):
        texts.append(
            apply_random_edits(
                rng.choice(texts), rng.choice([0, 1, 1, 2, 3, 4, 4]), rng
            )
        )
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (800, texts[0].upper()),
        (801, "ONE"),
        *corpora.make_edge_case_documents(),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "kept", "n_shingles"
    )
    settings = MinHash(shingle_words=width, block_shingles=block_shingles)
    actual = corpora.collect_as_dicts(group_near_duplicates(docs, settings))
    assert corpora.to_sorted_tuples(actual, *COLUMNS) == brute_force_document_dedup(
        rows, width
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_finds_near_duplicates_across_blocks_of_oversized_bucket(spark):
    rng = random.Random(7)
    shared_prefix = corpora.generate_text(1, 300)
    originals = [
        f"{shared_prefix} {corpora.generate_text(seed, 45, 10**6)}"
        for seed in range(10, 50)
    ]
    rows = list(
        enumerate([*originals, *(f"{text} e{rng.random()}" for text in originals)])
    )
    # A signature this short puts nearly all documents in the same LSH buckets, but only
    # the near-duplicate pairs meet the similarity threshold.
    settings = MinHash(shingle_words=2, bands=3, band_rows=1, block_shingles=3_000)
    actual = corpora.collect_as_dicts(
        group_near_duplicates(corpora.documents(spark, rows), settings)
    )
    assert {row["doc_id"]: row["component_id"] for row in actual} == {
        n: n % 40 for n in range(80)
    }


def test_templated_pages_are_paired_only_with_near_duplicates(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = minhash._tiles

    def spy_tiles(members, settings):
        tiles = original_tiles(members, settings)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(minhash, "_tiles", spy_tiles)
    pages = [
        f"{corpora.generate_text(0, 200)} {corpora.generate_text(seed, 40)}"
        for seed in range(1, 1001)
    ]
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages[:25])]))
    settings = MinHash(shingle_words=2, block_shingles=20_000)
    actual = group_near_duplicates(corpora.documents(spark, rows), settings).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n % 1000 for n in range(1025)
    }
    assert tile_row_counts[0] <= 2 * 25


def test_rare_shingles_alone_find_all_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        minhash,
        "_blocks",
        lambda members, original_blocks=minhash._blocks: original_blocks(members).limit(
            0
        ),
    )
    rng = random.Random(3)
    template = corpora.generate_text(0, 60).split()
    pages = [
        template[n % 9 :] + rng.choices("abc", k=rng.randrange(12)) for n in range(60)
    ]
    rows = [
        (n, apply_random_edits(" ".join(page), rng.randrange(5), rng))
        for n, page in enumerate(pages)
    ]
    settings = MinHash(shingle_words=2, bands=12, band_rows=1, block_shingles=1_500)
    actual = corpora.collect_as_dicts(
        group_near_duplicates(corpora.documents(spark, rows), settings)
    )
    assert corpora.to_sorted_tuples(actual, *COLUMNS) == brute_force_document_dedup(
        rows, 2
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e f"), (3, "p q r s"), (4, "p q r s t")]
    result_df = group_near_duplicates(
        corpora.documents(spark, rows), MinHash(shingle_words=2)
    )
    expected = [(1, 4, 1, True), (2, 5, 1, False), (3, 3, 3, True), (4, 4, 4, True)]
    assert (
        corpora.to_sorted_tuples(corpora.collect_as_dicts(result_df), *COLUMNS)
        == expected
    )


def test_empty_table(spark):
    assert group_near_duplicates(corpora.documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, tiny_dir):
    result_df = run_near_duplicate_documents(spark, tiny_dir)
    corpora.assert_matches_sql(result_df, "near_duplicate_documents", tiny_dir)
