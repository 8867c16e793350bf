from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerloom.llm import embedding_dedup
from ledgerloom.llm.embedding_dedup import group_similar_vectors
from ledgerloom.llm.pivots import PivotIndex
from ledgerloom.llm.queries import run_near_duplicate_vectors
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Randomly rotate each unit vector so its cosine similarity to the original is `cosine`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_vector_groups(spark, rows, index=PivotIndex()):
    vectors_df = literal_table(spark, rows, "vec_id long, embedding array<double>")
    return corpora.collect_as_dicts(
        group_similar_vectors(
            corpora.with_conflicting_columns(vectors_df, "kept"), index
        )
    )


def compute_exact_adjacency(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(4000, 64)))
    above_threshold = rotate_vectors(base[:800], 0.9501, rng)
    below_threshold = rotate_vectors(base[800:1200], 0.9499, rng)
    vectors = np.vstack([base, above_threshold, below_threshold])
    rows = sorted(
        collect_vector_groups(spark, enumerate(vectors.tolist())),
        key=lambda row: row["vec_id"],
    )
    actual = np.array([row["n_links"] for row in rows])
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_large_cluster_link_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(600, 32)))
    cluster = rotate_vectors(np.tile(base[0], (400, 1)), 0.972, rng)
    vectors = rng.permutation(
        np.vstack([base, cluster, np.tile(cluster[0], (50, 1)), 3 * base[5:9]])
    )
    adjacency = compute_exact_adjacency(vectors)
    find_root = corpora.build_component_lookup(np.argwhere(adjacency).tolist())
    expected = [
        (n, int(neighbors.sum()), find_root(n), find_root(n) == n)
        for n, neighbors in enumerate(adjacency)
    ]
    actual = collect_vector_groups(
        spark, enumerate(vectors.tolist()), PivotIndex(block_rows=100)
    )
    assert corpora.to_sorted_tuples(actual, *COLUMNS) == corpora.to_sorted_tuples(
        expected
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of candidate pairs in the posting lists of each search."""
    pair_counts = []
    original_postings = embedding_dedup._postings

    def postings_spy(vectors_df, index):
        postings_df = original_postings(vectors_df, index)
        pair_counts.append(postings_df.selectExpr("sum(count - 1) / 2").first()[0])
        return postings_df

    monkeypatch.setattr(embedding_dedup, "_postings", postings_spy)
    return pair_counts


@pytest.mark.parametrize("mean_cosine", [0.7, 0.85])
def test_anisotropic_vectors_avoid_all_pairs_comparison(
    spark, compared_pairs, mean_cosine
):
    rng = np.random.default_rng(3)
    for size in (5000, 10_000):
        base = unit(rng.normal(size=(size, 63)))
        near_duplicates = rotate_vectors(
            base[:500], 1 - 0.0499 / (1 - mean_cosine), rng
        )
        residuals = np.vstack([base, near_duplicates]) * math.sqrt(1 - mean_cosine)
        vectors = np.insert(residuals, 0, math.sqrt(mean_cosine), axis=1)
        rows = sorted(
            collect_vector_groups(spark, enumerate(vectors.tolist())),
            key=lambda row: row["vec_id"],
        )
        actual = np.array([row["n_links"] for row in rows[:1000]])
        expected = (vectors[:1000] @ vectors.T >= 0.95).sum(axis=1) - 1
        assert (actual <= expected).all()
        assert actual.sum() >= 0.9 * expected.sum()
        assert compared_pairs[-1] < 0.2 * len(vectors) ** 2 / 2
    assert compared_pairs[1] < 3 * compared_pairs[0]


def test_splitting_long_posting_lists_reduces_comparisons_with_same_result(
    spark, compared_pairs
):
    rng = np.random.default_rng(4)
    base = unit(rng.normal(size=(500, 64)))
    rows = list(
        enumerate(np.vstack([base, rotate_vectors(base[:200], 0.97, rng)]).tolist())
    )
    index_params = {
        "depth": 3,
        "lists": 2,
        "min_shared": 2,
        "recall": 0,
        "max_pivots": 30,
    }
    unsplit, split = (
        collect_vector_groups(spark, rows, PivotIndex(**index_params, block_rows=n))
        for n in (1000, 14)
    )
    assert corpora.to_sorted_tuples(split, *COLUMNS) == corpora.to_sorted_tuples(
        unsplit, *COLUMNS
    )
    assert any(row["n_links"] for row in split)
    assert compared_pairs[1] < 0.6 * compared_pairs[0]


def test_job_matches_brute_force_comparison(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = unit(rng.normal(size=(400, 64)))
    near_duplicates = rotate_vectors(base[:100], 0.99, rng)
    vectors = rng.permutation(
        np.vstack([base, near_duplicates, near_duplicates[:20]])
    ).astype(np.float32)
    adjacency = compute_exact_adjacency(vectors.astype(float))
    find_root = corpora.build_component_lookup(np.argwhere(adjacency).tolist())
    data_dir = corpora.write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    expected = [
        (n, neighbors.sum(), find_root(n), find_root(n) == n)
        for n, neighbors in enumerate(adjacency)
    ]
    assert sorted(run_near_duplicate_vectors(spark, data_dir).collect()) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1.0, 2.0]),
            (21, [1e300, 2e300]),
            (22, [1e-300, 2e-300]),
            (None, [1.0, 2.0]),
        ],
        *[(30, [0.0, 0.0, 1.0]), (31, [0.0, 0.0, 2.0]), (32, [1.0, 2.0, 0.0])],
        *[(40, [-1.0, 0.0]), (40, [-1.0, 0.0])],
    ]
    expected = [
        *((n, 0, n, True) for n in range(12)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 2, 20, False),
            (None, 0, None, True),
        ],
        *[(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)],
        *[(40, 1, 40, True), (40, 1, 40, True)],
    ]
    actual = collect_vector_groups(spark, rows)
    assert corpora.to_sorted_tuples(actual, *COLUMNS) == corpora.to_sorted_tuples(
        expected
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_empty_table(spark, tmp_path):
    result_df = run_near_duplicate_vectors(spark, corpora.write_corpus(tmp_path))
    assert result_df.dtypes == list(
        zip(COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    )
    assert result_df.collect() == []
