from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.queries import run_token_alignment
from ledgerloom.llm.sentence_pieces import DEFAULT_MODEL
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.token_alignment import (
    align_tokens,
    count_links,
    galloping_search,
    align_token_offsets,
)
from ledgerloom.llm.tokenizer_pair import (
    DEFAULT_BYTE_BPE,
    TokenizerPair,
    encode_with_pair,
)
from ledgerloom.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tests.llm import corpora

METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair.load(spark)


@pytest.fixture(scope="module")
def byte_by_byte():
    """Return a reference aligner built on the upstream tokenizer libraries.

    The aligner returns both token ID lists and the index pairs of tokens that share a byte.
    """
    tokenizer_a = Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_BYTE_BPE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_proto=read_vocabulary(None, DEFAULT_MODEL)
    )

    def count_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return 1 if tokenizer_b.is_byte(token_id) else len(piece.encode())

    def align(text):
        if not text or tokenizer_b.decode(tokenizer_b.encode(text)) != text:
            return [], [], []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        a_byte_to_token = [i for i, token in enumerate(encoded.tokens) for _ in token]
        b_byte_to_token = [
            i for i, id_ in enumerate(b_ids) for _ in range(count_piece_bytes(id_))
        ]
        return (
            encoded.ids,
            b_ids,
            sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True))),
        )

    return align


def expected_rows(rows, align):
    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter((a[i], b[j]) for _, a, b, links in aligned for i, j in links)
    max_counts = {
        b_id: count
        for (_, b_id), count in sorted(counts.items(), key=lambda item: item[1])
    }
    for doc_id, a, b, links in aligned:
        groups = []
        for (prev_i, prev_j), (i, j) in itertools.pairwise([(-1, -1), *links]):
            if i != prev_i and j != prev_j:
                groups.append(([], []))
            groups[-1][0].extend([str(a[i])] * (i != prev_i))
            groups[-1][1].extend([str(b[j])] * (j != prev_j))
        serialized = ";".join("|".join(map(",".join, group)) for group in groups)
        n_best = sum(counts[a[i], b[j]] == max_counts[b[j]] for i, j in links)
        count_sum = sum(counts[a[i], b[j]] for i, j in links)
        sizes = len(a), len(b), len(groups), len(links)
        yield doc_id, *sizes, n_best, count_sum, serialized and corpora.sha256(
            serialized
        )


def make_edge_case_rows():
    rng = random.Random(1)
    fragments = ["the", " ", "  ", "\n", "naïve", "梦", "🙂", "1999", "'s"]
    fragments += ["<|endoftext|>", "<s>", "<0x41>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 30)))) for n in range(200)
    ]
    return [*rows, (200, "a ▁ b"), (201, " "), *corpora.make_edge_case_documents()]


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 1), (1, 5000), (64, 65), (700, 900), (3000, 40)]
)
def test_galloping_search_matches_searchsorted(sizes):
    rng = np.random.default_rng(1)
    a, b = (
        np.sort(np.append(rng.choice(6000, n, False)[1:] + 1, 7000)[:n]) for n in sizes
    )
    assert (galloping_search(a, b) == np.searchsorted(b, a)).all()
    alignment = align_token_offsets(a, b)
    assert (
        a[alignment.a_cuts - 1].tolist()
        == b[alignment.b_cuts - 1].tolist()
        == sorted({*a} & {*b})
    )
    byte_to_token = (
        np.searchsorted(ends, np.arange(a.max(initial=0)), "right") for ends in (a, b)
    )
    assert list(zip(alignment.a_links, alignment.b_links)) == sorted(
        set(zip(*byte_to_token))
    )


def test_job_matches_byte_level_reference(spark, tiny_dir, tmp_path, byte_by_byte):
    for corpus_dir in (
        tiny_dir,
        corpora.write_corpus(tmp_path, documents=make_edge_case_rows()),
    ):
        rows = (
            read_table(spark, corpus_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
        result_df = run_token_alignment(spark, corpus_dir)
        assert dict(result_df.dtypes) == dict.fromkeys(METRIC_COLUMNS, "bigint") | {
            "groups_sha256": "string"
        }
        expected = corpora.to_sorted_tuples(expected_rows(rows, byte_by_byte))
        assert corpora.to_sorted_tuples(result_df.collect()) == expected


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0])
def test_ranges_and_scores_match_reference_with_broadcast_or_join(
    spark, pair, byte_by_byte, max_broadcast_pairs
):
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, make_edge_case_rows()), "a_ids", "n_best", "a_id"
    )
    encoded_df = encode_with_pair(docs, pair)
    counts = count_links(encoded_df, pair)
    aligned_df = align_tokens(
        encoded_df, pair, counts, max_broadcast_pairs=max_broadcast_pairs
    )
    actual = corpora.collect_as_dicts(aligned_df)
    expected = (row[:-1] for row in expected_rows(make_edge_case_rows(), byte_by_byte))
    assert corpora.to_sorted_tuples(
        actual, *METRIC_COLUMNS
    ) == corpora.to_sorted_tuples(expected)
    corpora.assert_conflicting_columns_preserved(actual)
    for row in actual:
        ranges = enumerate(map(range, row["b_from"], row["b_to"]))
        links = [(i, j) for i, b_indices in ranges for j in b_indices]
        assert (row["a_ids"], row["b_ids"], links) == byte_by_byte(row["text"])


def test_scores_unseen_text_with_precomputed_link_counts(spark, pair):
    train_df, unseen_df = (
        encode_with_pair(corpora.documents(spark, [(1, text)]), pair)
        for text in ("a a a", "a dog")
    )
    row = align_tokens(unseen_df, pair, count_links(train_df, pair)).first()
    assert (row.n_links, row.n_best, row.count_sum) == (2, 1, 3)


def test_rejects_non_byte_level_tokenizer(spark, pair):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(
            spark, os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_tokens(spark, tmp_path, rows):
    actual = run_token_alignment(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sorted(actual) == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
