from __future__ import annotations

import random
import re

import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from ledgerloom.llm.queries import run_benchmark_contamination
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora

COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, ngram_size):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in range(1, ngram_size + 1):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids), bool(
            hit_positions
        )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 4_000])
def test_matches_brute_force_ngram_search(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = [
        (n, corpora.generate_text(n, rng.randint(2, 9), 7).upper()) for n in range(20)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "One!"),
        (None, corpora.generate_text(906, 5)),
        items[0],
    ]
    rows = [
        (n, corpora.generate_text(100 + n, rng.randint(0, 40), 7)) for n in range(100)
    ]
    rows += corpora.make_edge_case_documents()
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "n_hit", "contaminated"
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), 4, max_broadcast_bytes
    )
    expected = corpora.to_sorted_tuples(brute_force_contamination(rows, items, 4))
    assert (
        corpora.to_sorted_tuples(corpora.collect_as_dicts(result_df), *COLUMNS)
        == expected
    )
    corpora.assert_conflicting_columns_preserved(corpora.collect_as_dicts(result_df))


def test_shared_prompt_ngrams_are_deduplicated_before_broadcast(spark):
    prompt = corpora.generate_text(0, 12)
    items = [(n, f"{prompt} question{n}") for n in range(300)]
    rows = [
        (n, f"{prompt} question{n % 3 - 1} {corpora.generate_text(n, 5)}")
        for n in range(1, 100)
    ]
    assert (
        decontamination._build_benchmark_ngrams(benchmark(spark, items), 10).count()
        == 3 + 300
    )
    result_df = find_contamination(
        corpora.documents(spark, rows), benchmark(spark, items)
    )
    expected = corpora.to_sorted_tuples(brute_force_contamination(rows, items, 10))
    assert (
        corpora.to_sorted_tuples(corpora.collect_as_dicts(result_df), *COLUMNS)
        == expected
    )
    assert "Python" not in corpora.get_executed_plan(result_df)


def test_removes_contaminated_spans_or_documents(spark):
    long_text = corpora.generate_text(1, 100_000)
    rows = [
        (1, "- Intro.\nWHAT is  é_b? Outro, what is"),
        (2, "what is É b"),
        (3, None),
        (4, f"{long_text} what is é b"),
    ]
    benchmark_df = benchmark(spark, [(1, "What is é b")])
    flagged_df = find_contamination(corpora.documents(spark, rows), benchmark_df)
    cleaned_df = remove_contaminated_spans(flagged_df).select("doc_id", "text")
    expected = [(1, "- Intro.\nOutro, what is"), *rows[1:3], (4, f"{long_text} ")]
    assert corpora.to_sorted_tuples(cleaned_df.collect()) == expected
    assert sorted(row.doc_id for row in drop_contaminated(flagged_df).collect()) == [
        2,
        3,
    ]
    assert "Python" not in corpora.get_executed_plan(cleaned_df)


def test_empty_tables(spark):
    docs_df = corpora.documents(spark, [(1, "a b")])
    benchmark_df = benchmark(spark, [(1, "a")])
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, "a b", 2, 0, [], [], False)
    ]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_sample_and_edge_case_documents_match_reference_sql(spark, small_dir, tmp_path):
    items = [
        (10, corpora.generate_text(906, 12)),
        (9, corpora.generate_text(906, 3)),
        (8, "ONE"),
        (7, None),
    ]
    edge_case_dir = corpora.write_corpus(
        tmp_path, documents=corpora.make_edge_case_documents(), benchmark=items
    )
    for data_dir in (small_dir, edge_case_dir):
        result_df = run_benchmark_contamination(spark, data_dir)
        corpora.assert_matches_sql(result_df, "benchmark_contamination", data_dir)
