from __future__ import annotations

import random

import pytest

from ledgerloom.llm import line_dedup
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.queries import run_deduplicated_lines
from tests.llm import corpora

COLUMNS = ("doc_id", "text", "n_lines", "n_lines_removed")


def is_within_edit_distance(left, right, max_edits):
    if left == right or not max_edits:
        return left == right
    if left[:1] == right[:1]:
        return is_within_edit_distance(left[1:], right[1:], max_edits)
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def brute_force_line_dedup(texts, max_edits, min_chars):
    seen, result = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            edit_limits = (
                max_edits * (min(len(line), len(seen_line)) >= min_chars)
                for seen_line in seen
            )
            if not line or not any(
                is_within_edit_distance(line, *candidate)
                for candidate in zip(seen, edit_limits)
            ):
                retained_lines.append(line)
            seen.append(line)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                sum(map(bool, lines)),
                len(lines) - len(retained_lines),
            )
        )
    return corpora.to_sorted_tuples(result)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abé🙂", k=rng.randint(0, 8))) for _ in range(600)]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, 600, 6)]
    result_df = dedup_lines(
        corpora.documents(spark, enumerate(texts)), max_edits, min_near_chars=4
    )
    assert corpora.to_sorted_tuples(
        corpora.collect_as_dicts(result_df), *COLUMNS
    ) == brute_force_line_dedup(texts, max_edits, 4)


def test_job_removes_near_duplicate_lines_of_any_length(spark, tmp_path):
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcé", k=rng.randint(0, 30))) for _ in range(200)]
    lines += [f"{line[:i]}x{line[i + i % 2 :]}" for i, line in enumerate(lines[:30])]
    texts = ["\n".join(rng.sample(lines, 4)) for _ in range(80)]
    corpus_dir = corpora.write_corpus(tmp_path, documents=enumerate(texts))
    result_df = run_deduplicated_lines(spark, corpus_dir)
    assert corpora.to_sorted_tuples(
        corpora.collect_as_dicts(result_df), *COLUMNS
    ) == brute_force_line_dedup(texts, 1, 1)


def test_handles_near_duplicate_short_and_blank_lines(spark):
    notice = "Copyright 2023 by Example Ltd"
    long_line = corpora.generate_text(1, 20_000)
    transposed = notice.replace("23", "32")
    rows = [
        (1, f"{notice}\n\nStep 1\n{long_line}\n{notice}"),
        (2, f"{notice}.\n\nStep 2\nStep 1\n{transposed}\n \n{long_line[:-1]}"),
        (3, notice.replace("3", "4")),
    ]
    docs = corpora.documents(spark, rows)
    assert dedup_lines(docs).where("doc_id = 2").first() == (
        2,
        f"\n{transposed}\n ",
        5,
        4,
    )
    assert corpora.to_sorted_tuples(dedup_lines(docs, min_near_chars=20).collect()) == [
        (1, f"{notice}\n\nStep 1\n{long_line}", 4, 1),
        (2, f"\nStep 2\n{transposed}\n ", 5, 3),
        (3, "", 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    rows = corpora.make_edge_case_documents()
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "n_lines")
    actual = corpora.collect_as_dicts(dedup_lines(docs))
    expected = [
        (
            (doc_id, "", 1, 1)
            if doc_id == 2**62
            else (doc_id, text, int(bool((text or "").strip())), 0)
        )
        for doc_id, text in rows
    ]
    assert corpora.to_sorted_tuples(actual, *COLUMNS) == corpora.to_sorted_tuples(
        expected
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_empty_table(spark):
    assert dedup_lines(corpora.documents(spark, [])).collect() == []


def test_no_lines_or_variants_are_broadcast(spark, monkeypatch):
    intermediate_dfs = []
    original_stored = line_dedup.stored

    def spy_stored(df, purpose):
        intermediate_dfs.append(df)
        return original_stored(df, purpose)

    monkeypatch.setattr(line_dedup, "stored", spy_stored)
    result_df = dedup_lines(
        spark.range(10).selectExpr("id AS doc_id", "'page ' || id AS text")
    )
    assert sorted(row.n_lines_removed for row in result_df.collect()) == [0] + [1] * 9
    for df in [*intermediate_dfs, result_df]:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
