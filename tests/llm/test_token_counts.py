from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.queries import run_section_token_counts
from ledgerloom.llm.token_counts import (
    count_tokens,
    concat_fields_with_sections,
    build_line_sections,
)
from ledgerloom.llm.vocabularies import read_vocabulary
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora

SECTIONED_TEXT_SCHEMA = (
    "text string, parts array<struct<name: string, start: int, length: int>>"
)


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes each token's character span.

    Uses an independent tokenizer implementation with the same vocabulary.
    """
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: [range(*span) for span in tokenizer.encode(text or "").offsets]


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_section_counts_match_brute_force(spark, spans_of, rule):
    rng = random.Random(1)
    words = [
        "understanding",
        "the",
        "naïve",
        "梦",
        "🙂",
        "\n\n",
        "<|endoftext|>",
        "1999",
    ]
    rows = [
        (
            " ".join(rng.choices(words, k=12)),
            [("part", rng.randint(0, 70), rng.randint(0, 25)) for _ in range(4)],
        )
        for _ in range(100)
    ]
    counts_df = count_tokens(
        literal_table(spark, rows, SECTIONED_TEXT_SCHEMA), F.col("parts"), rule
    )
    for row in counts_df.collect():
        spans = spans_of(row.text)
        anchor_offsets = [
            s[{"first": 0, "middle": (len(s) - 1) // 2, "last": -1}[rule]]
            for s in spans
        ]
        section_offsets = [
            set(range(part.start, part.start + part.length)) for part in row.parts
        ]
        assert row.n_tokens == len(spans)
        assert row.n_unassigned == sum(
            anchor not in set().union(*section_offsets) for anchor in anchor_offsets
        )
        for offsets, section in zip(section_offsets, row.sections, strict=True):
            assert section.n_tokens == sum(
                anchor in offsets for anchor in anchor_offsets
            )
            assert section.n_crossing == sum(
                0 < len(offsets & set(s)) < len(s) for s in spans
            )


def test_token_spanning_two_fields_is_assigned_to_first_on_tie(spark):
    text, sections = concat_fields_with_sections(["head", "note", "tail"], separator="")
    docs = literal_table(
        spark, [("th", None, "at is")], "head string, note string, tail string"
    )
    row = count_tokens(docs.withColumn("text", text), sections).first()
    assert row.sections == [
        ("head", 0, 2, 1, 1),
        ("note", 2, 0, 0, 0),
        ("tail", 2, 5, 1, 1),
    ]


def test_null_sections(spark):
    rows = [("a b", None), ("a b c", [None, (None, 1, None)])]
    counts_df = count_tokens(
        literal_table(spark, rows, SECTIONED_TEXT_SCHEMA), F.col("parts")
    )
    actual = corpora.to_sorted_tuples(
        counts_df.select("n_tokens", "n_unassigned", "sections").collect()
    )
    assert actual == [(2, 2, []), (3, 1, [(None, 1, 4, 2, 0)])]


def test_section_counts_sum_to_total_for_edge_case_rows(spark, spans_of):
    rows = [
        *corpora.make_edge_case_documents(),
        (1, "a" + " " * 1_100_000 + "b"),
        (2, "ab" * 100_000),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "sections")
    actual = corpora.collect_as_dicts(count_tokens(docs, build_line_sections()))
    assert corpora.to_sorted_tuples(
        actual, "doc_id", "text"
    ) == corpora.to_sorted_tuples(rows)
    corpora.assert_conflicting_columns_preserved(actual)
    for row in actual:
        n_section_tokens = sum(section["n_tokens"] for section in row["sections"])
        assert row["n_tokens"] == n_section_tokens == len(spans_of(row["text"]))


def test_job_counts_tokens_per_line_without_shuffle(spark, tmp_path):
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=[(1, "A title\nIts body is here")]
    )
    counts_df = run_section_token_counts(spark, corpus_dir)
    assert counts_df.collect() == [
        (1, 7, 0, [("title", 0, 8, 3, 0), ("paragraph", 8, 16, 4, 0)])
    ]
    assert "Exchange" not in corpora.get_executed_plan(counts_df)


def test_handles_empty_table_and_rejects_unknown_rule(spark):
    assert (
        count_tokens(corpora.documents(spark, []), build_line_sections()).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count_tokens(corpora.documents(spark, []), build_line_sections(), "largest")
