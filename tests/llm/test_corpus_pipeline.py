from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm.minhash import MinHash
from ledgerloom.llm.tables import read_table
from tests.llm import corpora
from tests.llm.test_minhash import brute_force_document_dedup

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
EXTRA_COLUMNS = (
    *corpora.CONFLICTING_COLUMNS,
    "score",
    "predicted",
    "n_lines",
    "kept",
    "n_rows",
    "contaminated",
)


@pytest.fixture
def planted(tmp_path):
    """Write a synthetic corpus with one case per filter, edge-case rows and extra columns."""
    footer = "Subscribe to our weekly letter"
    question = corpora.generate_text(77, 15)
    rows = [
        (n, f"{corpora.generate_text(n, 120)}\n{footer}{'!' * (n % 2)}")
        for n in range(30)
    ]
    rows += [
        (n, f"vile vile vile {corpora.generate_text(n, 30)}") for n in range(30, 40)
    ]
    rows += [
        (40, rows[1][1]),
        (41, f"{corpora.generate_text(2, 120)} and more"),
        (42, f"{corpora.generate_text(42, 50)} {question.upper()}"),
        *corpora.make_edge_case_documents(),
    ]
    data_dir = corpora.write_corpus(
        tmp_path,
        documents=rows,
        labels=[(n, 1, int(n >= 30)) for n in range(38)],
        benchmark=[(1, question)],
    )
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    for name in EXTRA_COLUMNS:
        docs = docs.append_column(name, [["mine"] * len(docs)])
    pq.write_table(docs, f"{data_dir}/documents.parquet")
    return data_dir


def test_each_stage_drops_expected_documents(spark, planted, out):
    tokenized = corpus_pipeline.run(spark, planted, out).collect()
    stage_dfs = [read_table(spark, planted, "documents")]
    stage_dfs += [spark.read.parquet(f"{out}/{name}") for name in STAGE_NAMES]
    ids_by_stage = [{row.doc_id for row in df.collect()} for df in stage_dfs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(30, 40)), {40, 2**62}, {41}, {42}, set()]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert [row.doc_id for row in tokenized if "Subscribe" in (row.text or "")] == [0]
    assert [row.doc_id for row in tokenized].count(906) == 1
    assert all(row.round_trip for row in tokenized)
    assert all(
        row.n_chars == len(row.text) for row in tokenized if row.text is not None
    )
    assert {row[name] for row in tokenized for name in EXTRA_COLUMNS} == {"mine"}


def test_minhash_drops_near_duplicates_missed_by_line_dedup(spark):
    def make_text(seed, words_per_line, suffix):
        lines = (corpora.generate_text(10 * seed + n, words_per_line) for n in range(4))
        return "\n".join(f"{line} {suffix}" for line in lines)

    specs = [*[(n, 80) for n in range(5)], *[(n, 25) for n in range(5, 10)]]
    rows = list(
        enumerate(
            make_text(*spec, suffix) for suffix in ("first", "copy") for spec in specs
        )
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, corpora.documents(spark, rows), ""
    )
    assert sorted(deduped_df.collect()) == rows
    for shingle_size, n_dropped in ((5, 5), (2, 10)):
        docs_df = corpora.documents(spark, rows)
        minhash = MinHash(shingle_words=shingle_size)
        kept_rows = corpus_pipeline.drop_near_duplicates(
            spark, docs_df, "", minhash
        ).collect()
        expected = {
            doc_id
            for doc_id, *_, is_kept in brute_force_document_dedup(rows, shingle_size)
            if is_kept
        }
        assert {row.doc_id for row in kept_rows} == expected
        assert len(expected) == len(rows) - n_dropped


def test_line_dedup_drops_emptied_documents_with_single_udf_evaluation(spark):
    rows = [
        (1, "first line"),
        (2, "first line"),
        (3, "first line\nanother one"),
        (4, None),
    ]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, corpora.documents(spark, rows), ""
    )
    assert corpora.get_executed_plan(deduped_df).count("ArrowEvalPython") == 1
    assert sorted(deduped_df.collect()) == [
        (1, "first line"),
        (3, "another one"),
        (4, None),
    ]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpora.write_corpus(tmp_path)).collect() == []
