"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing
the labels and benchmark tables. Each consumes the full output of the previous stage, and all but
the last preserve the input columns. Extra columns pass through regardless of name, except that the
last stage overwrites any that collide with its output columns. Texts are never truncated, and
every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import drop_contaminated, find_contamination
from ledgerloom.llm.frames import apply_preserving_columns
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.minhash import (
    MinHash,
    group_near_duplicates,
    select_group_representatives,
)
from ledgerloom.llm.sentence_pieces import encode_pieces
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity
from ledgerloom.operators.barrier import with_columns_once
from ledgerloom.workspace import materialize_as_table, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop documents scoring 0.3 or more.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are scored like any text with no informative words.
    """
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).where("predicted = 0")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents whose lines are all removed.

    `n_chars`, if present, is recomputed from the new text. Null and blank texts have no lines to
    remove and are kept. For each duplicated line, the occurrence with the smallest id is kept, and
    duplicate rows are treated identically.
    """

    def dedup_and_filter(df: DataFrame) -> DataFrame:
        n_removed = F.col("n_lines_removed")
        should_keep = (n_removed == 0) | (n_removed < F.col("n_lines"))
        # A plain filter would re-evaluate the text rewrite in a second Python worker per task.
        return with_columns_once(dedup_lines(df), {"stays": should_keep}).where("stays")

    deduped_df = apply_preserving_columns(docs, dedup_and_filter)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        return deduped_df.withColumn("n_chars", F.length("text").cast(n_chars_type))
    return deduped_df


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: MinHash = MinHash()
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap of five-word shingles).

    This tolerates about one changed word in 45, or one in 18 if `settings` uses two-word shingles.
    Duplicate rows are reduced to one. Documents with no words or no id are never treated as
    duplicates and are always kept.
    """
    return apply_preserving_columns(
        docs,
        lambda df: select_group_representatives(group_near_duplicates(df, settings)),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a whole shorter item.

    The entire document is dropped because the text around a question often contains its answer.
    Null and empty texts are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: drop_contaminated(find_contamination(df, benchmark_df))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    No rows are dropped. A null text produces null token ids.
    """
    return encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokenized corpus.

    Each stage's output is written as Parquet to a new directory named after the stage, and read
    back by the next stage. The parent is `output_dir`, or a shared scratch directory by default.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
