"""Jobs that run each corpus operator on the full tables of a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chat_format import format_chats, parse_formatted_chats
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.digests import sha256_of_pieces
from ledgerloom.llm.embedding_dedup import group_similar_vectors
from ledgerloom.llm.frames import stored
from ledgerloom.llm.language_id import identify_language, train_language_model
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.minhash import MinHash, group_near_duplicates
from ledgerloom.llm.prefix_trie import build_prefix_trie
from ledgerloom.llm.sentence_pieces import encode_pieces
from ledgerloom.llm.substring_dedup import (
    remove_repeated_passages,
    normalize_whitespace,
)
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.token_alignment import align_tokens, count_links
from ledgerloom.llm.token_counts import count_tokens, build_line_sections
from ledgerloom.llm.tokenizer_pair import TokenizerPair, encode_with_pair
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity
from ledgerloom.llm.url_filter import apply_url_rules

CRAWL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in the given fold. Fold assignment depends only on its id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the crawl rules."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(CRAWL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def run_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, MinHash(shingle_words=2))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    grouped = group_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def run_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_lines_removed", "text")


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids and report whether they decode to the original."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a fifth out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    predictions = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document and hash the remainder."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def run_section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per section (title line and paragraphs)."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), build_line_sections()
    )
    return counts.select("doc_id", "n_tokens", "n_unassigned", "sections")


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    joined_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens and hash the alignment groups."""
    pair = TokenizerPair.load(spark)
    encoded = encode_with_pair(read_table(spark, data_dir, "documents"), pair)
    encoded = stored(encoded.select("doc_id", "a_packed", "b_packed"), "token-ids")
    aligned = align_tokens(
        encoded, pair, count_links(encoded, pair), details=["groups"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select("doc_id", *metric_cols, digest.alias("groups_sha256"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash the parsed turns and loss text."""
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    segments = parse_formatted_chats(format_chats(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.col("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
        F.col("segment").alias("place"),
        (F.col("n_segments") == 1).alias("is_whole"),
    )
    count_cols = ["n_turns", "loss_chars", "formatted_chars", "n_tokens"]
    digests = sha256_of_pieces(
        segments, ["conv_id"], ["turns_sha256", "loss_sha256"], count_cols
    )
    return digests.select(*segments.drop("place", "is_whole").columns)


def compute_prefix_trie_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations ending there."""
    trie = build_prefix_trie(turns, conversations)
    node_key = ["conv_id", "depth"]
    joined_ids = F.array_join(F.col("ending_ids").cast("array<string>"), ",")
    segments = trie.endings.withColumns(
        {"ends_sha256": joined_ids, "place": F.get("ending_ids", 0)}
    )
    digests = sha256_of_pieces(segments, node_key, ["ends_sha256"], separator=",")
    nodes = trie.nodes.drop("tokens").join(digests, node_key, "left")
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )
