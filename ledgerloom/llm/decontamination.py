"""Detect and remove benchmark contamination in training documents.

The benchmark's distinct normalized word n-grams are hashed and broadcast. Documents are scanned
map-side: each n-gram is looked up by its hash, a hit is verified word by word, and only hits and
counts are shuffled. A benchmark too large for one broadcast is split into shards, with one scan per
shard. Only built-in functions are used.

Many items may share a prompt, so an n-gram carries only a hash of its item id list, `owners`. The
lists are merged afterwards, once per distinct combination of hashes found in any document.
"""

from __future__ import annotations

import functools
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import (
    ROW_KEY,
    stored,
    text_key,
    with_derived_columns,
    with_lookup_columns,
)
from ledgerloom.operators.skew import join_on_used_salts

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_ASCII = "".join(map(chr, range(128)))
_NORMALIZED_ASCII = re.sub(f"[{_SEPARATORS}]", " ", _ASCII.lower())
# Per-row and per-word overhead of an n-gram in a broadcast table, excluding its text.
_ROW_BYTES, _WORD_BYTES = 96, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_words`, `item_ids` and `contaminated` to `docs`.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared with A-Z lowercased. Each item is split into n-grams of `window_words`
    words; a shorter item forms a single n-gram. A document's word is a hit if a matching n-gram
    covers it. `hit_words` holds the zero-based positions of those words, and `item_ids` the
    distinct items whose n-grams match, both sorted.

    A null or empty text has no words, in either input. Texts are never truncated. An item with a
    null id produces hits but is omitted from `item_ids`. Each document is evaluated on its own
    text, even if its id is null or duplicated. An empty benchmark matches nothing, and empty `docs`
    gives an empty result. Input columns with the same name as an output column are overwritten, and
    all others pass through.
    """
    ngrams = stored(
        _build_benchmark_ngrams(benchmark, window_words), "benchmark-windows"
    )
    text_bytes = F.octet_length(F.array_join("words", ""))
    estimated_bytes = ngrams.agg(
        F.sum(_ROW_BYTES + _WORD_BYTES * F.size("words") + text_bytes)
    ).first()[0]
    n_shards = math.ceil((estimated_bytes or 1) / max_broadcast_bytes)
    shard_id = F.pmod(F.xxhash64("words"), F.lit(n_shards))
    shard_hits = [
        stored(_find_ngram_hits(docs, ngrams.where(shard_id == n)), "hits")
        for n in range(n_shards)
    ]
    merged_hits = (
        shard_hits[0]
        if n_shards == 1
        else _merge_shard_hits(functools.reduce(DataFrame.union, shard_hits))
    )

    def build_columns(hits: Column) -> dict[str, Column]:
        n_hit = F.size(hits["hit_words"]).cast("long")
        return {
            "n_words": hits["n_words"],
            "n_hit": n_hit,
            "hit_words": hits["hit_words"],
            "item_ids": F.coalesce(hits["item_ids"], F.array()),
            "contaminated": n_hit > 0,
        }

    return with_lookup_columns(docs, _with_item_ids(merged_hits, ngrams), build_columns)


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Filter the output of `find_contamination` to documents with no hits."""
    return annotated_docs.where(~F.col("contaminated"))


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove each word flagged by `find_contamination`, and its trailing separators, from `text`.

    The rest of the text is unchanged, and a null text stays null.
    """
    leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all("text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)

    def build_columns(tokens: Column) -> dict[str, Column]:
        clean_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), "hit_words"
        )
        clean_text = F.concat(
            leading_separators,
            F.array_join(
                F.transform(clean_positions, lambda pos: F.get(tokens, pos)), ""
            ),
        )
        return {
            "text": F.when(F.col("contaminated"), clean_text).otherwise(F.col("text"))
        }

    return with_derived_columns(
        annotated_docs, F.when(F.col("contaminated"), tokens), build_columns
    )


def _split_normalized_words() -> Column:
    """Split `text` into normalized words, avoiding a regular expression, which is much slower."""
    return F.array_remove(
        F.split(F.translate("text", _ASCII, _NORMALIZED_ASCII), " "), ""
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct n-gram: its `words`, its `item_ids` and their hash, `owners`."""
    items = benchmark.select("item_id", _split_normalized_words().alias("all")).where(
        F.size("all") > 0
    )
    last_start = F.greatest(F.size("all") - window_words + 1, F.lit(1))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    words = F.slice("all", F.col("start"), window_words).alias("words")
    ngrams = starts.groupBy(words).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return ngrams.withColumn("owners", F.xxhash64("item_ids"))


def _find_ngram_hits(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Match each document against `ngrams`, returning `n_words`, `hit_words` and `hit_owners`."""
    # N-gram widths to try for each first word. Few words start a short item, so those are cheap.
    first_word_widths = ngrams.select(
        F.get("words", 0).alias("word"), F.size("words").alias("width")
    )
    hashed_ngrams = ngrams.select(
        "words", "owners", F.xxhash64("words").alias("window_hash")
    )
    word_positions = docs.select(
        "doc_id", text_key(), _split_normalized_words().alias("all")
    ).select("*", F.posexplode_outer("all").alias("start", "word"))
    doc_ngram = F.slice("all", F.col("start") + 1, F.col("width"))
    # `when` keeps the comparison out of the join key, so it only runs on hash matches.
    is_exact_match = F.when(
        F.size("words") == F.col("width"), doc_ngram == F.col("words")
    )
    is_hit = F.isnotnull("words")
    # Always keep the first word's row so that documents without hits still get a word count.
    hits = (
        word_positions.join(F.broadcast(first_word_widths.distinct()), "word", "left")
        .join(
            F.broadcast(hashed_ngrams),
            (F.xxhash64(doc_ngram) == F.col("window_hash")) & is_exact_match,
            "left",
        )
        .where(is_hit | (F.zeroifnull("start") == 0))
        .withColumn("n_words", F.zeroifnull(F.array_size("all")).cast("long"))
    )
    spans = F.collect_set(F.when(is_hit, F.struct("start", "width")))
    hit_positions = F.transform(
        spans, lambda s: F.sequence(s["start"], s["start"] + s["width"] - 1)
    )
    return hits.groupBy(*ROW_KEY, "n_words").agg(
        _sorted_union(hit_positions).alias("hit_words"),
        F.sort_array(F.collect_set("owners")).alias("hit_owners"),
    )


def _merge_shard_hits(hits: DataFrame) -> DataFrame:
    """Merge per-shard hits into one row per document."""
    array_columns = ("hit_words", "hit_owners")
    aggregates = (
        _sorted_union(F.collect_list(name)).alias(name) for name in array_columns
    )
    return hits.groupBy(*ROW_KEY, "n_words").agg(*aggregates)


def _with_item_ids(hits: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Replace `hit_owners` with the corresponding `item_ids`, or null if there are no hits."""
    keyed_hits = hits.withColumn(
        "combination", F.md5(F.col("hit_owners").cast("string"))
    )
    combination_owners = keyed_hits.select(
        "combination", F.explode("hit_owners").alias("owners")
    ).distinct()
    item_lookup = ngrams.select("owners", "item_ids").dropDuplicates(["owners"])
    items_by_combination = (
        join_on_used_salts(
            combination_owners, item_lookup, ["owners"], "combination", "inner"
        )
        .groupBy("combination")
        .agg(_sorted_union(F.collect_list("item_ids")).alias("item_ids"))
    )
    return join_on_used_salts(
        keyed_hits.drop("hit_owners"), items_by_combination, ["combination"], "doc_id"
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
