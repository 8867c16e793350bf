"""DataFrame helpers for corpus operators: stage intermediate tables and join results to inputs."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.workspace import materialize_as_table, new_scratch_path

# Identifies a row even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_key")

# Join hint for a narrow table that grows with the corpus: avoids broadcasting it or sorting text.
SHUFFLE_HASH_HINT = "shuffle_hash"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 << 20
_SAMPLE_MARGIN = 100

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]

# Per-session stack of previous shuffle cleanup settings, with one entry per in-progress write.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def get_staging_dir_name(spark: SparkSession) -> str:
    """Return the subdirectory of shared storage that holds this application's intermediate tables.

    Results are read lazily from these tables, so delete it only after the application has ended.
    """
    return f"work-{spark.sparkContext.applicationId}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared storage and read them back to truncate their lineage.

    Spark is configured to delete the step's shuffle files as soon as the table is written, so peak
    disk usage is that of the job's largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        return materialize_as_table(
            rows, new_scratch_path(spark, f"{get_staging_dir_name(spark)}/{purpose}")
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup; the last thread to exit restores the session's setting."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held in memory, all outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest hashes of the unique column `key`.

    Pre-filters to about twice that many rows, so that each task does not emit `size` rows itself.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (2 * size + _SAMPLE_MARGIN) / max(rows.count(), 1)
    return (
        rows.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def sanitize_text() -> Column:
    """Make `text` safe to pass to Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def _get_temp_column_name(rows: DataFrame) -> str:
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for n in itertools.count() if (name := f"_work{n}") not in existing_names
    )


def with_derived_columns(
    rows: DataFrame, expr: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Evaluate an expensive `expr` once per row and add the columns `build_columns` derives."""
    temp_column = _get_temp_column_name(rows)
    return (
        rows.withColumn(temp_column, expr)
        .withColumns(dict(build_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def extract_fields(*names: str) -> ColumnsBuilder:
    """Return a builder that extracts the named struct fields as columns of the same name."""
    return lambda struct: {name: struct[name] for name in names}


def with_lookup_columns(
    rows: DataFrame,
    lookup: DataFrame,
    build_columns: ColumnsBuilder,
    transform_match: Callable[[Column], Column] = lambda match: match,
    key: Mapping[str, Column] | None = None,
    strategy: str = SHUFFLE_HASH_HINT,
) -> DataFrame:
    """Left join `rows` to `lookup` and add columns derived from the matching row.

    `lookup` must have at most one row per join `key`, which defaults to `ROW_KEY`. The match is
    passed to `transform_match` as a struct (null if unmatched), and the result to `build_columns`.
    If `lookup` is as large as the texts, use the `merge` join `strategy`, which can spill to disk.
    """
    key = key or {"doc_id": F.col("doc_id"), "text_key": text_key()}
    # A separate key column lets Spark prune `text` before the shuffle if the caller doesn't use it.
    key_column = _get_temp_column_name(rows)
    keyed_rows = rows.withColumn(
        key_column, F.struct(*(column.alias(field) for field, column in key.items()))
    )
    match_column = _get_temp_column_name(keyed_rows)
    join_condition = [
        F.col(key_column)[field].eqNullSafe(F.col(match_column)[field]) for field in key
    ]
    joined = keyed_rows.join(
        lookup.select(F.struct("*").alias(match_column)).hint(strategy),
        join_condition,
        "left",
    )
    return with_derived_columns(
        joined, transform_match(F.col(match_column)), build_columns
    ).drop(key_column, match_column)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, which may drop rows or modify `text`, preserving all other columns."""
    result = transform(
        docs.select(
            "doc_id", "text", F.struct(*_get_passthrough_columns(docs)).alias("others")
        )
    )
    return result.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _get_passthrough_columns(docs: DataFrame) -> list[str]:
    return [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
