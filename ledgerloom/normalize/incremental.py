"""Incrementally update normalized facts by parsing only the documents that changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.documents import LANDING_ORDER, get_latest_landings, with_ticker
from ledgerloom.ingest.roster import prepare_roster
from ledgerloom.model import FACT_KEY
from ledgerloom.normalize.resolution import AnnualScope
from ledgerloom.normalize.statements import (
    NORMALIZED_SCHEMA,
    normalize_documents,
    explode_statement_facts,
)
from ledgerloom.operators.narrowing import filter_by_ids
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import materialize, new_scratch_path


def normalized_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the normalized table: one row per company, with its facts and their source landing.

    A corrupt document is stored with null facts so that an older document cannot overwrite it.
    """
    path = f"{output_dir}/normalized"
    return ParquetTable(spark, path, NORMALIZED_SCHEMA, ["ticker"], by_filer=True)


def find_newer_landings(
    table: ParquetTable, landings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each company's latest landing if newer than the stored one. No payload is read."""
    stored = table.read_for_update().select(
        "ticker", F.struct(*LANDING_ORDER).alias("stored")
    )
    return (
        get_latest_landings(landings, companies)
        .join(stored, "ticker", "left")
        .where(F.isnull("stored") | (F.struct(*LANDING_ORDER) > F.col("stored")))
    )


def normalize_changes(
    table: ParquetTable,
    landings: DataFrame,
    companies: DataFrame,
    tag_map: TagMap,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Upsert the facts of companies that have a landing newer than the stored one.

    Returns the rows written. Changing the tag map or scope requires a full refresh instead.
    """
    newer_landings = find_newer_landings(table, landings, companies)
    documents = with_ticker(
        filter_by_ids(landings, newer_landings.select("landing_id"))
    )
    # Deduplicate because a stream may deliver the same landing twice in one batch.
    return table.merge(
        normalize_documents(documents, tag_map, scope).dropDuplicates(["ticker"])
    )


def diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the changed fact keys, with the `action` and the old and new values and tags."""

    def prefix_columns(facts: DataFrame, prefix: str) -> DataFrame:
        fields = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("value", "source_tag")
        ]
        return facts.select(*FACT_KEY, *fields)

    action = (
        F.when(F.isnull("old_source_tag"), "inserted")
        .when(F.isnull("new_source_tag"), "deleted")
        .otherwise("updated")
    )
    is_unchanged = F.equal_null("old_value", "new_value") & F.equal_null(
        "old_source_tag", "new_source_tag"
    )
    changes = (
        prefix_columns(old_facts, "old")
        .join(prefix_columns(new_facts, "new"), FACT_KEY, "full")
        .where(~is_unchanged)
    )
    diff_columns = ["old_value", "old_source_tag", "new_value", "new_source_tag"]
    return changes.select(*FACT_KEY, action.alias("action"), *diff_columns)


def run_incremental_normalization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Load landings before `since`, apply the rest incrementally, and return the changed facts."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "normalize")
    companies = prepare_roster(tables.roster, output_dir)
    table = normalized_table(spark, output_dir)
    initial_landings = tables.landings.where(F.col("landed_at") < since)
    normalize_changes(table, initial_landings, companies, tables.tag_map)
    newer_landings = find_newer_landings(table, tables.landings, companies)
    previous_rows = materialize(
        table.read().join(newer_landings, "ticker", "left_semi")
    )
    upserted_rows = normalize_changes(table, tables.landings, companies, tables.tag_map)
    return diff_facts(
        explode_statement_facts(previous_rows), explode_statement_facts(upserted_rows)
    )
