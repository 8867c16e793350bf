"""Upsert into warehouse tables, rewriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import FACT_COLUMNS, FACT_KEY
from ledgerloom.sources.outputs import quarantine
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.admission import validate_companies, validate_statement_rows
from ledgerloom.warehouse.lasting_names import LastingNames
from ledgerloom.workspace import new_scratch_path

_UNCHANGED = "unchanged"
_HISTORY_SCHEMA = "ticker string, version int, company_name string, subsector string, is_current boolean"


def _with_action(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `action`, marking each fact as inserted, updated or unchanged relative to `existing`."""
    tracked_values = F.struct("value", "source_tag")
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.equal_null("old", tracked_values), _UNCHANGED)
        .otherwise("updated")
    )
    joined = facts.join(
        existing.select(*FACT_KEY, tracked_values.alias("old")), FACT_KEY, "left"
    )
    return joined.select(*FACT_COLUMNS, action.alias("action"))


def merge_facts(table: ParquetTable, incoming: DataFrame) -> DataFrame:
    """Upsert facts with unique keys. Returns the inserted and updated rows with their `action`."""
    classified = _with_action(incoming, table.read_for_update(near=incoming))
    return table.merge(classified.where(F.col("action") != _UNCHANGED))


def get_company_history_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the SCD Type 2 table of company names and subsectors. Versions start at 1."""
    path = f"{output_dir}/dim_company_history"
    return ParquetTable(
        spark, path, _HISTORY_SCHEMA, ["ticker", "version"], by_filer=True
    )


def merge_companies(history: ParquetTable, incoming: DataFrame) -> None:
    """Insert a version per new or changed company, expiring the previous one in the same write."""
    tracked_values = F.struct("company_name", "subsector")
    existing = history.read_for_update()
    current = existing.where("is_current").select(
        "ticker", "version", tracked_values.alias("old")
    )
    changed = incoming.join(current, "ticker", "left").where(
        ~F.equal_null("old", tracked_values)
    )
    new_version = F.struct(
        (F.coalesce("version", F.lit(0)) + 1).alias("version"),
        "company_name",
        "subsector",
        F.lit(True).alias("is_current"),
    )
    expired_version = F.struct(
        "version", "old.company_name", "old.subsector", F.lit(False).alias("is_current")
    )
    versions = changed.select("ticker", F.inline(F.array(new_version, expired_version)))
    history.merge(versions.where(F.isnotnull("version")))


def run_merge_statement_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid statement row per key into a copy of the fact table.

    An existing copy in the output directory is reused, preserving earlier merges. Returns the full
    merged table, with each row's `action` relative to the input fact table.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "merge")
    facts = Warehouse(spark, output_dir).facts
    facts.start_from(tables.facts)
    validation = validate_statement_rows(
        tables.statement_rows, tables.companies, tables.tag_map, "last"
    )
    quarantine(validation.rejected, output_dir, "facts")
    merge_facts(facts, validation.accepted)
    LastingNames(spark, output_dir).follow(facts)
    return _with_action(facts.read(), tables.facts)


def run_merge_dim_company(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the roster into the company dimension, keeping previous versions (SCD Type 2).

    The history table is seeded from `dim_company` unless it already exists in the output directory.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "merge")
    history = get_company_history_table(spark, output_dir)
    history.start_from(
        tables.companies.withColumns({"version": F.lit(1), "is_current": F.lit(True)})
    )
    companies = validate_companies(tables.roster)
    quarantine(companies.rejected, output_dir, "roster")
    merge_companies(history, companies.accepted)
    return history.read()
