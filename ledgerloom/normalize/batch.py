"""Batch normalization: writes statement CSVs, a list of skipped companies and a run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import percentage
from ledgerloom.functions.provenance import is_computed, is_direct, is_missing
from ledgerloom.ingest.documents import PARSED, get_latest_documents, with_ticker
from ledgerloom.ingest.landing import (
    get_company_outcomes,
    count_or_list_members,
    write_failures,
)
from ledgerloom.ingest.roster import prepare_roster
from ledgerloom.model import FiscalYears
from ledgerloom.normalize.resolution import AnnualScope
from ledgerloom.normalize.statements import normalize_documents, explode_statement_facts
from ledgerloom.sources.csv_files import statement_folders, write_statements
from ledgerloom.sources.document_files import read_bundles, write_bundles
from ledgerloom.sources.outputs import write_summary
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize, new_scratch_path, run_concurrently


def normalization_summary(
    outcomes: DataFrame, years: FiscalYears, by_name: bool
) -> DataFrame:
    """Return a single-row run summary with value counts by provenance and the skipped companies.

    `outcomes` has one row per roster company, with its document's `status` and `facts`.
    """
    exploded = outcomes.select(
        "ticker",
        "status",
        F.posexplode_outer("facts.source_tag").alias("place", "source_tag"),
    )
    skipped_ticker = F.when(F.col("status") != PARSED, F.col("ticker"))
    counts = exploded.agg(
        *years.as_columns(),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("total_companies"),
        count_or_list_members("companies_skipped", skipped_ticker, by_name),
        F.count("place").alias("total_values_attempted"),
        F.count_if(is_direct()).alias("resolved_directly"),
        F.count_if(is_computed()).alias("resolved_via_fallback"),
        F.count_if(is_missing()).alias("missing"),
    )
    return counts.withColumn(
        "missing_rate_pct", percentage("missing", "total_values_attempted")
    )


def write_run_outputs(
    normalized: DataFrame,
    companies: DataFrame,
    years: FiscalYears,
    output_dir: str,
    by_name: bool = False,
) -> DataFrame:
    """Write the statements, the skipped companies and the summary, and return the summary.

    `normalized` is read several times, so it should be stored or materialized.
    """
    outcomes = get_company_outcomes(companies, normalized)
    *_, summary = run_concurrently(
        normalized.sparkSession,
        lambda: write_statements(explode_statement_facts(normalized), output_dir),
        lambda: write_failures(outcomes, output_dir, "skipped_companies"),
        lambda: materialize(normalization_summary(outcomes, years, by_name)),
    )
    path_columns = [
        F.lit(path).alias(name) for name, path in statement_folders(output_dir).items()
    ]
    summary_with_paths = summary.withColumn("output_files", F.struct(*path_columns))
    write_summary(summary_with_paths, output_dir, "normalization_summary")
    return summary


def run_normalize_financials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: FiscalYears = FiscalYears(),
) -> DataFrame:
    """Normalize the roster companies' documents into annual statements.

    The latest documents are first snapshotted to the output directory and read from there. This
    records the run's exact inputs even while newer downloads keep landing.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "normalize")
    companies = prepare_roster(tables.roster, output_dir)
    write_bundles(get_latest_documents(tables.landings, companies), output_dir)
    documents = with_ticker(read_bundles(spark, output_dir))
    normalized = materialize(
        normalize_documents(documents, tables.tag_map, AnnualScope(years))
    )
    write_run_outputs(normalized, companies, years, output_dir)
    return explode_statement_facts(normalized)


def run_normalization_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: FiscalYears = FiscalYears(),
) -> DataFrame:
    """Normalize directly from the landing table and report statement completeness."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "normalize")
    companies = prepare_roster(tables.roster, output_dir)
    documents = get_latest_documents(tables.landings, companies)
    normalized = materialize(
        normalize_documents(documents, tables.tag_map, AnnualScope(years))
    )
    return write_run_outputs(normalized, companies, years, output_dir, by_name=True)
