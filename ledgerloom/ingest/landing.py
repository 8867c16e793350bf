"""Load downloaded documents into a raw table and report each roster company's ingestion status."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.documents import (
    ABSENT,
    CORRUPT,
    PARSED,
    get_latest_documents,
    with_status,
)
from ledgerloom.ingest.roster import prepare_roster
from ledgerloom.model import FiscalYears
from ledgerloom.sources.outputs import write_summary, write_table
from ledgerloom.sources.parquet_table import ParquetTable, overwrite_tables_by_value
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize, new_scratch_path

_DOCUMENT_SCHEMA = f"ticker string, {SCHEMAS['raw_documents']}"


def get_raw_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the table that stores each company's latest document, unmodified, if it is valid."""
    return ParquetTable(
        spark, f"{output_dir}/raw_documents", _DOCUMENT_SCHEMA, ["ticker"]
    )


def _get_tables_by_status(
    spark: SparkSession, output_dir: str
) -> dict[str, ParquetTable]:
    quarantine_path = f"{output_dir}/quarantine/corrupt_documents"
    return {
        PARSED: get_raw_table(spark, output_dir),
        CORRUPT: ParquetTable(spark, quarantine_path, _DOCUMENT_SCHEMA, ["ticker"]),
    }


def read_landed_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the union of the raw and quarantine tables, with a `status` column."""
    parsed, corrupt = (
        table.read().withColumn("status", F.lit(status))
        for status, table in _get_tables_by_status(spark, output_dir).items()
    )
    return parsed.unionByName(corrupt)


def land_documents(
    landings: DataFrame, companies: DataFrame, output_dir: str
) -> DataFrame:
    """Store the companies' valid documents, quarantine the corrupt ones and read both back.

    Both tables are written in a single pass over the payloads.
    """
    spark = landings.sparkSession
    paths = {
        status: table.path
        for status, table in _get_tables_by_status(spark, output_dir).items()
    }
    overwrite_tables_by_value(
        with_status(get_latest_documents(landings, companies)), "status", paths
    )
    return read_landed_documents(spark, output_dir)


def get_company_outcomes(companies: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join companies to their documents, setting `status` to `absent` where unmatched."""
    return companies.join(documents, "ticker", "left").fillna({"status": ABSENT})


def write_failures(outcomes: DataFrame, output_dir: str, table_name: str) -> None:
    """Write a table of the companies whose document is absent or corrupt."""
    failures = outcomes.where(F.col("status") != PARSED)
    write_table(
        failures.select("ticker", "cik", "status", "landing_id"), output_dir, table_name
    )


def count_or_list_members(alias: str, member: Column, by_name: bool) -> Column:
    """Count non-null `member` values as `<alias>_count`, or list them as `alias` if `by_name`.

    The sorted list must fit in a single row, which limits it to a few million companies. Jobs that
    build tables therefore only count, and record the names with `write_failures`.
    """
    if by_name:
        return F.sort_array(F.collect_list(member)).alias(alias)
    return F.count(member).alias(f"{alias}_count")


def summarize_ingestion(
    outcomes: DataFrame,
    years: FiscalYears,
    started_at: datetime,
    output_dir: str,
    by_name: bool = False,
) -> DataFrame:
    """Write and return a one-row summary of ingestion successes and failures."""
    succeeded = F.col("status") == PARSED
    failure = F.struct("ticker", "cik", F.col("status").alias("error"))
    summary = materialize(
        outcomes.agg(
            *years.as_columns(),
            F.count("*").alias("total_companies"),
            count_or_list_members(
                "succeeded", F.when(succeeded, F.col("ticker")), by_name
            ),
            count_or_list_members("failed", F.when(~succeeded, failure), by_name),
        )
    )
    timing = {
        "run_started_at": F.lit(started_at.isoformat()),
        "elapsed_seconds": F.lit((datetime.now(UTC) - started_at).total_seconds()),
    }
    write_summary(summary.withColumns(timing), output_dir, "extraction_summary")
    return summary


def run_land_raw_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed files into the raw table; return each company's status and payload checksum."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "landing")
    companies = prepare_roster(tables.roster, output_dir)
    checksum = F.when(F.col("status") == PARSED, F.sha2("payload", 256))
    stored_documents = land_documents(tables.landings, companies, output_dir).select(
        "ticker", "status", "landing_id", checksum.alias("payload_sha256")
    )
    return get_company_outcomes(companies, stored_documents)


def run_extraction_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: FiscalYears = FiscalYears(),
) -> DataFrame:
    """Summarize which roster companies have a valid document and which do not."""
    started_at = datetime.now(UTC)
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "landing")
    companies = prepare_roster(tables.roster, output_dir)
    documents = with_status(get_latest_documents(tables.landings, companies))
    outcomes = get_company_outcomes(companies, documents)
    return summarize_ingestion(outcomes, years, started_at, output_dir, by_name=True)
