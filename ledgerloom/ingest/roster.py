"""Validate the manually maintained company roster and build its document source URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.selection import first_per_group
from ledgerloom.sources.document_files import DOCUMENT_SUFFIX
from ledgerloom.sources.outputs import quarantine
from ledgerloom.sources.tables import InputTables

REQUIRED_FIELDS = ["cik", "name", "subsector", "ticker"]
EXAMPLE_BASE_URL = "https://filings.example/companyfacts/"


def require_non_empty_roster(roster: DataFrame) -> None:
    """Raise if the roster is empty, so that a run cannot overwrite outputs with empty tables."""
    if roster.isEmpty():
        raise ValueError("the roster has no entries; list at least one company")


def incomplete_entries(roster: DataFrame) -> DataFrame:
    """Return entries with null required fields, along with the names of those fields."""
    missing = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in REQUIRED_FIELDS])
    )
    entries = roster.select("entry_id", "ticker", missing.alias("missing_fields"))
    return entries.where(F.size("missing_fields") > 0)


def get_roster_companies(roster: DataFrame) -> DataFrame:
    """Return `ticker` and `cik` from the first complete roster entry for each ticker."""
    return first_per_group(
        roster.dropna(subset=REQUIRED_FIELDS), ["ticker"], ["entry_id"], ["cik"]
    )


def prepare_roster(roster: DataFrame, output_dir: str) -> DataFrame:
    """Validate the roster, quarantine incomplete entries and return the companies to process."""
    require_non_empty_roster(roster)
    quarantine(incomplete_entries(roster), output_dir, "incomplete_entries")
    return get_roster_companies(roster)


def source_locators(roster: DataFrame, base_url: str) -> DataFrame:
    """Build a download manifest with each entry's source URL and landing file name."""
    padded_cik = F.format_string("%010d", "cik")
    return roster.dropna(subset=["ticker", "cik"]).select(
        "entry_id",
        "ticker",
        padded_cik.alias("padded_cik"),
        F.concat(
            F.lit(f"{base_url.rstrip('/')}/CIK"), padded_cik, F.lit(".json")
        ).alias("url"),
        F.concat("ticker", F.lit(DOCUMENT_SUFFIX)).alias("file_name"),
    )


def run_validate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roster entries that lack a required field, before any job uses the roster."""
    roster = InputTables(spark, data_dir).roster
    require_non_empty_roster(roster)
    return incomplete_entries(roster)


def run_source_urls(
    spark: SparkSession, data_dir: str, base_url: str = EXAMPLE_BASE_URL
) -> DataFrame:
    """List the download URL for each roster entry's document."""
    return source_locators(InputTables(spark, data_dir).roster, base_url)
