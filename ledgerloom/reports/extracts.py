"""Dashboard extracts of the fact table: a wide table keyed by company-year, and a dense grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.provenance import MISSING, is_computed
from ledgerloom.model import COMPANY_YEAR_KEY, FACT_KEY, FiscalYears
from ledgerloom.operators.reshape import spread
from ledgerloom.reports.margins import REPORT_ID_COLUMNS
from ledgerloom.sources.outputs import write_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import STANDARD_ITEMS, TagMap
from ledgerloom.workspace import new_scratch_path


def pivot_line_items(
    facts: DataFrame, companies: DataFrame, items: Sequence[str] = STANDARD_ITEMS
) -> DataFrame:
    """Pivot `items` into columns per known company and year, and list the computed line items."""
    computed_items = F.sort_array(
        F.collect_list(F.when(is_computed(), F.col("line_item")))
    )
    return (
        facts.groupBy(*COMPANY_YEAR_KEY)
        .agg(*spread(items), computed_items.alias("computed_items"))
        .join(companies, "ticker")
        .select(*REPORT_ID_COLUMNS, *items, "computed_items")
    )


def densify_grid(
    facts: DataFrame,
    companies: DataFrame,
    tag_map: TagMap,
    years: FiscalYears = FiscalYears(),
) -> DataFrame:
    """Return a row for every company, year and line item, so gaps are explicit and countable."""
    grid = companies.select(
        "ticker", F.explode(years.as_array()).alias("fiscal_year")
    ).withColumn("line_item", F.explode(tag_map.as_array()["line_item"]))
    return grid.join(
        facts.where(years.contain("fiscal_year")), FACT_KEY, "left"
    ).select(
        *FACT_KEY,
        "value",
        F.coalesce("source_tag", F.lit(MISSING)).alias("source_tag"),
        F.isnotnull("source_tag").alias("was_stored"),
    )


def run_pivot_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide extract with all standard line items per company and year."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "extract")
    return write_table(
        pivot_line_items(tables.facts, tables.companies), output_dir, "wide_extract"
    )


def run_densify_grid(
    spark: SparkSession, data_dir: str, years: FiscalYears = FiscalYears()
) -> DataFrame:
    """Expand the sparse fact table into a dense grid."""
    tables = InputTables(spark, data_dir)
    return densify_grid(tables.facts, tables.companies, tables.tag_map, years)
