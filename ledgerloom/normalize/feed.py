"""Build normalized statements and their lineage directly from the flat datapoint feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.provenance import is_computed
from ledgerloom.model import COMPANY_YEAR_KEY, FACT_KEY, FiscalYears
from ledgerloom.normalize.fallbacks import (
    STANDARD_FALLBACKS,
    Fallback,
    apply_fallbacks,
    with_helper_items,
)
from ledgerloom.normalize.resolution import (
    AnnualScope,
    resolve_annual_datapoints,
    resolve_annual,
    value_and_tag,
)
from ledgerloom.normalize.statements import complete_statements, explode_statement_facts
from ledgerloom.operators.barrier import with_columns_once
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap


def resolve_statement(
    datapoints: DataFrame,
    tag_map: TagMap,
    fallbacks: Sequence[Fallback] = STANDARD_FALLBACKS,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Return a reported, computed or missing fact per line item and company-year with a candidate.

    Applies the same rules as document normalization, so feed-only consumers get the same facts.
    """
    resolved = resolve_annual_datapoints(
        datapoints, with_helper_items(tag_map, fallbacks), value_and_tag(), scope
    )
    facts = complete_statements(F.col("items"), F.col("fiscal_year"), tag_map)
    filled = apply_fallbacks(resolved, COMPANY_YEAR_KEY, fallbacks)
    return explode_statement_facts(
        with_columns_once(filled, {"facts": facts}).select("ticker", "facts")
    )


def fallback_lineage(
    datapoints: DataFrame,
    tag_map: TagMap,
    fallbacks: Sequence[Fallback] = STANDARD_FALLBACKS,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Return each value computed by a fallback, with its formula and its first input's filing."""
    referenced_items = {
        name for rule in fallbacks for name in (rule.target, *rule.inputs)
    }
    fallback_tag_map = with_helper_items(tag_map, fallbacks).where(
        lambda item: item.name in referenced_items
    )
    return (
        apply_fallbacks(
            resolve_annual(datapoints, fallback_tag_map, scope),
            COMPANY_YEAR_KEY,
            fallbacks,
        )
        .select(*COMPANY_YEAR_KEY, F.explode_outer("items").alias("line_item", "fact"))
        .select(*FACT_KEY, "fact.*")
        .where(is_computed())
    )


def run_resolve_statement(
    spark: SparkSession, data_dir: str, years: FiscalYears = FiscalYears()
) -> DataFrame:
    """Build normalized annual statements from the datapoint feed instead of from documents."""
    tables = InputTables(spark, data_dir)
    return resolve_statement(
        tables.datapoints, tables.tag_map, scope=AnnualScope(years)
    )


def run_fallback_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values computed by the standard fallbacks, with their source filings."""
    tables = InputTables(spark, data_dir)
    return fallback_lineage(tables.datapoints, tables.tag_map)
