"""DuPont analysis of return on equity and its year-over-year change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import (
    value_at_year_offset,
    get_ratio_inputs,
    build_ratio_columns,
)
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.reports.margins import REPORT_ID_COLUMNS
from ledgerloom.sources.tables import InputTables

FACTORS = ["net_margin", "asset_turnover", "equity_multiplier"]


def _effect(factor: str) -> Column:
    """Return the factor's Shapley value: its effect on ROE, averaged over all factor orderings."""
    a, b = (F.col(name) for name in FACTORS if name != factor)
    prior_a, prior_b = (F.col(f"prior.{name}") for name in FACTORS if name != factor)
    weight = (a * b + prior_a * prior_b) / 3 + (a * prior_b + prior_a * b) / 6
    return ((F.col(factor) - F.col(f"prior.{factor}")) * weight).alias(
        f"{factor}_effect"
    )


def dupont_decomposition(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Decompose return on equity into margin, turnover and leverage, with each factor's effect.

    The three effects sum to the year-over-year change in ROE, and are null if the prior year is
    missing. Only years with positive revenue, assets and equity can be decomposed.
    """
    return (
        pivot_matching_company_years(facts, get_ratio_inputs(FACTORS))
        .where("total_revenue > 0 AND total_assets > 0 AND total_equity > 0")
        .where(F.isnotnull("net_income"))
        .join(companies, "ticker")
        .select(
            *REPORT_ID_COLUMNS, *build_ratio_columns(["return_on_equity", *FACTORS])
        )
        .withColumn("prior", value_at_year_offset(-1, F.struct(*FACTORS)))
        .select("*", *map(_effect, FACTORS))
        .drop("prior")
    )


def run_dupont_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose return on equity and its yearly change into margin, turnover and leverage."""
    tables = InputTables(spark, data_dir)
    return dupont_decomposition(tables.facts, tables.companies)
