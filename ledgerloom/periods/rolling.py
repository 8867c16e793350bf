"""Rolling multi-year metrics that smooth out single-year noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import (
    company_history_window,
    free_cash_flow,
    value_at_year_offset,
    build_ratio_columns,
)
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.operators.reshape import pivot_all_company_years
from ledgerloom.sources.tables import InputTables

_WINDOW_YEARS = 3


def rolling_three_year_metrics(facts: DataFrame) -> DataFrame:
    """Compute three-year average net margin and total free cash flow, and the revenue growth streak.

    The window is a range over fiscal years, so a missing year leaves it with fewer rows. A missing
    year also resets the streak.
    """
    items = [
        "total_revenue",
        "net_income",
        "operating_cash_flow",
        "capital_expenditures",
    ]
    yearly = pivot_all_company_years(facts, items).select(
        *COMPANY_YEAR_KEY,
        *build_ratio_columns(["net_margin"]),
        free_cash_flow().alias("free_cash_flow"),
        (F.col("total_revenue") > value_at_year_offset(-1, "total_revenue"))
        .eqNullSafe(True)
        .alias("grew"),
    )
    year = F.col("fiscal_year")
    window = company_history_window().rangeBetween(1 - _WINDOW_YEARS, 0)
    is_complete = F.count("free_cash_flow").over(window) == _WINDOW_YEARS
    rolling_fcf = F.when(is_complete, F.sum("free_cash_flow").over(window))
    last_year_without_growth = F.max(F.when(~F.col("grew"), year)).over(
        company_history_window()
    )
    return yearly.select(
        *COMPANY_YEAR_KEY,
        F.count("net_margin").over(window).cast("int").alias("margin_years"),
        F.avg("net_margin").over(window).alias("avg_net_margin"),
        rolling_fcf.cast("decimal(38,4)").alias("free_cash_flow_3y"),
        (year - last_year_without_growth).alias("growth_streak"),
    )


def run_rolling_three_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rolling three-year net margin and free cash flow."""
    return rolling_three_year_metrics(InputTables(spark, data_dir).facts)
