"""Derive quarterly and trailing twelve month (TTM) values from the mixed periods in filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import span_days, with_dates
from ledgerloom.model import (
    ANNUAL_FORM,
    FIGURE_KEY,
    FULL_YEAR_DAYS,
    ONE_YEAR_APART_DAYS,
    QUARTERLY_FORM,
)
from ledgerloom.normalize.amounts import filter_dollar_amounts
from ledgerloom.operators.selection import (
    first_per_group,
    last_per_group,
    latest_first,
    nulls_last,
)
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize

# Minimum and maximum period lengths, in days.
QUARTER_DAYS = (80, 100)
YEAR_TO_DATE_DAYS = (80, 290)

_SERIES_KEY = ["ticker", "tag"]


def first_reported_periods(datapoints: DataFrame) -> DataFrame:
    """Return one `val` per ticker, tag and period, as first filed in an annual or quarterly report.

    Each series is deduplicated to one row per start and end date, however often the company files.
    """
    reports = filter_dollar_amounts(datapoints).where(
        F.col("form").isin(ANNUAL_FORM, QUARTERLY_FORM)
    )
    dated = with_dates(
        reports.where(F.isnotnull("period_start")), "start_date", "end_date"
    )
    order = [*nulls_last("filed"), "point_id"]
    return first_per_group(dated.where(span_days() > 0), FIGURE_KEY, order, ["val"])


def quarterly_values(datapoints: DataFrame) -> DataFrame:
    """Return each quarter's reported value, or else the difference of two year-to-date values.

    Subtracting nine months from the full year gives the fourth quarter, which is rarely filed.
    """
    ytd_window = Window.partitionBy(*_SERIES_KEY, "start_date").orderBy("end_date")
    periods = first_reported_periods(datapoints).withColumns(
        {
            f"shorter_{name}": F.lag(name).over(ytd_window)
            for name in ("end_date", "val")
        }
    )
    is_derived = ~span_days().between(*QUARTER_DAYS)
    is_quarter_apart = F.datediff("end_date", "shorter_end_date").between(*QUARTER_DAYS)
    start = F.when(is_derived, F.date_add("shorter_end_date", 1)).otherwise(
        F.col("start_date")
    )
    value = F.when(is_derived, F.col("val") - F.col("shorter_val")).otherwise(
        F.col("val")
    )
    quarters = periods.where(~is_derived | is_quarter_apart).withColumns(
        {"quarter_start": start, "value": value, "is_derived": is_derived}
    )
    return first_per_group(
        quarters.withColumnRenamed("end_date", "quarter_end"),
        [*_SERIES_KEY, "quarter_end"],
        order=["is_derived", latest_first("quarter_start"), "start_date"],
        columns=["quarter_start", "value", "is_derived"],
    )


def trailing_twelve_months(datapoints: DataFrame) -> DataFrame:
    """Compute TTM at each interim date: last full year + year to date - prior year to date."""
    periods = materialize(first_reported_periods(datapoints))
    full_years = periods.where(span_days().between(*FULL_YEAR_DAYS)).select(
        *_SERIES_KEY,
        F.date_add("end_date", 1).alias("start_date"),
        F.col("start_date").alias("base_start"),
        F.col("val").alias("base_val"),
    )
    join_key = [*_SERIES_KEY, "start_date"]
    base_years = last_per_group(
        full_years, join_key, ["base_start"], ["base_start", "base_val"]
    )
    comparatives = periods.toDF(
        *_SERIES_KEY, "base_start", "earlier_end", "earlier_val"
    )
    matches = (
        periods.where(span_days().between(*YEAR_TO_DATE_DAYS))
        .join(base_years, join_key)
        .join(comparatives, [*_SERIES_KEY, "base_start"])
        .where(F.datediff("end_date", "earlier_end").between(*ONE_YEAR_APART_DAYS))
    )
    ttm_value = F.col("base_val") + F.col("val") - F.col("earlier_val")
    return last_per_group(
        matches, FIGURE_KEY, ["earlier_end"], [ttm_value.alias("ttm_value")]
    )


def run_quarterly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive single-quarter values from quarterly, year-to-date and annual figures."""
    return quarterly_values(InputTables(spark, data_dir).datapoints)


def run_trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve month values at each quarter end."""
    return trailing_twelve_months(InputTables(spark, data_dir).datapoints)
