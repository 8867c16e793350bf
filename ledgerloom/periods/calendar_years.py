"""Align companies with different fiscal year ends to calendar years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import span_days
from ledgerloom.functions.metrics import value_at_year_offset
from ledgerloom.model import COMPANY_YEAR_KEY, ONE_YEAR_APART_DAYS
from ledgerloom.normalize.resolution import AnnualScope, resolve_annual_datapoints
from ledgerloom.operators.selection import first_per_group, last_per_group
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap


def calendar_year_alignment(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Prorate each annual flow by day and sum the amounts per calendar year.

    A period resolved for two fiscal years counts once. `days_covered` identifies partial years.
    """
    flows = tag_map.where(lambda item: not item.is_instant)
    resolved = resolve_annual_datapoints(
        datapoints, flows, ["val", "start_date", "end_date"], scope
    )
    # A series has one resolved datapoint per year, so one shuffle can serve both groupings below.
    series_key = ["ticker", "line_item"]
    reported = resolved.where(F.isnotnull("val")).repartition(*series_key)
    period_key = [*series_key, "end_date"]
    periods = first_per_group(
        reported, period_key, ["fiscal_year"], ["val", "start_date"]
    )
    first_day = F.greatest("start_date", F.expr("make_date(calendar_year, 1, 1)"))
    last_day = F.least("end_date", F.expr("make_date(calendar_year, 12, 31)"))
    overlap_days = F.datediff(last_day, first_day) + 1
    calendar_years = F.sequence(F.year("start_date"), F.year("end_date"))
    return (
        periods.withColumn("calendar_year", F.explode(calendar_years))
        .groupBy(*series_key, "calendar_year")
        .agg(
            F.sum(
                F.col("val").cast("double") * (overlap_days / (span_days() + 1))
            ).alias("value"),
            F.sum(overlap_days).cast("int").alias("days_covered"),
        )
    )


def fiscal_year_ends(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Infer each company's fiscal year end as the most common end date among its line items.

    `is_shifted` flags a year that did not end about one year after the prior one. Growth across
    such a shift compares periods that overlap or leave a gap.
    """
    resolved = resolve_annual_datapoints(
        datapoints, tag_map, ["end_date"], scope
    ).dropna()
    end_date_counts = (
        resolved.repartition("ticker").groupBy(*COMPANY_YEAR_KEY, "end_date").count()
    )
    output_columns = [
        F.col("end_date").alias("year_end"),
        F.col("count").alias("items_agreeing"),
    ]
    days_since_prior_end = F.datediff("year_end", value_at_year_offset(-1, "year_end"))
    return (
        last_per_group(
            end_date_counts, COMPANY_YEAR_KEY, ["count", "end_date"], output_columns
        )
        .withColumn("days_since_prior_end", days_since_prior_end)
        .withColumn(
            "is_shifted", ~F.col("days_since_prior_end").between(*ONE_YEAR_APART_DAYS)
        )
    )


def run_fiscal_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each company's fiscal year end dates and flag changes in year end."""
    tables = InputTables(spark, data_dir)
    return fiscal_year_ends(tables.datapoints, tables.tag_map)


def run_calendar_year_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate fiscal-year flows across calendar years."""
    tables = InputTables(spark, data_dir)
    return calendar_year_alignment(tables.datapoints, tables.tag_map)
