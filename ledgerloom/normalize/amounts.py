"""Select datapoints that are comparable across forms, years and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import with_dates
from ledgerloom.model import USD, US_GAAP


def filter_dollar_amounts(datapoints: DataFrame) -> DataFrame:
    """Return US GAAP datapoints in USD with a non-null value."""
    is_gaap_usd = (F.col("taxonomy") == US_GAAP) & (F.col("unit") == USD)
    return datapoints.where(is_gaap_usd & F.isnotnull("val"))


def figure_datapoints(datapoints: DataFrame) -> DataFrame:
    """Return USD amounts with a valid `start_date` and `end_date`, which are equal for instants."""
    parsed = with_dates(filter_dollar_amounts(datapoints), "start_date", "end_date")
    start = F.when(F.isnull("period_start"), F.col("end_date")).otherwise(
        F.col("start_date")
    )
    return parsed.withColumn("start_date", start).dropna(
        subset=["start_date", "end_date"]
    )
