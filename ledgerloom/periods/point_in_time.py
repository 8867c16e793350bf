"""Point-in-time annual facts, for backtests that must avoid look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import with_dates
from ledgerloom.model import AMENDED_ANNUAL_FORM
from ledgerloom.normalize.resolution import (
    AnnualScope,
    mapped_datapoints,
    value_and_tag,
)
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap


def point_in_time_facts(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return each line item's latest annual value as of every calendar quarter end in scope.

    Amendments and restatements take effect on their filing date. Each datapoint is assigned only to
    the first quarter in which it was available, and the top-ranked value is then forward-filled,
    which avoids a range join between the datapoints and the as-of dates.
    """
    first_quarter = scope.years.start * 4 + 1
    last_quarter = scope.years.end * 4 + 4
    annual = datapoints.where(
        (F.col("taxonomy") == scope.taxonomy)
        & F.col("form").isin(scope.form, AMENDED_ANNUAL_FORM)
        & F.isnotnull("val")
    )
    filed_quarter = F.year("filed_date") * 4 + F.quarter("filed_date")
    eligible = with_dates(mapped_datapoints(annual, tag_map), "filed_date").where(
        scope.fits_item() & F.isnotnull("end_date") & (filed_quarter <= last_quarter)
    )
    sort_keys = [
        "end_date",
        "filed_date",
        -F.col("priority"),
        F.bitwise_not("point_id"),
    ]
    known_from = F.greatest(filed_quarter, F.lit(first_quarter)).alias("known_from")
    best_per_quarter = eligible.groupBy("ticker", "line_item", known_from).agg(
        F.max(F.struct(*sort_keys, *value_and_tag())).alias("best")
    )
    window = Window.partitionBy("ticker", "line_item").orderBy("known_from")
    known_until = F.lead("known_from", default=last_quarter + 1).over(window) - 1
    month_offset = (F.col("quarter") - first_quarter) * 3
    as_of_date = F.last_day(
        F.add_months(F.lit(f"{scope.years.start}-03-01"), month_offset)
    )
    return (
        best_per_quarter.withColumns(
            {"best": F.max("best").over(window), "known_until": known_until}
        )
        .withColumn("quarter", F.explode(F.sequence("known_from", "known_until")))
        .select(
            "ticker",
            "line_item",
            as_of_date.alias("as_of_date"),
            *[
                f"best.{name}"
                for name in ("value", "source_tag", "end_date", "filed_date")
            ],
        )
    )


def run_point_in_time_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest annual facts as of each quarter end."""
    tables = InputTables(spark, data_dir)
    return point_in_time_facts(tables.datapoints, tables.tag_map)
