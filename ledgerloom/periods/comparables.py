"""Growth against the same filing's prior-year comparative, which is unaffected by restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import ratio
from ledgerloom.model import FACT_KEY
from ledgerloom.normalize.resolution import (
    AnnualScope,
    resolve_annual_datapoints,
    mapped_datapoints,
)
from ledgerloom.operators.selection import first_per_group, latest_first
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap

_FILING_SERIES_KEY = ["ticker", "line_item", "tag", "accn"]


def with_comparatives(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope
) -> DataFrame:
    """Return each annual `value` with its prior-year comparative from the same filing and tag.

    Each filing's values are first deduplicated by end date, which bounds the rows per join key.
    """
    columns = [
        F.col("val").alias("value"),
        "tag",
        "accn",
        F.col("end_date").alias("closed"),
    ]
    resolved = resolve_annual_datapoints(datapoints, tag_map, columns, scope).where(
        F.isnotnull("value")
    )
    annual = datapoints.where(
        (F.col("taxonomy") == scope.taxonomy) & (F.col("form") == scope.form)
    )
    mapped = mapped_datapoints(annual.dropna(subset=["val", "accn"]), tag_map)
    deduplicated = first_per_group(
        mapped.where(scope.fits_item()),
        [*_FILING_SERIES_KEY, "end_date"],
        ["point_id"],
        ["val"],
    )
    is_prior_year = F.datediff("closed", "end_date").between(*scope.full_year_days)
    candidates = resolved.join(deduplicated, _FILING_SERIES_KEY, "left").withColumns(
        {name: F.when(is_prior_year, F.col(name)) for name in ("val", "end_date")}
    )
    output_columns = ["value", F.col("val").alias("comparative_value")]
    return first_per_group(
        candidates, FACT_KEY, [latest_first("end_date")], output_columns
    )


def comparable_history(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Add `growth` over the comparative and `linked_value`, chain-linked from the latest value.

    A skipped year, a missing comparative or a value of zero breaks the chain for all earlier years.
    """
    value = F.col("value")
    comparative = F.col("comparative_value")
    desc_window = Window.partitionBy("ticker", "line_item").orderBy(
        F.desc("fiscal_year")
    )
    year_gap = F.lag("fiscal_year").over(desc_window) - F.col("fiscal_year")
    next_year_ratio = F.lag(ratio(comparative, value)).over(desc_window)
    link_factor = F.when(year_gap.isNull(), 1.0).when(year_gap == 1, next_year_ratio)
    linked_value = (
        F.first(value).over(desc_window) * F.product("step").over(desc_window) + 0.0
    )
    is_chain_complete = F.bool_and(F.isnotnull("step")).over(desc_window)
    return (
        with_comparatives(datapoints, tag_map, scope)
        .withColumn("step", link_factor)
        .select(
            *FACT_KEY,
            value,
            comparative,
            ratio(value - comparative, comparative).alias("growth"),
            F.when(is_chain_complete, linked_value).alias("linked_value"),
        )
    )


def run_comparable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-link same-filing growth rates into a history free of restatement breaks."""
    tables = InputTables(spark, data_dir)
    return comparable_history(tables.datapoints, tables.tag_map)
