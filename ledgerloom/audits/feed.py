"""Filing-level audits of the datapoint feed: restatements, a filing index and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date, with_dates
from ledgerloom.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from ledgerloom.model import FIGURE_KEY, US_GAAP
from ledgerloom.normalize.amounts import figure_datapoints
from ledgerloom.operators.skew import estimate_num_partitions
from ledgerloom.sources.tables import InputTables


def restated_values(datapoints: DataFrame) -> DataFrame:
    """Return figures whose latest filed value differs from the first, ignoring reverted changes."""
    filed_df = with_dates(figure_datapoints(datapoints), "filed_date").where(
        F.isnotnull("filed_date")
    )
    # Each figure is filed only a few times, so map-side aggregation would hold most of an input
    # split in memory for little gain. Both aggregations reuse this single shuffle.
    filed_df = filed_df.repartition(estimate_num_partitions(datapoints), *FIGURE_KEY)
    # Pack the filing date and `point_id` into one number to avoid a sort-based aggregation.
    order_key = F.expr(f"unix_date(filed_date) * {2**64}BD + point_id")
    per_value_df = filed_df.groupBy(*FIGURE_KEY, "val").agg(
        F.min(order_key).alias("first_place"),
        F.min("filed_date").alias("first_filed"),
        F.max(order_key).alias("latest_place"),
        F.max("filed_date").alias("latest_filed"),
    )
    first_val = F.min_by("val", "first_place")
    latest_val = F.max_by("val", "latest_place")
    per_figure_df = per_value_df.groupBy(*FIGURE_KEY).agg(
        first_val.alias("first_val"),
        F.min("first_filed").alias("first_filed"),
        latest_val.alias("latest_val"),
        F.max("latest_filed").alias("latest_filed"),
        (latest_val - first_val).alias("difference"),
        F.count("*").alias("distinct_values"),
    )
    return per_figure_df.where(F.col("difference") != 0)


def filing_index(datapoints: DataFrame) -> DataFrame:
    """Return one row per filing, with its size and the lag in days from period end to filing."""
    filing_key = ["ticker", "accn"]
    filed_df = datapoints.where(F.isnotnull("accn"))
    report_end = F.when(F.col("taxonomy") == US_GAAP, parse_date("period_end"))
    bitmap_counts_df = filed_df.groupBy(
        *filing_key, "form", "fy", "filed", "tag", bitmap_word_index("point_id")
    ).agg(
        F.bit_count(F.bit_or(bitmap_bit_mask("point_id"))).alias("points"),
        F.max(report_end).alias("report_end"),
    )
    filed_date = F.min(parse_date("filed"))
    return bitmap_counts_df.groupBy(*filing_key).agg(
        F.min("form").alias("form"),
        F.min("fy").alias("fy"),
        filed_date.alias("filed_date"),
        F.max("report_end").alias("report_end"),
        F.datediff(filed_date, F.max("report_end")).alias("lag_days"),
        F.sum("points").alias("datapoint_count"),
        F.count_distinct("tag").alias("tag_count"),
    )


def heavy_filers_and_tags(datapoints: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the tickers and tags that each account for at least `min_percent` of the feed's rows.

    Partial aggregation emits one count per value per task, so exact counts cost no more than a
    sketch.
    """
    column_values = F.create_map(F.lit("ticker"), "ticker", F.lit("tag"), "tag")
    total_rows = datapoints.agg(F.count("*")).scalar()
    return (
        datapoints.select(F.explode(column_values).alias("column_name", "item"))
        .groupBy("column_name", "item")
        .agg(F.count("*").alias("approx_rows"))
        .where(F.col("approx_rows") * 100 >= total_rows * min_percent)
    )


def run_restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures that were restated after they were first reported."""
    return restated_values(InputTables(spark, data_dir).datapoints)


def run_filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the filing index from the datapoints."""
    return filing_index(InputTables(spark, data_dir).datapoints)


def run_top_filers_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the filers and tags that dominate the feed."""
    return heavy_filers_and_tags(InputTables(spark, data_dir).datapoints)
