"""Count the companies and filings that use each tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import ANNUAL_FORM, USD, US_GAAP
from ledgerloom.operators.order_statistics import descending_rank, with_ranks
from ledgerloom.sources.outputs import write_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import materialize, new_scratch_path

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_SKETCH_BITS = 14


def unmapped_tag_usage(datapoints: DataFrame, tag_map: TagMap) -> DataFrame:
    """Return usage statistics for unmapped tags in annual filings, ranked by company count."""
    unmapped = datapoints.where(
        (F.col("taxonomy") == US_GAAP)
        & (F.col("unit") == USD)
        & (F.col("form") == ANNUAL_FORM)
        & ~F.col("tag").isin(tag_map.tags)
    )
    usage = materialize(
        unmapped.groupBy("taxonomy", "tag").agg(
            F.count_distinct("ticker").alias("companies"),
            F.count_distinct("ticker", "accn").alias("filings"),
            F.count_distinct("point_id").alias("datapoint_count"),
            F.min("fy").alias("first_fy"),
            F.max("fy").alias("last_fy"),
        )
    )
    ranked = with_ranks(usage, ["taxonomy"], "companies", spread_by="tag")
    return ranked.select(*usage.columns, descending_rank().alias("usage_rank")).drop(
        "taxonomy"
    )


def yearly_tag_sketches(datapoints: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct companies and filings per taxonomy, tag and `fy`."""

    def build_sketch(column: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )

    return datapoints.groupBy("taxonomy", "tag", "fy").agg(
        build_sketch("ticker").alias("companies"), build_sketch("accn").alias("filings")
    )


def approx_tag_reach(sketches: DataFrame) -> DataFrame:
    """Union any set of yearly sketches to estimate distinct companies and filings across years."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("companies", "filings")
    ]
    return sketches.groupBy("taxonomy", "tag").agg(*estimates)


def run_unmapped_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped tags by usage to help prioritize additions to the tag map."""
    tables = InputTables(spark, data_dir)
    return unmapped_tag_usage(tables.datapoints, tables.tag_map)


def run_approx_tag_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly sketches and use them to estimate each tag's distinct companies and filings."""
    sketches = yearly_tag_sketches(InputTables(spark, data_dir).datapoints)
    stored = write_table(
        sketches, output_dir or new_scratch_path(spark, "tags"), "tag_sketches"
    )
    return approx_tag_reach(stored)
