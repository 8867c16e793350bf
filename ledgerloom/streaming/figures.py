"""Publish figures as their datapoints arrive, without waiting for a batch run.

Both jobs keep only the top-ranked candidate in the state store. A min aggregate is unaffected by
ordering and duplicates, so late and redelivered rows need no special handling.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.metrics import build_ratio_columns
from ledgerloom.model import FACT_KEY, MONEY_TYPE
from ledgerloom.normalize.amounts import filter_dollar_amounts
from ledgerloom.normalize.resolution import (
    resolve_annual_datapoints,
    mapped_datapoints,
    value_and_tag,
)
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sinks import for_each_batch
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import new_scratch_path

_FILING_PERIOD_KEY = ["ticker", "accn", "start_date", "end_date"]
_MARGIN_ITEMS = ["total_revenue", "net_income"]
_MARGIN_SCHEMA = (
    f"ticker string, accn string, start_date date, end_date date, total_revenue {MONEY_TYPE}, "
    f"net_income {MONEY_TYPE}, net_margin double"
)


def annual_values(spark: SparkSession, output_dir: str) -> ParquetTable:
    schema = f"{SCHEMAS['fact_financials']}, point_id bigint"
    path = f"{output_dir}/annual_values"
    return ParquetTable(
        spark, path, schema, FACT_KEY, year="fiscal_year", by_filer=True
    )


def maintain_annual_values(
    feed: DataFrame, tag_map: TagMap, output_dir: str
) -> DataStreamWriter:
    """Upsert each line item's top-ranked annual datapoint, using the same rules as a batch run."""
    table = annual_values(feed.sparkSession, output_dir)
    resolved_df = resolve_annual_datapoints(
        feed, tag_map, [*value_and_tag(), "point_id"]
    )
    return for_each_batch(
        resolved_df, lambda batch_df, _: table.merge(batch_df), output_dir
    )


def filing_margins(spark: SparkSession, output_dir: str) -> ParquetTable:
    path = f"{output_dir}/filing_margins"
    return ParquetTable(
        spark, path, _MARGIN_SCHEMA, _FILING_PERIOD_KEY, year="end_date", by_filer=True
    )


def maintain_filing_margins(
    feed: DataFrame, tag_map: TagMap, output_dir: str
) -> DataStreamWriter:
    """Publish a period's net margin once its filing's revenue and net income have both arrived."""
    table = filing_margins(feed.sparkSession, output_dir)

    def resolve_value(line_item: str) -> Column:
        sort_key = F.when(
            F.col("line_item") == line_item, F.struct("priority", "point_id")
        )
        return F.min_by("val", sort_key).alias(line_item)

    margin_tag_map = tag_map.where(lambda item: item.name in _MARGIN_ITEMS)
    margins_df = (
        mapped_datapoints(filter_dollar_amounts(feed), margin_tag_map)
        .dropna(subset=_FILING_PERIOD_KEY)
        .groupBy(*_FILING_PERIOD_KEY)
        .agg(*map(resolve_value, _MARGIN_ITEMS))
        .dropna(subset=_MARGIN_ITEMS)
        .select("*", *build_ratio_columns(["net_margin"]))
    )
    return for_each_batch(
        margins_df, lambda batch_df, _: table.merge(batch_df), output_dir
    )


def run_stream_resolve_annual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return the stored annual values."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    job = partial(maintain_annual_values, tag_map=tables.tag_map, output_dir=output_dir)
    replay(tables.datapoints.drop("accn", "fp", "received_at"), job, output_dir)
    return annual_values(spark, output_dir).read()


def run_stream_filing_margins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return the stored net margins for each filing."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    job = partial(
        maintain_filing_margins, tag_map=tables.tag_map, output_dir=output_dir
    )
    feed = tables.datapoints.drop("fy", "fp", "form", "filed", "received_at")
    replay(feed, job, output_dir)
    return filing_margins(spark, output_dir).read()
