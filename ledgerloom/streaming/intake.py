"""Ingest the datapoint feed exactly once and monitor its activity.

Duplicates can arrive at any time, so a state store would have to retain every `point_id` forever.
These jobs deduplicate against their own output tables instead. A duplicate has the same
`received_at` as its original, so each batch prunes its reads to the affected monthly partitions
and filters them to its own dates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import parse_date, with_dates
from ledgerloom.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from ledgerloom.operators.selection import top_per_group
from ledgerloom.operators.skew import estimate_num_partitions
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sinks import PartitionedBatchLog, for_each_batch
from ledgerloom.workspace import materialize, new_scratch_path, run_concurrently

CLEAN = "clean"
LATE_AFTER_DAYS = 7

_CHECKED_SCHEMA = f"{SCHEMAS['datapoints']}, received_date date, start_date date, end_date date, status string"
_WEEK_AND_FORM = ["week_start", "form"]
_RECEIPT_KEY = [*_WEEK_AND_FORM, "ticker", "accn", "word"]
_RECEIPT_SCHEMA = (
    "week_start date, form string, ticker string, accn string, word bigint, points bigint, "
    "late bigint"
)
_ACTIVITY_SCHEMA = (
    "week_start date, form string, datapoint_count bigint, filings bigint, companies bigint, "
    "late_count bigint"
)


def _received_date() -> Column:
    return F.col("received_at").cast("date")


def _month_of(date_col: str) -> Column:
    return F.trunc(date_col, "month")


def _distinct_days(date_col: str) -> Column:
    """Collect a column's distinct dates as strings. Cardinality is bounded by the date range."""
    return F.collect_set(F.col(date_col).cast("string"))


def _read_days(
    table: PartitionedBatchLog, date_col: str, dates: list[str]
) -> DataFrame:
    """Read the rows for `dates` from a table partitioned by `_month_of(date_col)`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates) or "NULL"
    return table.read({f"{day[:-2]}01" for day in dates}).where(
        f"{date_col} IN ({date_literals})"
    )


def clean_datapoint_log(spark: SparkSession, output_dir: str) -> PartitionedBatchLog:
    return PartitionedBatchLog(
        spark, f"{output_dir}/datapoints", _CHECKED_SCHEMA, _month_of("received_date")
    )


def quarantined_datapoint_log(
    spark: SparkSession, output_dir: str
) -> PartitionedBatchLog:
    return clean_datapoint_log(spark, f"{output_dir}/quarantine")


def _deduplicate_batch(
    batch_df: DataFrame, existing: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per new datapoint, range-partitioned by received date and `point_id`.

    Existing keys are unioned with the batch and rank ahead of their duplicates. A single shuffle
    therefore deduplicates both within and across batches, and partitions the rows for writing.
    """
    key_cols = ["received_date", "point_id"]
    existing_keys = existing.select(*key_cols, F.lit(False).alias("is_new"))
    combined = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    partitioned = combined.repartitionByRange(num_partitions, *key_cols)
    deduplicated = top_per_group(partitioned, key_cols, ["is_new"], 1, "copy")
    return deduplicated.where("is_new").drop("is_new", "copy")


def ingest_datapoints(feed: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append each datapoint once to the clean table, or quarantine it with a failure status."""
    clean_log = clean_datapoint_log(feed.sparkSession, output_dir)
    quarantine_log = quarantined_datapoint_log(feed.sparkSession, output_dir)
    status = (
        F.when(F.isnull("val"), "no_value")
        .when(F.isnull("end_date"), "bad_end")
        .when(F.isnotnull("period_start") & F.isnull("start_date"), "bad_start")
        .otherwise(CLEAN)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = with_dates(batch_df, "start_date", "end_date").withColumn(
            "status", status
        )
        is_clean = F.col("status") == CLEAN
        observation = Observation()
        # Every scan of a batch reads all of its columns, so collect the dates and row count in
        # the same pass that extracts the invalid rows.
        metrics = [
            _distinct_days("received_date").alias("days"),
            F.count("*").alias("count"),
        ]
        invalid_rows = materialize(
            validated.observe(observation, *metrics).where(~is_clean)
        )
        dates = observation.get["days"]
        row_count = observation.get["count"]

        def append_new_rows(table: PartitionedBatchLog, df: DataFrame) -> None:
            existing = _read_days(table, "received_date", dates).where(
                F.col("batch") < batch_id
            )
            num_partitions = estimate_num_partitions(
                batch_df, row_count + existing.count()
            )
            new_rows = _deduplicate_batch(df, existing, num_partitions)
            table.append(
                new_rows, batch_id, order=["received_date", "point_id"], gather=False
            )

        run_concurrently(
            feed.sparkSession,
            lambda: append_new_rows(clean_log, validated.where(is_clean)),
            lambda: append_new_rows(quarantine_log, invalid_rows),
        )

    return for_each_batch(
        feed.withColumn("received_date", _received_date()), process_batch, output_dir
    )


def weekly_activity(spark: SparkSession, output_dir: str) -> ParquetTable:
    path = f"{output_dir}/weekly_activity"
    return ParquetTable(
        spark, path, _ACTIVITY_SCHEMA, _WEEK_AND_FORM, year="week_start"
    )


def monitor_activity(feed: DataFrame, output_dir: str) -> DataStreamWriter:
    """Count datapoints, filings, companies and late arrivals per week and form.

    Distinct counts are not additive, so each batch is aggregated into receipts (bitmaps of each
    filing's datapoint IDs), and the affected weeks are recomputed from all of their receipts.
    """
    spark = feed.sparkSession
    receipt_log = PartitionedBatchLog(
        spark, f"{output_dir}/receipts", _RECEIPT_SCHEMA, _month_of("week_start")
    )
    activity_table = weekly_activity(spark, output_dir)

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        bitmap_aggs = [F.bit_or(name).alias(name) for name in ("points", "late")]
        return df.groupBy(*_RECEIPT_KEY).agg(*bitmap_aggs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt_log.append(merge_bitmaps(batch_df), batch_id, order=["week_start"])
        affected_weeks = batch_df.agg(_distinct_days("week_start")).first()[0]
        bitmaps = merge_bitmaps(_read_days(receipt_log, "week_start", affected_weeks))
        counts = bitmaps.groupBy(*_WEEK_AND_FORM).agg(
            F.sum(F.bit_count("points")).alias("datapoint_count"),
            F.count_distinct("ticker", "accn").alias("filings"),
            F.count_distinct("ticker").alias("companies"),
            F.sum(F.bit_count("late")).alias("late_count"),
        )
        activity_table.merge(counts)

    is_late = F.datediff(_received_date(), parse_date("filed")) > LATE_AFTER_DAYS
    arrivals = feed.select(
        F.trunc(_received_date(), "week").alias("week_start"),
        F.coalesce("form", F.lit("UNKNOWN")).alias("form"),
        "ticker",
        "accn",
        bitmap_word_index("point_id"),
        bitmap_bit_mask("point_id").alias("points"),
        F.when(is_late, bitmap_bit_mask("point_id")).otherwise(0).alias("late"),
    )
    return for_each_batch(arrivals, process_batch, output_dir)


def run_stream_ingest_datapoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return stored datapoint counts by received date and status."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    job = partial(ingest_datapoints, output_dir=output_dir)
    replay(tables.datapoints, job, output_dir)
    return (
        clean_datapoint_log(spark, output_dir)
        .read()
        .union(quarantined_datapoint_log(spark, output_dir).read())
        .groupBy("received_date", "status")
        .agg(F.count("*").alias("datapoint_count"))
    )


def run_stream_filing_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the stored weekly activity counts."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    feed = tables.datapoints.select(
        "point_id", "ticker", "accn", "form", "filed", "received_at"
    )
    replay(feed, partial(monitor_activity, output_dir=output_dir), output_dir)
    return weekly_activity(spark, output_dir).read()
