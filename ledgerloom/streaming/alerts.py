"""Restatement alerts for figures whose value changes between consecutively received datapoints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import to_epoch_hours
from ledgerloom.model import FIGURE_KEY, MONEY_TYPE
from ledgerloom.normalize.amounts import figure_datapoints
from ledgerloom.operators.narrowing import filter_by_keys
from ledgerloom.operators.skew import (
    ROWS_PER_TASK,
    estimate_num_partitions,
    with_previous,
)
from ledgerloom.sources.parquet_table import ParquetTable, filer_group
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sinks import PartitionedBatchLog, for_each_batch
from ledgerloom.workspace import cached, materialize, new_scratch_path

_OBSERVATION_COLUMNS = ["point_id", *FIGURE_KEY, "val", "received_at"]
_SERIES_KEY = ["ticker", "tag"]
_SERIES_BUCKETS = 2**16
_MAX_FILES_PER_TASK = 32
_FIGURE_SCHEMA = f"point_id bigint, ticker string, tag string, start_date date, end_date date, val {MONEY_TYPE}"


def restatement_alerts(spark: SparkSession, output_dir: str) -> ParquetTable:
    schema = f"{_FIGURE_SCHEMA}, previous_point_id bigint, previous_val {MONEY_TYPE}"
    path = f"{output_dir}/restatement_alerts"
    return ParquetTable(
        spark, path, schema, ["point_id"], year="end_date", by_filer=True
    )


def _observation_log(spark: SparkSession, output_dir: str) -> PartitionedBatchLog:
    """Return the log of all received datapoints, partitioned by period end year and filer group.

    A filing covers one filer and recent periods, so it affects few partitions, and older partitions
    eventually stop changing.
    """
    group = filer_group(spark, f"{output_dir}/sightings")
    schema = f"{_FIGURE_SCHEMA}, received_at timestamp_ntz"
    partition_key = F.concat_ws("_", F.year("end_date"), group)
    return PartitionedBatchLog(spark, f"{output_dir}/sightings", schema, partition_key)


def maintain_restatement_alerts(feed: DataFrame, output_dir: str) -> DataStreamWriter:
    """Alert on each datapoint whose value differs from the previous one received for its figure.

    Late rows are ordered by `received_at`, so they can update or retract the next row's alert.
    This requires a figure's full history, which is kept in a table because it may be too large for
    one state store row. Each micro-batch reads only the partitions that contain its figures.
    """
    history = _observation_log(feed.sparkSession, output_dir)
    alerts = restatement_alerts(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_df:
            partitions = new_df.agg(F.collect_set(history.shelf)).first()[0]
            prior_df = history.read(partitions).where(F.col("batch") < batch_id)
            history.append(
                new_df,
                batch_id,
                FIGURE_KEY,
                gather=len(partitions) > _MAX_FILES_PER_TASK,
            )
            alerts.merge(
                _alert_changes_for_batch(new_df, prior_df, batch_id),
                remove_if="withdrawn",
            )

    return for_each_batch(
        figure_datapoints(feed).select(*_OBSERVATION_COLUMNS), process_batch, output_dir
    )


def _alert_changes_for_batch(
    new_df: DataFrame, prior_df: DataFrame, batch_id: int
) -> DataFrame:
    """Apply `_alert_changes` to a micro-batch and the matching observations in `prior_df`.

    Rows are partitioned by series (ticker and tag), so a single shuffle serves the lookup,
    deduplication and sort. Skewed series are detected by counting rows per hash bucket, and are
    partitioned by figure and hour instead.
    """
    new_df = new_df.withColumn("batch", F.lit(batch_id))
    series_df = materialize(new_df.groupBy(*_SERIES_KEY).count())
    counts_df = series_df.unionByName(
        prior_df.select(*_SERIES_KEY, F.lit(1).alias("count"))
    )
    bucket = F.pmod(F.xxhash64(*_SERIES_KEY), F.lit(_SERIES_BUCKETS))
    size = F.col("size")
    bucket_sizes_df = counts_df.groupBy(bucket.alias("bucket")).agg(
        F.sum("count").alias("size")
    )
    skewed_buckets_agg = F.collect_list(F.when(size > ROWS_PER_TASK, F.col("bucket")))
    row_count, skewed_buckets = bucket_sizes_df.agg(
        F.sum(size), skewed_buckets_agg
    ).first()
    is_skewed = bucket.isin(skewed_buckets)
    num_partitions = estimate_num_partitions(prior_df, row_count or 0)
    # Both sides are co-partitioned, so their union needs no further shuffle.
    matched_df = filter_by_keys(
        prior_df.where(~is_skewed),
        series_df.where(~is_skewed).select(*_SERIES_KEY),
        num_partitions,
    )
    added_df = (
        new_df.where(~is_skewed)
        .dropna(subset=_SERIES_KEY)
        .repartition(num_partitions, *_SERIES_KEY)
    )
    changes_df = _alert_changes(matched_df.unionByName(added_df), batch_id)
    if skewed_buckets:
        # Hashing after the aggregate gives this side its own shuffle, which AQE needs to split a
        # hot key. Hash collisions only add rows that do not affect the result.
        added_df = new_df.where(is_skewed)
        keys_df = materialize(
            added_df.select(*FIGURE_KEY).distinct().select(_figure_hash())
        )
        matched_df = filter_by_keys(
            prior_df.where(is_skewed).select("*", _figure_hash()), keys_df
        )
        affected_df = matched_df.drop("figure").unionByName(added_df)
        changes_df = changes_df.unionByName(_alert_changes(affected_df, batch_id))
    return changes_df


def _figure_hash() -> Column:
    return F.xxhash64(*FIGURE_KEY).alias("figure")


def _alert_changes(df: DataFrame, batch_id: int) -> DataFrame:
    """Return alerts to upsert or retract for the batch's new observations and their successors."""
    deduped_df = df.groupBy(*_OBSERVATION_COLUMNS).agg(
        (F.min("batch") == batch_id).alias("is_new")
    )
    lagged_df = with_previous(
        deduped_df,
        keys=FIGURE_KEY,
        order=["received_at", "point_id"],
        stretch=to_epoch_hours("received_at"),
        columns=["point_id", "val", "is_new"],
    )
    is_alert = F.col("val") != F.col("previous.val")
    should_write = F.when(F.col("is_new"), is_alert).otherwise(F.col("previous.is_new"))
    return lagged_df.where(should_write).withColumns(
        {
            "previous_point_id": F.col("previous.point_id"),
            "previous_val": F.col("previous.val"),
            "withdrawn": ~is_alert,
        }
    )


def run_stream_restatement_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return the alerts still active at the end."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    job = partial(maintain_restatement_alerts, output_dir=output_dir)
    replay(tables.datapoints.drop("accn", "fy", "fp", "form", "filed"), job, output_dir)
    return restatement_alerts(spark, output_dir).read()
