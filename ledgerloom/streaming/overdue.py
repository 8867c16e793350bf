"""Alerts for companies whose next annual filing is overdue.

A missing filing produces no event, so each batch advances the feed's event-time clock and all
companies are evaluated against it. This reads one row per filing, never rescans the datapoints,
and writes only the partitions in which an alert changed.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.model import ANNUAL_FORM, FULL_YEAR_DAYS
from ledgerloom.sources.files import Files
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sinks import for_each_batch
from ledgerloom.workspace import new_scratch_path

_FILING = ["ticker", "accn"]
_ALERT = ["ticker", "last_filing_day"]
_FILING_SCHEMA = "ticker string, accn string, day date"
_ALERT_SCHEMA = (
    "ticker string, last_filing_day date, due_day date, next_filing_day date, days_overdue int, "
    "status string"
)


def overdue_alerts_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    path = f"{output_dir}/overdue_filers"
    return ParquetTable(spark, path, _ALERT_SCHEMA, _ALERT, year="last_filing_day")


def overdue_filers(filings: DataFrame, as_of_date: date, due_days: int) -> DataFrame:
    """Return an alert for each gap of more than `due_days` between a company's filing dates.

    The gap after the latest filing is measured up to `as_of_date`.
    """
    filing_dates = filings.select(
        "ticker", F.col("day").alias("last_filing_day")
    ).distinct()
    next_filing_date = F.lead("last_filing_day").over(
        Window.partitionBy("ticker").orderBy(_ALERT[1])
    )
    due_date = F.date_add("last_filing_day", due_days)
    alert_cols = {
        "due_day": due_date,
        "next_filing_day": next_filing_date,
        "days_overdue": F.datediff(
            F.coalesce(next_filing_date, F.lit(as_of_date)), due_date
        ),
        "status": F.when(next_filing_date.isNull(), "open").otherwise("closed"),
    }
    return filing_dates.withColumns(alert_cols).where("days_overdue > 0")


def watch_for_overdue_filers(
    feed: DataFrame, output_dir: str, due_days: int = FULL_YEAR_DAYS[1]
) -> DataStreamWriter:
    """Update the overdue alerts on each batch.

    A filing's date is the earliest received date of its rows, even if they arrive out of order.
    """
    spark = feed.sparkSession
    clock_dir = f"{output_dir}/clock"
    fs = Files(spark, output_dir)
    alerts = overdue_alerts_table(spark, output_dir)
    filings = ParquetTable(
        spark, f"{output_dir}/filings", _FILING_SCHEMA, _FILING, by_filer=True
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if not (max_date := batch_df.agg(F.max("day")).first()[0]):
            return
        fs.make_folder(f"{clock_dir}/{max_date}")
        annual_rows = batch_df.where(
            (F.col("form") == ANNUAL_FORM) & F.isnotnull("accn")
        )
        incoming = annual_rows.groupBy(*_FILING).agg(F.min("day").alias("day"))
        existing = filings.read_for_update().withColumnRenamed("day", "known")
        filings.merge(
            incoming.join(existing, _FILING, "left").where(
                "known IS NULL OR day < known"
            )
        )

        as_of_date = date.fromisoformat(fs.names_in(clock_dir)[-1])
        overdue = overdue_filers(filings.read(), as_of_date, due_days)
        alert_struct = F.struct(*overdue.columns)
        stored_alerts = alerts.read_for_update().select(
            *_ALERT, alert_struct.alias("stored")
        )
        changes = overdue.join(stored_alerts, _ALERT, "full").where(
            ~F.equal_null("stored", alert_struct)
        )
        alerts.merge(
            changes.withColumn("withdrawn", F.isnull("status")), remove_if="withdrawn"
        )

    dated_feed = feed.withColumn("day", F.col("received_at").cast("date"))
    return for_each_batch(dated_feed, process_batch, output_dir)


def run_stream_overdue_filers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return both open and closed alerts for overdue annual filings."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    feed = tables.datapoints.select("ticker", "accn", "form", "received_at")
    replay(feed, partial(watch_for_overdue_filers, output_dir=output_dir), output_dir)
    return overdue_alerts_table(spark, output_dir).read()
