"""Incrementally update normalized facts as company documents land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.ingest.documents import CORRUPT, with_status, with_ticker
from ledgerloom.ingest.roster import get_roster_companies
from ledgerloom.normalize.incremental import normalize_changes, normalized_table
from ledgerloom.normalize.statements import explode_statement_facts
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sinks import BatchLog, for_each_batch
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import new_scratch_path


def corrupt_documents(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the quarantine log of corrupt company file landings, including superseded ones."""
    return BatchLog(
        spark, f"{output_dir}/quarantine/corrupt_landings", SCHEMAS["raw_documents"]
    )


def normalize_landings(
    landings: DataFrame, companies: DataFrame, tag_map: TagMap, output_dir: str
) -> DataStreamWriter:
    """Normalize a stream of landings into facts, quarantining corrupt documents.

    A newer landing replaces its company's facts, or deletes them if it is corrupt. An older landing
    that arrives late leaves the facts unchanged.
    """
    table = normalized_table(landings.sparkSession, output_dir)
    quarantine_log = corrupt_documents(landings.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        corrupt_df = with_status(with_ticker(batch_df)).where(
            F.col("status") == CORRUPT
        )
        quarantine_log.append(corrupt_df.select(*batch_df.columns), batch_id)
        normalize_changes(table, batch_df, companies, tag_map)

    return for_each_batch(landings, process_batch, output_dir)


def run_stream_normalize_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all landings as a stream and return the stored facts with their source landing IDs."""
    tables, output_dir = InputTables(spark, data_dir), output_dir or new_scratch_path(
        spark, "stream"
    )

    def build_writer(landings: DataFrame) -> DataStreamWriter:
        companies = get_roster_companies(tables.roster)
        return normalize_landings(landings, companies, tables.tag_map, output_dir)

    replay(tables.landings, build_writer, output_dir)
    normalized_df = normalized_table(spark, output_dir).read()
    return explode_statement_facts(normalized_df, "landing_id").drop("statement_type")
