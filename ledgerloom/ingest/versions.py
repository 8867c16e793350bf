"""Diff consecutive versions of each company's document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import to_epoch_hours
from ledgerloom.ingest.documents import (
    DATAPOINT_FIELDS,
    LANDING_ORDER,
    PARSED,
    flatten_facts,
    with_facts,
    with_status,
    with_ticker,
)
from ledgerloom.operators.skew import with_previous
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize


def _pair_consecutive_landings(landings: DataFrame) -> DataFrame:
    """Pair each valid landing of a company file with the previous valid landing."""
    valid_landings = with_status(with_ticker(landings)).where(F.col("status") == PARSED)
    lagged = with_previous(
        valid_landings.select("file_name", *LANDING_ORDER),
        keys=["file_name"],
        order=LANDING_ORDER,
        stretch=to_epoch_hours("landed_at"),
        columns=["landing_id"],
    )
    previous_id = F.col("previous.landing_id").alias("previous_landing_id")
    return lagged.select("landing_id", "file_name", previous_id).dropna()


def document_version_diff(landings: DataFrame) -> DataFrame:
    """Count the distinct datapoints that each download added, removed and kept.

    Formatting, ordering and duplicates are ignored, so only actual source revisions are reported.
    """
    landing_pairs = materialize(_pair_consecutive_landings(landings))
    ids_by_side = F.create_map(
        F.lit(True), "landing_id", F.lit(False), "previous_landing_id"
    )
    # A landing has at most two roles: the new side of one comparison and the old side of the next.
    roles = (
        landing_pairs.select(
            F.col("landing_id").alias("comparison"), F.explode(ids_by_side)
        )
        .groupBy(F.col("value").alias("landing_id"))
        .agg(
            F.collect_list(F.struct("comparison", F.col("key").alias("is_new"))).alias(
                "roles"
            )
        )
    )
    facts_with_roles = with_facts(landings.join(roles, "landing_id")).select(
        "roles", "facts"
    )
    presence_flags = (
        flatten_facts(facts_with_roles)
        .select("*", F.inline("roles"))
        .groupBy("comparison", "taxonomy", "tag", "unit", *DATAPOINT_FIELDS)
        .agg(F.max("is_new").alias("in_new"), (~F.min("is_new")).alias("in_old"))
    )
    in_new, in_old = F.col("in_new"), F.col("in_old")
    counts = presence_flags.groupBy(F.col("comparison").alias("landing_id")).agg(
        F.count_if(~in_old).alias("added"),
        F.count_if(~in_new).alias("removed"),
        F.count_if(in_new & in_old).alias("kept"),
    )
    return landing_pairs.join(counts, "landing_id", "left").fillna(
        0, ["added", "removed", "kept"]
    )


def run_document_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download of a document with the previous one."""
    return document_version_diff(InputTables(spark, data_dir).landings)
