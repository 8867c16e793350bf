"""Entity resolution for issuers listed on the roster under multiple tickers or CIKs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.skew import with_group_aggregates
from ledgerloom.sources.tables import InputTables


def issuer_families(roster: DataFrame) -> DataFrame:
    """Group entries into families, the connected components formed by shared tickers or CIKs.

    Share classes and reorganized issuers would otherwise count as their own peers. `family_id` is
    the family's lowest `entry_id`.
    """
    identifiers = F.array(F.col("cik").cast("string"), F.nullif("ticker", F.lit("")))
    entry_identifiers = roster.select(
        "entry_id", F.posexplode(identifiers).alias("kind", "identifier")
    ).dropna()
    # Linking to the lowest entry ID per identifier connects its entries with just one edge each.
    min_entry_id = F.min("entry_id").alias("first_holder")
    edges = with_group_aggregates(
        entry_identifiers, ["kind", "identifier"], [min_entry_id], "entry_id"
    )
    components = connected_components(edges, "entry_id", "first_holder").toDF(
        "entry_id", "family_id"
    )
    members = roster.join(components, "entry_id", "left").select(
        "entry_id", F.coalesce("family_id", "entry_id").alias("family_id")
    )
    family_size = F.count("*").alias("family_size")
    families = with_group_aggregates(members, ["family_id"], [family_size], "entry_id")
    return families.select("entry_id", "family_id", "family_size")


def run_issuer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roster entries that belong to the same issuer."""
    return issuer_families(InputTables(spark, data_dir).roster)
