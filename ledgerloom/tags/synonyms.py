"""Detect likely synonyms: tags that repeatedly report the same value in the same filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import US_GAAP
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.overlap import find_overlapping_sets
from ledgerloom.operators.skew import with_group_aggregates
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap

# Identifies one value in one filing. Zeros are excluded because unrelated tags often share them.
_MATCH_KEY = ["ticker", "accn", "unit", "period_start", "period_end", "val"]


def tag_synonym_candidates(
    datapoints: DataFrame, min_shared: int = 3, min_percent: int = 5
) -> DataFrame:
    """Return tag pairs sharing at least `min_shared` values and `min_percent` of the rarer tag's."""
    eligible = datapoints.where(
        (F.col("taxonomy") == US_GAAP)
        & (F.col("val") != 0)
        & F.isnotnull("accn")
        & F.isnotnull("period_end")
    )
    tag_structs = [
        F.struct(F.col(tag_col).alias("tag"), F.col(size_col).alias("cells"))
        for tag_col, size_col in (("owner", "size"), ("partner", "partner_size"))
    ]
    first = F.least(*tag_structs)
    second = F.greatest(*tag_structs)
    return find_overlapping_sets(
        eligible, "tag", _MATCH_KEY, min_shared, min_percent
    ).select(
        first["tag"].alias("tag_a"),
        second["tag"].alias("tag_b"),
        F.col("shared").alias("shared_cells"),
        first["cells"].alias("cells_a"),
        second["cells"].alias("cells_b"),
    )


def tag_synonym_groups(candidates: DataFrame, tag_map: TagMap) -> DataFrame:
    """Group synonym pairs into connected components and list each group's mapped line items."""
    components = connected_components(candidates, "tag_a", "tag_b").toDF(
        "tag", "group_tag"
    )
    mappings = tag_map.priorities(candidates.sparkSession)
    items_by_tag = mappings.groupBy("tag").agg(
        F.collect_list("line_item").alias("own_items")
    )
    # Only mapped tags contribute, so the list size is bounded by the tag map.
    line_items = F.sort_array(F.array_distinct(F.flatten(F.collect_list("own_items"))))
    groups = with_group_aggregates(
        components.join(items_by_tag, "tag", "left"),
        ["group_tag"],
        [F.count("*").alias("group_size"), line_items.alias("line_items")],
        spread_by="tag",
    )
    return groups.select("tag", "group_tag", "group_size", "line_items")


def run_tag_synonym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tags that often report the same value in the same filing."""
    return tag_synonym_candidates(InputTables(spark, data_dir).datapoints)


def run_tag_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags that report the same values into synonym groups."""
    tables = InputTables(spark, data_dir)
    return tag_synonym_groups(tag_synonym_candidates(tables.datapoints), tables.tag_map)
