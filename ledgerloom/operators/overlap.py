"""An exact set similarity join that avoids generating every pair of sets with a common element.

An element that occurs in n sets would produce n squared pairs. However, a pair that must share t
elements is still found if fewer than t of a set's elements are excluded from the search. This is
the prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007). Each set's
most frequent elements form its suffix, which is only checked afterwards, for candidate pairs that
can still reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import join_group_values, with_group_aggregates
from ledgerloom.workspace import materialize

# An element is frequent if it occurs in more than this many sets.
FREQUENT_ELEMENT_THRESHOLD = 16

# Number of fingerprint buckets used to break ties between equally frequent elements.
_NUM_BUCKETS = 4096

_FINGERPRINT_COLUMNS = ["print_1", "print_2"]
_PAIR_COLUMNS = ["owner", "size", "needed", "partner", "partner_size"]


def find_overlapping_sets(
    memberships: DataFrame,
    set_id_col: str,
    element_cols: Sequence[str],
    min_shared: int,
    min_percent: int,
    frequency_threshold: int = FREQUENT_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Find set pairs sharing at least `min_shared` elements and `min_percent` of the smaller set.

    `set_id_col` identifies the set and `element_cols` an element, which is shuffled as a 128-bit
    fingerprint. Duplicates count once. The result has `owner, size, partner, partner_size, shared`,
    with the smaller set as the owner.
    """
    fingerprint = [
        F.xxhash64(F.lit(name), *element_cols).alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]
    members = memberships.select(*fingerprint, F.col(set_id_col).alias("owner"))
    members = members.where(F.isnotnull("owner"))
    shared = materialize(_shared_elements(members.distinct(), min_shared, min_percent))
    infrequent = shared.where(F.col("holders") <= frequency_threshold)
    frequent = shared.where(F.col("holders") > frequency_threshold)
    if frequent.isEmpty():
        pairs = _count_meetings(infrequent, infrequent)
    else:
        flagged = materialize(_flag_suffix_elements(frequent))
        prefix_elements = infrequent.unionByName(
            flagged.where(~F.col("held_back")).drop("held_back")
        )
        pairs = _add_suffix_overlap(_count_meetings(prefix_elements, shared), flagged)
    return pairs.where(F.col("shared") >= F.col("needed")).drop("needed")


def _shared_elements(
    members: DataFrame, min_shared: int, min_percent: int
) -> DataFrame:
    """Return memberships of elements in multiple sets, with set `size` and `needed` overlap."""
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    frequency = F.count("*").alias("holders")
    shared = with_group_aggregates(
        members, _FINGERPRINT_COLUMNS, [frequency], "owner", F.col("holders") > 1
    )
    eligible_sets = sizes.where(F.col("size") >= min_shared)
    required_overlap = F.greatest(
        F.ceil(F.col("size") * min_percent / 100), F.lit(min_shared)
    )
    shared_with_sizes = join_group_values(
        shared, eligible_sets, ["owner"], _FINGERPRINT_COLUMNS[0], "inner", size="size"
    )
    return shared_with_sizes.withColumn("needed", required_overlap)


def _count_meetings(searched: DataFrame, members: DataFrame) -> DataFrame:
    """Count how many of each set's `searched` elements occur in each larger set."""
    partners = members.selectExpr(
        *_FINGERPRINT_COLUMNS, "owner AS partner", "size AS partner_size"
    )
    is_larger = F.struct("size", "owner") < F.struct("partner_size", "partner")
    matches = searched.join(partners, _FINGERPRINT_COLUMNS).where(is_larger)
    return matches.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _flag_suffix_elements(crowded: DataFrame) -> DataFrame:
    """Flag up to `needed - 1` of each set's most frequent elements as its suffix.

    The window runs over per-bucket counts, so a very large set is never sorted in one task.
    """
    frequency_bucket = F.col("holders") * _NUM_BUCKETS + F.pmod(
        _FINGERPRINT_COLUMNS[0], F.lit(_NUM_BUCKETS)
    )
    bucketed = crowded.withColumn("crowding", frequency_bucket)
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("crowding"))
    cutoffs = (
        bucketed.groupBy("owner", "needed", "crowding")
        .count()
        .withColumn("fits", F.sum("count").over(frequency_window) < F.col("needed"))
        .where("fits")
        .groupBy("owner")
        .agg(F.min("crowding").alias("cutoff"))
    )
    is_suffix = F.coalesce(F.col("crowding") >= F.col("cutoff"), F.lit(False))
    with_cutoffs = join_group_values(
        bucketed, cutoffs, ["owner"], _FINGERPRINT_COLUMNS[0]
    )
    return with_cutoffs.withColumn("held_back", is_suffix).drop("crowding", "cutoff")


def _add_suffix_overlap(pairs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add suffix matches to the overlap counts of pairs that can still reach the threshold."""
    suffix_elements = flagged.where("held_back").select("owner", *_FINGERPRINT_COLUMNS)
    suffix_sizes = suffix_elements.groupBy("owner").agg(F.count("*").alias("reserve"))
    upper_bound = F.col("shared") + F.coalesce("reserve", F.lit(0))
    candidates = materialize(
        pairs.join(suffix_sizes, "owner", "left").where(upper_bound >= F.col("needed"))
    )
    partners = flagged.select(F.col("owner").alias("partner"), *_FINGERPRINT_COLUMNS)
    matches = candidates.join(suffix_elements, "owner").join(
        partners, [*_FINGERPRINT_COLUMNS, "partner"], "left_semi"
    )
    counts = candidates.select(*_PAIR_COLUMNS, "shared").union(
        matches.select(*_PAIR_COLUMNS, F.lit(1))
    )
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
