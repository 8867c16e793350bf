"""Skew-resistant joins and windows for groups too large for one task.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when a group's aggregate is joined back to its rows. These joins salt each row
with a hash of its identifier, so the salt is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COLUMN = "_lane"
ROWS_PER_TASK = 250_000

_BITS_IN_LONG = 64
# Salt buckets are hashed to tasks, so several small ones per task balance better than a large one.
_SALTS_PER_TASK = 8


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which sets how finely groups are salted."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Return a partition count targeting `ROWS_PER_TASK` rows each, with at least one per core.

    AQE sizes partitions by compressed bytes, but the data can expand twentyfold in a sort or an
    aggregation. Triggers a count of `rows` unless `row_count` is given.
    """
    num_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    return max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)


def with_salt(
    rows: DataFrame, spread_by: str, num_salts: int | None = None
) -> DataFrame:
    """Add a salt hashed from `spread_by`. `num_salts` defaults to the shuffle partition count."""
    salt = F.pmod(
        F.xxhash64(spread_by), F.lit(num_salts or get_shuffle_partitions(rows))
    )
    return rows.withColumn(SALT_COLUMN, salt.cast("int"))


def all_salts(rows: DataFrame, num_salts: int | None = None) -> Column:
    """Return an array of every salt value that `with_salt` can assign."""
    return F.sequence(F.lit(0), F.lit((num_salts or get_shuffle_partitions(rows)) - 1))


def join_group_values(
    rows: DataFrame,
    group_values: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    size: str | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join `group_values`, which has one row per group, onto `rows`, salting on `spread_by`.

    A fixed number of salts is allocated in proportion to group size, so only a few large groups are
    replicated, however many groups there are. Sizes are counted in a second pass over `rows` unless
    `size` names a column of `group_values` that approximates them. They do not affect the result.

    With `shuffle`, a shuffle hash join is used: neither side is broadcast or sorted, and each task
    holds only its own groups.
    """
    if size:
        sizes = group_values.select(*keys, F.col(size).alias("_size"))
    else:
        sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    share = F.try_divide("_size", sizes.agg(F.sum("_size")).scalar())
    allocated_salts = F.ceil(
        share * _SALTS_PER_TASK * get_shuffle_partitions(rows)
    ).alias("_lanes")
    hot_keys = F.broadcast(
        sizes.select(*keys, allocated_salts).where(F.col("_lanes") > 1)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_lanes")
        )

    salted = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated = add_salt(group_values, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if shuffle:
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_on_used_salts(
    rows: DataFrame,
    group_values: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like `join_group_values`, but replicate each group only to the salts its rows use.

    Suits many small groups. Takes a second pass over the keys, so `rows` should be cheap to read.
    """
    salted = with_salt(rows, spread_by)
    replicated = (
        salted.select(*keys, SALT_COLUMN).distinct().join(group_values, list(keys))
    )
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level `aggregates` to each row, keeping only the groups that satisfy `having`.

    Each group's result is replicated only to the salts its rows use, tracked in a 64-bit mask, so
    this also suits tables where most groups are tiny. Both sides of the join come directly from a
    shuffle, so AQE can split any partition that is still skewed. Neither side is broadcast, because
    Spark estimates the size of exploded rows from their size before the explode. Rows with a null
    key are dropped.
    """
    salted = with_salt(rows, spread_by, _BITS_IN_LONG)
    salt_bitmask = F.expr(f"bit_or(shiftleft(1L, {SALT_COLUMN}))").alias("_used")
    groups = salted.groupBy(*keys).agg(salt_bitmask, *aggregates)
    if having is not None:
        groups = groups.where(having)
    used_salts = F.filter(
        all_salts(rows, _BITS_IN_LONG), lambda salt: F.getbit("_used", salt) == 1
    )
    replicated = groups.withColumn(SALT_COLUMN, F.explode(used_salts)).drop("_used")
    return salted.join(replicated.hint("merge"), [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row (null for the first).

    `stretch` splits a group into consecutive buckets, so it must be non-decreasing in `order`. Each
    bucket is sorted independently. Only the buckets' first rows share a window partition, where
    each one looks up the last row of the preceding bucket.
    """
    payload = F.struct(*columns)
    bucket_window = Window.partitionBy("_stretch", *keys).orderBy(*order)
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = rows.withColumn("_stretch", stretch).withColumns(
        {
            "_within": F.lag(payload).over(bucket_window),
            "_ending": F.last(payload).over(full_frame),
        }
    )
    bucket_or_null = F.when(F.col("_within").isNotNull(), F.col("_stretch"))
    prior_end = F.lag("_ending").over(
        Window.partitionBy(*keys, bucket_or_null).orderBy("_stretch")
    )
    return bucketed.select(
        *rows.columns, F.coalesce("_within", prior_end).alias("previous")
    )
