"""Filter a large table by key using semi joins that minimize shuffle and I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.workspace import materialize

MAX_BROADCAST_IDS = 5_000_000
MAX_LISTED_KEYS = 200


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter wide `rows` to those whose numeric ID is in the single-column DataFrame `ids`."""
    return rows.join(_with_join_hint(materialize(ids)), ids.columns, "left_semi")


def _with_join_hint(ids: DataFrame) -> DataFrame:
    """Hint a broadcast join for up to `MAX_BROADCAST_IDS` IDs, filtering rows as they are read.

    Above that, hint a shuffle hash join, which shuffles the rows once but avoids a sort.
    """
    return ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash")


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Semi-join `rows` on all columns of `keys`, which must be distinct and non-null.

    Up to `MAX_LISTED_KEYS`, the keys are also pushed down as literal filters, so the scan can skip
    files and row groups. If `tasks` is set, the result has that many partitions, hashed by key.
    """
    collected_keys = keys.take(MAX_LISTED_KEYS + 1)
    if len(collected_keys) <= MAX_LISTED_KEYS:
        for name in keys.columns:
            rows = rows.where(F.col(name).isin({key[name] for key in collected_keys}))
    if tasks:
        # A join would replace a bare repartition with a shuffle at the session's partition count.
        keys = keys.repartition(tasks, *keys.columns).distinct().hint("merge")
    return rows.join(keys, keys.columns, "left_semi")
