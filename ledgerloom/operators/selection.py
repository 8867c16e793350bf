"""Select the top-ranked rows of each group, pruning lower-ranked rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.model import FieldAccessor

Columns = Sequence[Column | str]

_NULL_DATE_SORT_KEY = 2**31 - 1


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Columns, columns: Columns
) -> DataFrame:
    """Return `keys` and `columns` of each group's first row by ascending `order`, nulls first."""
    first_row = F.min_by(F.struct(*columns), F.struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Columns, columns: Columns
) -> DataFrame:
    """Return `keys` and `columns` of each group's last row by ascending `order`."""
    last_row = F.max_by(F.struct(*columns), F.struct(*order))
    return rows.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Columns, limit: int, rank_name: str
) -> DataFrame:
    """Return the first `limit` rows of each group by `order`, numbered from 1 in `rank_name`.

    Spark plans a window group limit on both sides of the shuffle, so a task emits at most `limit`
    rows per group, provided `limit` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_name, rank).where(F.col(rank_name) <= limit)


def latest_first(date_col: str, field: FieldAccessor = F.col) -> Column:
    """Return an ascending sort key that puts the latest date first and nulls last."""
    return F.coalesce(-F.unix_date(field(date_col)), F.lit(_NULL_DATE_SORT_KEY))


def nulls_last(column: str, field: FieldAccessor = F.col) -> list[Column]:
    """Return sort keys that order `column` ascending with nulls last."""
    return [F.isnull(field(column)), field(column)]
