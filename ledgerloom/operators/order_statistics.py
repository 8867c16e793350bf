"""Compute exact medians, quantiles and ranks without collecting a whole group in one task.

`percentile` holds all of a group's values in one aggregation buffer, and `percent_rank` sorts them
in one task. Here rows are range-partitioned by group and value, so a large group is split as often
as needed, regardless of skew or ties. A "piece" is one group's rows within one range partition.
Each piece is sorted independently, and one summary row per piece gives its offset in the group.

The logic is written in SQL so that catalog views can reuse it. Range boundaries are sampled, but
Spark evaluates a subquery with `spark_partition_id()` only once, so all its consumers see the same
partitioning.

Values must be finite numbers or null. Rows with a null key belong to no group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import estimate_num_partitions

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Ordering:
    """SQL builder for sorting by `value` within each group of `keys`.

    Tied rows are distributed across pieces by `spread_by`. Each row represents `weight` values.
    `tasks` sets the number of partitions; if unset, Spark chooses it.
    """

    keys: Sequence[str]
    value: str
    spread_by: Sequence[str] = ()
    weight: str = "1"
    tasks: int | None = None

    def subqueries(self, source: str) -> str:
        """Build the CTEs `ranged` (range-partitioned `source`) and `pieces` (one row per piece).

        `_start` is a piece's offset in its group. Ties can span pieces, so `_lowest_from` gives the
        position where its minimum value starts and `_highest_to` where its maximum value ends.
        """
        keys, value = ", ".join(self.keys), self.value
        partition_by = f"PARTITION BY {keys}"
        sort_keys = ", ".join([keys, value, *self.spread_by])
        return f"""
            ranged AS (
                {self._ranged(source, sort_keys)}
            ), tallies AS (
                SELECT _range, {keys}, {value}, sum({self.weight}) AS _n FROM ranged GROUP BY ALL
            ), piece_ends AS (
                SELECT _range, {keys}, sum(_n) AS _rows, sum(nvl2({value}, _n, 0)) AS _values,
                    min({value}) AS _lowest, min_by(_n, {value}) AS _n_lowest,
                    max({value}) AS _highest, max_by(_n, {value}) AS _n_highest
                FROM tallies GROUP BY ALL
            ), piece_starts AS (
                SELECT *, sum(_values) OVER ({partition_by} ORDER BY _range) - _values AS _start,
                    sum(_values) OVER whole AS value_count, sum(_rows) OVER whole AS row_count
                FROM piece_ends WINDOW whole AS ({partition_by} ORDER BY _range {_UNBOUNDED_FRAME})
            ), piece_ties AS (
                SELECT *, min(_start + _values - _n_highest) OVER ({partition_by}, _highest) AS _from,
                    max(_start + _n_lowest) OVER ({partition_by}, _lowest) AS _to
                FROM piece_starts
            ), pieces AS (
                SELECT _range, {keys}, _start, value_count, row_count, _lowest, _highest,
                    if(lag(_highest) OVER along = _lowest, lag(_from) OVER along, _start)
                        AS _lowest_from,
                    if(lead(_lowest) OVER along = _highest, lead(_to) OVER along, _start + _values)
                        AS _highest_to
                FROM piece_ties WINDOW along AS (PARTITION BY {keys} ORDER BY _range)
            )"""

    def rows_with(self, summary_cte: str = "pieces", how: str = "INNER") -> str:
        """Build a `FROM` clause that joins each row of `ranged` to its piece's summary.

        The rows are already partitioned by piece, so only the summaries are shuffled and neither
        side is broadcast.
        """
        build_side = f"(SELECT /*+ SHUFFLE_HASH({summary_cte}) */ * FROM {summary_cte}) AS {summary_cte}"
        return f"ranged {how} JOIN {build_side} USING (_range, {', '.join(self.keys)})"

    def smaller(self) -> str:
        """Build SQL over `rows_with` that counts the group's values below the row's value."""
        count_expr = f"_start + rank() OVER ({self._piece_in_order}) - 1"
        return self.unless_null(
            f"if({self.value} = _lowest, _lowest_from, {count_expr})"
        )

    def not_greater(self) -> str:
        """Build SQL over `rows_with` that counts the group's values at or below the row's value."""
        count_expr = f"_start + count(*) OVER ({self._piece_in_order})"
        return self.unless_null(
            f"if({self.value} = _highest, _highest_to, {count_expr})"
        )

    def unless_null(self, expr: str) -> str:
        return f"if({self.value} IS NULL, NULL, {expr})"

    def values_at(self, positions: Mapping[str, str]) -> str:
        """Build the query used by the module-level `values_at` function."""
        in_row_range = f"BETWEEN _end - {self.weight} AND _end - 1"
        aggregates = (
            f"max({self.value}) FILTER (WHERE ({position}) {in_row_range}) AS {name}"
            for name, position in positions.items()
        )
        cumulative_window = f"({self._piece_in_order} ROWS UNBOUNDED PRECEDING)"
        return f"""
            SELECT {", ".join(self.keys)}, value_count, row_count,
                {", ".join(aggregates)}
            FROM (
                SELECT *, _start + sum({self.weight}) OVER {cumulative_window} AS _end
                FROM {self.rows_with("piece_starts")}
            )
            GROUP BY ALL"""

    def _ranged(self, source: str, sort_keys: str) -> str:
        piece_keys = ", ".join(["_range", *self.keys])
        partitions_arg = f"{self.tasks}, " if self.tasks else ""
        ranged_sql = f"""SELECT *, spark_partition_id() AS _range
            FROM (SELECT /*+ REPARTITION_BY_RANGE({partitions_arg}{sort_keys}) */ * FROM {source})"""
        if self.tasks:
            return f"SELECT /*+ REPARTITION({partitions_arg}{piece_keys}) */ * FROM ({ranged_sql})"
        return f"{ranged_sql}\nDISTRIBUTE BY {piece_keys}"

    @property
    def _piece_in_order(self) -> str:
        return f"PARTITION BY _range, {', '.join(self.keys)} ORDER BY {self.value} NULLS LAST"


def _num_partitions_if_large(df: DataFrame) -> int | None:
    """Return the estimated partition count if it exceeds the default parallelism.

    Otherwise return None, so that small inputs are not over-partitioned.
    """
    num_partitions = estimate_num_partitions(df)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def values_at(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Mapping[str, str]
) -> DataFrame:
    """Return the values at the given positions in each group, sorted in ascending order.

    Each of `positions` is a 0-based SQL expression over `value_count`, the group's number
    of non-null values. The result has one row per group: `keys`, `value_count`, `row_count` (nulls
    included) and a column per position, which is null if the position is out of range.
    """
    ordering = Ordering(
        keys, value_col, weight="count", tasks=_num_partitions_if_large(df)
    )
    query = f"WITH {ordering.subqueries('{counts}')} {ordering.values_at(positions)}"
    return df.sparkSession.sql(query, counts=df.groupBy(*keys, value_col).count())


def group_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float, output_col: str
) -> DataFrame:
    """Return each group's linearly interpolated quantile as `output_col`, with its `row_count`."""
    position = f"(value_count - 1) * {quantile!r}D"
    bounds = values_at(
        df,
        keys,
        value_col,
        {"_low": f"floor({position})", "_high": f"ceil({position})"},
    )
    low = F.col("_low")
    high = F.col("_high")
    weight = F.expr(f"{position} - floor({position})")
    interpolated = F.when(low == high, low).otherwise(
        low * (1 - weight) + high * weight
    )
    return bounds.select(*keys, interpolated.alias(output_col), "row_count")


def group_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median as `output_col`, with its `row_count`.

    For an even number of values, the two middle values are averaged.
    """
    return group_quantile(df, keys, value_col, 0.5, output_col)


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, spread_by: str
) -> DataFrame:
    """Add each row's rank statistics within its group; all four are null for a null value.

    `smaller` and `equal` count the group's rows with a smaller and an equal value, including the
    row itself. `value_count` counts the group's non-null values and `row_count` all of its rows.
    Tied rows are distributed across partitions by `spread_by`.
    """
    ordering = Ordering(
        keys, value_col, [spread_by], tasks=_num_partitions_if_large(df)
    )
    query = f"""
        WITH {ordering.subqueries("{rows}")}
        SELECT ranged.*, {ordering.smaller()} AS smaller,
            {ordering.not_greater()} - {ordering.smaller()} AS equal,
            {ordering.unless_null("value_count")} AS value_count,
            {ordering.unless_null("row_count")} AS row_count
        FROM {ordering.rows_with(how="LEFT")}"""
    return df.sparkSession.sql(query, rows=df).drop("_range")


def percent_rank(out_of: str) -> Column:
    """Return `smaller / (out_of - 1)` from the `with_ranks` columns, or 0 for a group of one."""
    return F.col("smaller") / F.greatest(F.col(out_of) - 1, F.lit(1))


def average_rank() -> Column:
    """Return the 1-based ascending rank, assigning tied values the mean of their ranks."""
    return F.col("smaller") + (F.col("equal") + 1) / 2


def descending_rank() -> Column:
    """Return the descending rank: one plus the number of greater values."""
    return F.col("value_count") - F.col("smaller") - F.col("equal") + 1
