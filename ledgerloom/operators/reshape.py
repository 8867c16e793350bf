"""Pivot and unpivot between long-format facts and wide company-year rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.model import COMPANY_YEAR_KEY


def spread(
    labels: Sequence[str], label_col: str = "line_item", value: str = "value"
) -> list[Column]:
    """Build aggregate expressions that pivot each of `labels` into a column.

    Unlike `pivot` they shuffle once, and unlike `max(when(...))` each row updates only its own
    column, which halves the runtime for decimals.
    """
    escaped_labels = {
        name: name.replace("\\", "\\\\").replace("'", "\\'") for name in labels
    }
    return [
        F.expr(f"max({value}) FILTER (WHERE {label_col} = '{escaped}')").alias(name)
        for name, escaped in escaped_labels.items()
    ]


def unpivot_columns(columns: Sequence[str], label_col: str, value: str) -> Column:
    """Build a generator that emits one `label_col, value` row per column, reversing `spread`."""
    values_by_name = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
    return F.explode(values_by_name).alias(label_col, value)


def pivot_all_company_years(facts: DataFrame, items: Sequence[str]) -> DataFrame:
    """Pivot `items` into columns for every company-year with a fact for any line item."""
    return facts.groupBy(*COMPANY_YEAR_KEY).agg(*spread(items))


def pivot_matching_company_years(facts: DataFrame, items: Sequence[str]) -> DataFrame:
    """Pivot `items` into columns for the company-years with a row for at least one of them."""
    return pivot_all_company_years(facts.where(F.col("line_item").isin(*items)), items)


def with_subsector(
    company_years: DataFrame, companies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `subsector` with a shuffle hash join, so each task holds one partition of `companies`.

    Spark would otherwise broadcast the table based on its on-disk size, which is far smaller than
    its in-memory size.
    """
    return company_years.join(
        companies.select("ticker", "subsector").hint("shuffle_hash"), "ticker", how
    )
