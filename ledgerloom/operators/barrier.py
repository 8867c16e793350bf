"""An optimization barrier that prevents expensive expressions from being re-evaluated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace `columns`, evaluating each exactly once per row.

    The optimizer inlines a plain projection into every downstream filter that references it.
    Emitting the columns from a single-row generator prevents this. Filters on other columns are
    still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, F.inline(F.array(computed)))
