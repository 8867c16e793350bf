"""Detect figures filed at the wrong unit scale, such as dollars instead of thousands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import item_history_window
from ledgerloom.model import FACT_COLUMNS
from ledgerloom.sources.tables import InputTables

_UNIT_SCALE_FACTOR = 1000.0


def find_unit_scale_errors(facts: DataFrame, max_factor: float = 3.0) -> DataFrame:
    """Flag values that differ from both neighbours by a power of 1,000, and suggest a correction.

    The neighbours are the item's nearest earlier and later non-zero values. Both must have the same
    sign as the value and be within `max_factor` of `suggested_value`, which avoids flagging a real
    change in scale or a series that merely crosses zero.
    """
    value = F.col("value")
    neighbour_cols = {
        "previous_value": F.lag(value).over(item_history_window()),
        "next_value": F.lead(value).over(item_history_window()),
    }
    amount = value.cast("double")
    scale_exponent = F.round(
        F.log(_UNIT_SCALE_FACTOR, amount / F.col("previous_value"))
    ).cast("int")
    suggested_value = F.col("suggested_value")
    is_near_previous, is_near_next = (
        (suggested_value / F.col(name)).between(1 / max_factor, max_factor)
        for name in neighbour_cols
    )
    return (
        facts.where(value != 0)
        .select(*FACT_COLUMNS)
        .withColumns(neighbour_cols)
        .withColumn("power_of_thousand", scale_exponent)
        .withColumn(
            "suggested_value",
            amount / F.pow(F.lit(_UNIT_SCALE_FACTOR), "power_of_thousand"),
        )
        .where((F.col("power_of_thousand") != 0) & is_near_previous & is_near_next)
    )


def run_unit_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are off by a power of 1,000 and suggest corrections."""
    return find_unit_scale_errors(InputTables(spark, data_dir).facts)
