"""Build and validate the line item dimension, with display names and per-item fact counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.outputs import write_table
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.constraints import line_item_rules
from ledgerloom.workspace import new_scratch_path

log = logging.getLogger(__name__)


def check_line_items(items: DataFrame, output_dir: str) -> DataFrame:
    """Add `faulty_columns` and write items with rule violations to the `line_item_faults` table.

    Invalid items are still loaded, because dropping one would also drop all of its facts.
    """
    invalid_columns = F.array_compact(
        F.array(*[F.when(rule.broken, rule.column) for rule in line_item_rules()])
    )
    checked = items.withColumn("faulty_columns", invalid_columns)
    invalid_items = checked.where(F.size("faulty_columns") > 0)
    write_table(invalid_items, output_dir, "line_item_faults")
    if not invalid_items.isEmpty():
        log.warning(
            "some line items break the rules; see %s/line_item_faults", output_dir
        )
    return checked


def run_build_dim_line_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write the line items with their standard names, and count the facts per item."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "load")
    checked = check_line_items(
        tables.tag_map.with_standard_names().dimension(spark), output_dir
    )
    Warehouse(spark, output_dir).line_items.replace(checked)
    fact_counts = tables.facts.groupBy("line_item").agg(F.count("*").alias("fact_rows"))
    return checked.join(fact_counts, "line_item", "left").fillna({"fact_rows": 0})
