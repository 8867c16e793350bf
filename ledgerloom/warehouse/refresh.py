"""Refresh the fact table with an all-or-nothing full overwrite, or overwrite one fiscal year."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.literals import literal_table
from ledgerloom.sources.outputs import quarantine
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.warehouse.admission import validate_statement_rows
from ledgerloom.warehouse.lasting_names import LastingNames
from ledgerloom.warehouse.reconcile import control_totals
from ledgerloom.workspace import new_scratch_path

_ATTEMPT_SCHEMA = (
    "attempt int, rows_offered bigint, rows_at_fault bigint, committed boolean, "
    "facts_stored bigint, value_sum decimal(38,4)"
)


def refresh_facts_atomically(
    warehouse: Warehouse,
    rows: DataFrame,
    companies: DataFrame,
    tag_map: TagMap,
    attempt: int = 1,
) -> DataFrame:
    """Overwrite the fact table with `rows` only if all are valid, and return the violations.

    Violations are also quarantined under the attempt number.
    """
    validation = validate_statement_rows(rows, companies, tag_map)
    violations = quarantine(
        validation.rejected, warehouse.output_dir, f"attempt_{attempt}"
    )
    if violations.isEmpty():
        warehouse.facts.replace(validation.accepted)
        LastingNames(warehouse.spark, warehouse.output_dir).follow(warehouse.facts)
    return violations


def refresh_fiscal_year(
    warehouse: Warehouse,
    year: int,
    rows: DataFrame,
    companies: DataFrame,
    tag_map: TagMap,
) -> None:
    """Overwrite the partition for `year` with its valid `rows`, leaving other years untouched."""
    year_rows = rows.where(F.col("fiscal_year") == str(year))
    validation = validate_statement_rows(year_rows, companies, tag_map)
    quarantine(validation.rejected, warehouse.output_dir, f"fiscal_year_{year}")
    warehouse.facts.replace_year(year, validation.accepted)
    LastingNames(warehouse.spark, warehouse.output_dir).follow(warehouse.facts)


def run_strict_warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Try to refresh a fact table copy from all statement rows, then retry without rejected rows.

    An existing copy in the output directory is reused. Returns one row per attempt, with the state
    of the table immediately after that attempt.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "refresh"))
    warehouse.facts.start_from(tables.facts)
    rows, results = tables.statement_rows, []
    for attempt in (1, 2):
        violations = refresh_facts_atomically(
            warehouse, rows, tables.companies, tables.tag_map, attempt
        )
        violation_count = violations.count()
        totals = warehouse.facts.read().agg(*control_totals()).first()
        value_sum = totals.value_sum or Decimal(0)
        results.append(
            (
                attempt,
                rows.count(),
                violation_count,
                violation_count == 0,
                totals.fact_rows,
                value_sum,
            )
        )
        rows = rows.join(violations, "row_id", "left_anti")
    return literal_table(spark, results, _ATTEMPT_SCHEMA)


def run_refresh_fiscal_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Reload one fiscal year in a copy of the fact table and return control totals for all years.

    An existing copy in the output directory is reused, so years can be reloaded one at a time.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "refresh"))
    warehouse.facts.start_from(tables.facts)
    refresh_fiscal_year(
        warehouse, year, tables.statement_rows, tables.companies, tables.tag_map
    )
    return (
        warehouse.facts.read()
        .groupBy("fiscal_year", "line_item")
        .agg(*control_totals())
    )
