"""Full load of the star schema, and the CSV staging step that feeds it."""

from __future__ import annotations

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.roster import require_non_empty_roster
from ledgerloom.model import FACT_COLUMNS, STATEMENT_TYPES
from ledgerloom.sources.csv_files import read_statements, write_statements
from ledgerloom.sources.files import Files
from ledgerloom.sources.outputs import write_and_count, quarantine
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.warehouse.admission import (
    ValidationResult,
    validate_companies,
    validate_statement_rows,
)
from ledgerloom.warehouse.lasting_names import LastingNames
from ledgerloom.warehouse.line_items import check_line_items
from ledgerloom.warehouse.reconcile import reconcile_counts
from ledgerloom.workspace import new_scratch_path, run_concurrently


class LoadCounts(NamedTuple):
    """Fact row counts at each step of a load. All but `stored` are collected during the writes."""

    offered: int
    rejected: int
    written: int
    stored: int


def load_warehouse(
    warehouse: Warehouse,
    companies: ValidationResult,
    tag_map: TagMap,
    facts: ValidationResult,
) -> LoadCounts:
    """Overwrite all three tables together with the accepted rows and quarantine the rejected rows.

    Warns if the stored fact count differs from the input count minus rejections, and writes the
    counts to `load_summary.json`.
    """
    spark = warehouse.spark
    output_dir = warehouse.output_dir
    line_items = tag_map.dimension(spark)
    replace_tables = partial(warehouse.replace, companies.accepted, line_items)
    rejected_count, written_count, *_ = run_concurrently(
        spark,
        lambda: write_and_count(
            facts.rejected, lambda df: quarantine(df, output_dir, "facts")
        ),
        lambda: write_and_count(facts.accepted, replace_tables),
        lambda: quarantine(companies.rejected, output_dir, "roster"),
        lambda: check_line_items(line_items, output_dir),
    )
    counts = LoadCounts(
        facts.offered, rejected_count, written_count, warehouse.facts.read().count()
    )
    reconciled = reconcile_counts(
        "fact_financials", counts.offered - rejected_count, counts.stored
    )
    summary = json.dumps({**counts._asdict(), "reconciled": reconciled})
    Files(spark, output_dir).write_text(f"{output_dir}/load_summary.json", summary)
    return counts


def run_load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the statement files, the roster and the tag map, replacing the warehouse's contents.

    Publishes the tables as `warehouse.*` and the views as `semantic.*` for all sessions, and writes
    the report queries to `sql/`.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "load")
    require_non_empty_roster(tables.roster)
    write_statements(tables.statement_rows, output_dir)
    rows = read_statements(spark, output_dir, SCHEMAS["statement_rows"])
    companies = validate_companies(tables.roster)
    facts = validate_statement_rows(rows, companies.accepted, tables.tag_map)
    warehouse = Warehouse(spark, output_dir)
    load_warehouse(warehouse, companies, tables.tag_map, facts)
    LastingNames(spark, output_dir).publish(warehouse)
    return warehouse.described_facts()


def run_statement_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the facts as one CSV output per statement type and read them back as one DataFrame."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "hand-over")
    items = tables.tag_map.where(lambda item: item.statement_type in STATEMENT_TYPES)
    facts = tables.facts.join(F.broadcast(items.dimension(spark)), "line_item")
    facts = facts.select("statement_type", *FACT_COLUMNS)
    write_statements(facts, output_dir)
    return read_statements(spark, output_dir, facts.schema).select(*facts.columns)
