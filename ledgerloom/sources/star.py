"""The star schema: facts partitioned by fiscal year, with company and line item dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model import FACT_COLUMNS, FACT_KEY
from ledgerloom.sources.files import Files
from ledgerloom.sources.parquet_table import (
    ParquetTable,
    commit_staged_folder,
    replace_folder,
)
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.tag_map import LINE_ITEM_SCHEMA
from ledgerloom.workspace import run_concurrently


class Warehouse:
    """The fact table and its two dimensions, stored as Parquet under `<output_dir>/warehouse`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._root = f"{output_dir}/warehouse"
        self._files = Files(spark, output_dir)
        table_specs = {
            "dim_company": (SCHEMAS["dim_company"], ["ticker"]),
            "dim_line_item": (LINE_ITEM_SCHEMA, ["line_item"]),
            "fact_financials": (SCHEMAS["fact_financials"], FACT_KEY, "fiscal_year"),
        }
        self.tables = {
            name: ParquetTable(spark, f"{self._root}/{name}", *spec)
            for name, spec in table_specs.items()
        }
        self.companies, self.line_items, self.facts = self.tables.values()
        if not self._files.exists(self._root):
            commit_staged_folder(self._files, self._root)

    def replace(
        self, companies: DataFrame, line_items: DataFrame, facts: DataFrame
    ) -> None:
        """Overwrite all three tables in one commit. An earlier failure leaves them unchanged."""

        def write_tables(staging_dir: str) -> None:
            write_jobs = (
                partial(table.write_copy, df, f"{staging_dir}/{name}")
                for (name, table), df in zip(
                    self.tables.items(), (companies, line_items, facts)
                )
            )
            run_concurrently(self.spark, *write_jobs)

        replace_folder(self._files, self._root, write_tables)

    def described_facts(self) -> DataFrame:
        """Return the facts joined with the company and line item dimensions."""
        return (
            self.facts.read()
            .join(self.companies.read(), "ticker")
            .join(self.line_items.read(), "line_item")
            .select(
                *FACT_COLUMNS,
                "company_name",
                "subsector",
                "statement_type",
                "display_name",
            )
        )
