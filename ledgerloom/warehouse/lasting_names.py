"""Register the star schema and its views in the Spark catalog for SQL-only sessions.

Entries persist as long as the catalog does, so with a metastore they outlive the application. A
session that read a table before a load needs `REFRESH TABLE` to see the new rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import STANDARD_METRICS, Metrics
from ledgerloom.model import FiscalYears
from ledgerloom.reports.statements import REPORTS, VIEWS, ReportQueries
from ledgerloom.sources.files import Files
from ledgerloom.sources.literals import literal_table
from ledgerloom.sources.outputs import quarantine
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.admission import (
    validate_fact_foreign_keys,
    validate_statement_rows,
)
from ledgerloom.workspace import new_scratch_path, run_concurrently

# Table property that marks a table as published by this module and records its source path.
_SOURCE_PROPERTY = "ledgerloom.source"
# The column to sum as the control total of each table and view.
_TABLE_TOTALS = {"dim_company": None, "dim_line_item": None, "fact_financials": "value"}
_VIEW_TOTALS = {
    "company_year_financials": "total_revenue",
    "company_year_metrics": "free_cash_flow",
    "subsector_medians": "median_gross_margin",
    "peer_comparison": "gross_margin_percentile_in_subsector",
}
_TOTALS_SCHEMA = "object_name string, row_count bigint, control_total double"


@dataclass(frozen=True)
class LastingNames:
    """Publishes to the `tables` and `views` namespaces and writes report SQL under `output_dir`."""

    spark: SparkSession
    output_dir: str
    tables: str = "warehouse"
    views: str = "semantic"
    metrics: Metrics = STANDARD_METRICS
    years: FiscalYears = FiscalYears()

    def publish(self, warehouse: Warehouse) -> None:
        """Register the three tables and four views, and write each report to a SQL file."""
        self.publish_tables(warehouse.tables)
        self.publish_views(VIEWS)
        fs = Files(self.spark, self.output_dir)
        for name in REPORTS:
            fs.write_text(self.report_file(name), self._query(name))

    def publish_tables(self, tables: Mapping[str, ParquetTable]) -> None:
        """Register each table as an external table. Data files are never copied or deleted."""
        self._create_namespace(self.tables)
        tasks = (
            partial(self._publish_table, name, table) for name, table in tables.items()
        )
        run_concurrently(self.spark, *tasks)

    def publish_views(self, names: Iterable[str]) -> None:
        """Register views or reports as views. They query tables by name, so reflect every load."""
        self._create_namespace(self.views)
        commands = (
            f"CREATE OR REPLACE VIEW {self.views}.{n} AS {self._query(n)}"
            for n in names
        )
        run_concurrently(
            self.spark, *(partial(self.spark.sql, command) for command in commands)
        )

    def follow(self, facts: ParquetTable) -> None:
        """Sync the catalog's fiscal year partitions if `facts` is the published fact table."""
        if self._source_of("fact_financials") == facts.path:
            self._publish_table("fact_financials", facts)

    def report_file(self, name: str) -> str:
        return f"{self.output_dir}/sql/{name}.sql"

    def control_totals(self, session: SparkSession) -> DataFrame:
        """Return each table's and view's name, row count and control total, as read by `session`."""

        def compute_totals(namespace: str, name: str, column: str | None) -> tuple:
            total = F.sum(column) if column else F.lit(None)
            df = session.table(f"{namespace}.{name}")
            return name, *df.agg(F.count("*"), total.cast("double")).first()

        table_tasks = [
            partial(compute_totals, self.tables, *entry)
            for entry in _TABLE_TOTALS.items()
        ]
        view_tasks = [
            partial(compute_totals, self.views, *entry)
            for entry in _VIEW_TOTALS.items()
        ]
        return literal_table(
            self.spark,
            run_concurrently(session, *table_tasks, *view_tasks),
            _TOTALS_SCHEMA,
        )

    def _query(self, name: str) -> str:
        facts = f"{self.tables}.fact_financials"
        companies = f"{self.tables}.dim_company"
        return ReportQueries(facts, companies, self.metrics, self.years).text(name)

    def _publish_table(self, name: str, table: ParquetTable) -> None:
        qualified_name = f"{self.tables}.{name}"
        registered_path = self._source_of(name)
        partitions = ", ".join(table.partition_columns)
        if registered_path != table.path:
            # Only drop tables this module published. A name clash with any other fails the load.
            if registered_path:
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self.spark.sql(
                f"""
                CREATE TABLE {qualified_name} ({table.schema}) USING parquet
                {partitions and f"PARTITIONED BY ({partitions})"} LOCATION {_quote_sql_string(table.path)}
                TBLPROPERTIES ('{_SOURCE_PROPERTY}' = {_quote_sql_string(table.path)})"""
            )
        if partitions:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(qualified_name)

    def _source_of(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.tables}.{name}"):
            return None
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.tables}.{name}"
        ).collect()
        return dict(properties).get(_SOURCE_PROPERTY)

    def _create_namespace(self, name: str) -> None:
        location = f"{self.output_dir}/catalog/{name}.db"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
        )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_publish_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse to the catalog, then reload its facts from the statement rows.

    Returns the control totals read by a separate session after each of the two loads.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    warehouse = Warehouse(spark, output_dir)
    publisher = LastingNames(spark, output_dir)

    def read_totals(load_number: int) -> DataFrame:
        totals = publisher.control_totals(spark.newSession())
        return totals.select(F.lit(load_number).alias("load_number"), "*")

    initial_validation = validate_fact_foreign_keys(
        tables.facts, tables.companies, tables.tag_map
    )
    quarantine(initial_validation.rejected, output_dir, "facts")
    warehouse.replace(
        tables.companies, tables.tag_map.dimension(spark), initial_validation.accepted
    )
    publisher.publish(warehouse)
    initial_totals = read_totals(1)

    reload_validation = validate_statement_rows(
        tables.statement_rows, tables.companies, tables.tag_map
    )
    quarantine(reload_validation.rejected, output_dir, "statement_rows")
    warehouse.facts.replace(reload_validation.accepted)
    publisher.follow(warehouse.facts)
    return initial_totals.union(read_totals(2))
