"""The semantic layer: four views that give SQL users one definition of each metric.

Publishing a view creates or replaces it and all preceding views. Views are lazily evaluated and
session-scoped; `warehouse.lasting_names` registers them in the catalog for other sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import STANDARD_METRICS, Metrics
from ledgerloom.model import PEER_GROUP_KEY
from ledgerloom.operators.skew import join_group_values
from ledgerloom.reports.margins import REPORT_ID_COLUMNS
from ledgerloom.reports.statements import VIEWS, ReportQueries
from ledgerloom.sources.tables import InputTables

SESSION_VIEWS = [f"semantic_{name}" for name in VIEWS]
FINANCIALS_VIEW, METRICS_VIEW, MEDIANS_VIEW, PEER_COMPARISON_VIEW = SESSION_VIEWS


def publish_semantic_layer(
    facts: DataFrame,
    companies: DataFrame | None,
    last_view: str = PEER_COMPARISON_VIEW,
    metrics: Metrics = STANDARD_METRICS,
) -> DataFrame:
    """Publish the views through `last_view` and return it. The first view needs no `companies`."""
    for name, view in zip(VIEWS, SESSION_VIEWS[: SESSION_VIEWS.index(last_view) + 1]):
        ReportQueries(metrics=metrics).run(
            name, facts, companies
        ).createOrReplaceTempView(view)
    return facts.sparkSession.table(last_view)


def company_screen(spark: SparkSession) -> DataFrame:
    """Screen the views for positive revenue growth and FCF margin, and above-median gross margin."""
    candidates = spark.table(METRICS_VIEW).where(
        "revenue_yoy_growth > 0 AND fcf_margin > 0"
    )
    return (
        join_group_values(
            candidates, spark.table(MEDIANS_VIEW), PEER_GROUP_KEY, spread_by="ticker"
        )
        .where(F.col("gross_margin") > F.col("median_gross_margin"))
        .select(*REPORT_ID_COLUMNS, "gross_margin", "fcf_margin", "revenue_yoy_growth")
    )


def run_company_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and query the view of the nine main line items per company and year."""
    return publish_semantic_layer(
        InputTables(spark, data_dir).facts, None, FINANCIALS_VIEW
    )


def run_company_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and query the view of canonical metrics per company and year."""
    tables = InputTables(spark, data_dir)
    return publish_semantic_layer(tables.facts, tables.companies, METRICS_VIEW)


def run_subsector_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and query the view of median margins per subsector and year."""
    tables = InputTables(spark, data_dir)
    return publish_semantic_layer(tables.facts, tables.companies, MEDIANS_VIEW)


def run_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole semantic layer and query the peer comparison view."""
    tables = InputTables(spark, data_dir)
    return publish_semantic_layer(tables.facts, tables.companies)


def run_company_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for growing, cash-generating companies with a gross margin above the peer median."""
    tables = InputTables(spark, data_dir)
    publish_semantic_layer(tables.facts, tables.companies, MEDIANS_VIEW)
    return company_screen(spark)
