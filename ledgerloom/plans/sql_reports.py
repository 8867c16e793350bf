"""Load the warehouse and query it as an analyst would, with plain SQL against the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.reports.statements import REPORTS
from ledgerloom.sources.files import Files
from ledgerloom.sources.outputs import write_summary, write_table
from ledgerloom.warehouse.lasting_names import LastingNames
from ledgerloom.warehouse.load import run_load_warehouse
from ledgerloom.workspace import new_scratch_path, run_concurrently


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Merge `reports` into one row per company-year, listing the reports that contain it.

    Every other column takes its value from the first of those reports that has the column.
    """
    indexed_dfs = [
        df.withColumn("place", F.lit(i)) for i, df in enumerate(reports.values())
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs
    )
    report_index = F.col("place")

    def get_first_value(name: str) -> Column:
        source_indices = [i for i, df in enumerate(indexed_dfs) if name in df.columns]
        return F.min_by(
            name, F.when(report_index.isin(source_indices), report_index)
        ).alias(name)

    names_if_present = (
        F.when(F.bool_or(report_index == i), name) for i, name in enumerate(reports)
    )
    columns = [
        get_first_value(name)
        for name in unioned.drop(*COMPANY_YEAR_KEY, "place").columns
    ]
    report_names = F.array_compact(F.array(*names_if_present)).alias("reports")
    return unioned.groupBy(*COMPANY_YEAR_KEY).agg(
        *columns[:2], report_names, *columns[2:]
    )


def run_load_then_sql_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, then run its four SQL report files in a new session with no temp views.

    That session also reads every table and view to produce the `control_totals` summary.
    """
    output_dir = output_dir or new_scratch_path(spark, "load")
    run_load_warehouse(spark, data_dir, output_dir)
    publisher = LastingNames(spark, output_dir)
    reader_session = spark.newSession()

    def run_report(name: str) -> DataFrame:
        report = reader_session.sql(
            Files(reader_session, output_dir).read_text(publisher.report_file(name))
        )
        return write_table(report, output_dir, f"results/{name}", read_in=spark)

    reports = run_concurrently(
        reader_session, *(partial(run_report, name) for name in REPORTS)
    )
    write_summary(
        publisher.control_totals(reader_session), output_dir, "control_totals"
    )
    return combine_reports(dict(zip(REPORTS, reports)))
