"""End-to-end pipeline from landed documents to the warehouse, views and exported reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ingest.landing import (
    get_company_outcomes,
    land_documents,
    read_landed_documents,
    summarize_ingestion,
    write_failures,
)
from ledgerloom.ingest.roster import prepare_roster, get_roster_companies
from ledgerloom.model import FiscalYears
from ledgerloom.normalize.batch import write_run_outputs
from ledgerloom.normalize.incremental import normalized_table
from ledgerloom.normalize.resolution import AnnualScope
from ledgerloom.normalize.statements import normalize_documents, explode_statement_facts
from ledgerloom.reports import standard
from ledgerloom.reports.semantic import publish_semantic_layer
from ledgerloom.sources.csv_files import export_report
from ledgerloom.sources.files import Files
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.admission import validate_companies, validate_facts
from ledgerloom.warehouse.lasting_names import LastingNames
from ledgerloom.warehouse.load import load_warehouse
from ledgerloom.workspace import new_scratch_path, run_concurrently

log = logging.getLogger(__name__)

STAGES = ["land", "normalize", "load", "publish", "report"]


class FilingsToReportsPipeline:
    """Five-stage pipeline. Stages pass data through `output_dir`, so each can run separately."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        years: FiscalYears = FiscalYears(),
    ) -> None:
        self.warehouse = Warehouse(spark, output_dir)
        self._spark = spark
        self._tables = InputTables(spark, data_dir)
        self._output_dir = output_dir
        self._years = years
        self._files = Files(spark, output_dir)
        self._progress_path = f"{output_dir}/progress.json"
        self._settings = {"data_dir": data_dir, "years": [years.start, years.end]}

    def run(self, stop_after: str = STAGES[-1], resume: bool = False) -> list[str]:
        """Run the stages through `stop_after` and return the names of those that ran.

        With `resume`, skip stages already completed for the same inputs and years. Tables and views
        are still republished, because without a metastore they do not outlive the application.
        """
        completed = self._finished() if resume else []
        requested = STAGES[: STAGES.index(stop_after) + 1]
        pending = [stage for stage in requested if stage not in completed]
        if "publish" in requested and "publish" in completed:
            self._publish()
        for stage in pending:
            self.run_stage(stage)
        return pending

    def run_stage(self, stage: str) -> None:
        """Run one stage on the stored upstream outputs and invalidate downstream stages."""
        upstream = STAGES[: STAGES.index(stage)]
        if self._finished()[: len(upstream)] != upstream:
            raise RuntimeError(
                f"{stage} needs these stages to finish first: {', '.join(upstream)}"
            )
        self._record(upstream)
        log.info("running stage %s", stage)
        getattr(self, f"_{stage}")()
        self._record([*upstream, stage])

    def _land(self) -> None:
        started_at = datetime.now(UTC)
        companies = prepare_roster(self._tables.roster, self._output_dir)
        documents = land_documents(self._tables.landings, companies, self._output_dir)
        outcomes = get_company_outcomes(companies, documents)
        write_failures(outcomes, self._output_dir, "failed_companies")
        summarize_ingestion(outcomes, self._years, started_at, self._output_dir)

    def _normalize(self) -> None:
        documents = read_landed_documents(self._spark, self._output_dir)
        table = normalized_table(self._spark, self._output_dir)
        scope = AnnualScope(self._years)
        table.replace(normalize_documents(documents, self._tables.tag_map, scope))
        companies = get_roster_companies(self._tables.roster)
        write_run_outputs(table.read(), companies, self._years, self._output_dir)

    def _load(self) -> None:
        tag_map = self._tables.tag_map
        companies = validate_companies(self._tables.roster)
        statements = explode_statement_facts(
            normalized_table(self._spark, self._output_dir).read()
        )
        facts = validate_facts(statements, companies.accepted, tag_map)
        load_warehouse(self.warehouse, companies, tag_map, facts)

    def _publish(self) -> None:
        LastingNames(self._spark, self._output_dir, years=self._years).publish(
            self.warehouse
        )
        publish_semantic_layer(
            self.warehouse.facts.read(), self.warehouse.companies.read()
        )

    def _report(self) -> None:
        facts = self.warehouse.facts.read()
        companies = self.warehouse.companies.read()

        def export(report_fn: Callable[..., DataFrame], *args: object) -> None:
            export_report(
                report_fn(facts, companies, *args), self._output_dir, report_fn.__name__
            )

        run_concurrently(
            self._spark,
            lambda: export(standard.cash_flow_analysis),
            lambda: export(standard.core_ratios),
            lambda: export(standard.trend_analysis, self._years),
            lambda: export(standard.peer_ranking),
        )

    def _finished(self) -> list[str]:
        """Return completed stages, ignoring a progress file that is corrupt or has other settings."""
        progress = self._files.read_json(self._progress_path)
        return (
            progress["finished"]
            if progress and progress["settings"] == self._settings
            else []
        )

    def _record(self, completed: list[str]) -> None:
        progress = {"settings": self._settings, "finished": completed}
        self._files.write_text(self._progress_path, json.dumps(progress))


def run_filings_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: FiscalYears = FiscalYears(),
) -> DataFrame:
    """Run the pipeline from landed documents to reports and return the cash flow report.

    The first run stops after normalization, and a new instance resumes from its stored outputs.
    """
    output_dir = output_dir or new_scratch_path(spark, "filings-to-reports")
    FilingsToReportsPipeline(spark, data_dir, output_dir, years).run(
        stop_after="normalize"
    )
    pipeline = FilingsToReportsPipeline(spark, data_dir, output_dir, years)
    pipeline.run(resume=True)
    return standard.cash_flow_analysis(
        pipeline.warehouse.facts.read(), pipeline.warehouse.companies.read()
    )
