"""Run the library's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.catalog import discover_jobs, get_job_package, get_job_description
from ledgerloom.functions.metrics import STANDARD_METRICS, Metrics
from ledgerloom.model import FiscalYears
from ledgerloom.plans.filings_to_reports import STAGES, FilingsToReportsPipeline
from ledgerloom.reports.semantic import publish_semantic_layer
from ledgerloom.session import build_session
from ledgerloom.sources.tables import InputTables


def _parse_fiscal_years(text: str) -> FiscalYears:
    start, _, end = text.partition("-")
    try:
        return FiscalYears(int(start), int(end or start))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_metric_overrides(path: str) -> Metrics:
    return STANDARD_METRICS.changed(
        **json.loads(Path(path).read_text(encoding="utf-8"))
    )


# Type converter and help text for each optional job parameter.
_JOB_OPTIONS = {
    "output_dir": (str, "where the job keeps its tables and files"),
    "years": (_parse_fiscal_years, "fiscal years, such as 2019-2023"),
    "year": (int, "the fiscal year to reload"),
    "since": (date.fromisoformat, "list the changes from this day on"),
    "metrics": (
        _load_metric_overrides,
        "a JSON file of metric names and their new SQL formulas",
    ),
    "seed": (str, "text that decides the draw"),
    "base_url": (str, "the address that documents are downloaded from"),
}


def _add_option(parser: argparse.ArgumentParser, name: str, **kwargs: object) -> None:
    arg_type, help_text = _JOB_OPTIONS[name]
    parser.add_argument(
        f"--{name.replace('_', '-')}", type=arg_type, help=help_text, **kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("data_dir", help="the folder with the input tables")
    result_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    result_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build_parser = subparsers.add_parser(
        "build", parents=[input_parser], help="Go from filings to reports."
    )
    _add_option(build_parser, "output_dir", required=True)
    _add_option(build_parser, "years", default=FiscalYears())
    build_parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    stage_group = build_parser.add_mutually_exclusive_group()
    stage_group.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    stage_group.add_argument("--only", choices=STAGES, help="run just this stage")
    build_parser.set_defaults(action=_run_build)

    sql_parser = subparsers.add_parser(
        "sql", parents=[result_parser], help="Query the semantic views in SQL."
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)

    for name, job in discover_jobs().items():
        summary = f"[{get_job_package(job)}] {get_job_description(job)}"
        job_parser = subparsers.add_parser(
            name, parents=[result_parser], help=summary, description=job.__doc__
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            _add_option(job_parser, option, default=argparse.SUPPRESS)
        job_parser.set_defaults(action=_run_job, job=job)
    return parser


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    pipeline = FilingsToReportsPipeline(
        spark, arguments.data_dir, arguments.output_dir, arguments.years
    )
    if arguments.only:
        pipeline.run_stage(arguments.only)
    else:
        pipeline.run(arguments.stop_after, arguments.resume)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = InputTables(spark, arguments.data_dir)
    tables.facts.createOrReplaceTempView("fact_financials")
    tables.companies.createOrReplaceTempView("dim_company")
    publish_semantic_layer(tables.facts, tables.companies)
    _write_or_show(spark.sql(arguments.statement), arguments.save)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }
    _write_or_show(arguments.job(spark, arguments.data_dir, **options), arguments.save)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    arguments.action(build_session(), arguments)
