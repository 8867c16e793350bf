"""Provenance of report metrics: why a metric is null, and which depend on computed inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import CORE_RATIOS, DIFFERENCES, RATIOS
from ledgerloom.functions.provenance import is_computed
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.operators.reshape import spread
from ledgerloom.sources.tables import InputTables

REPORTED_METRICS = [*CORE_RATIOS, *DIFFERENCES, "fcf_margin", "cash_flow_quality_ratio"]

# Bit flags describing a non-null line item value.
_ZERO_BIT, _COMPUTED_BIT = 1, 2


def metric_provenance(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the `status` and the missing and computed inputs per known company, year and metric.

    Reports show a value if and only if the status is `computed` or `reported`.
    """
    zero_flag = F.when(F.col("value") == 0, _ZERO_BIT).when(F.isnotnull("value"), 0)
    flags = zero_flag + F.when(is_computed(), _COMPUTED_BIT).otherwise(0)
    line_items = sorted(
        {item for metric in REPORTED_METRICS for item in _get_metric_inputs(metric)}
    )
    status = (
        F.when(F.size("missing_inputs") > 0, "missing_input")
        .when(F.col("divides_by_zero"), "zero_divisor")
        .when(F.size("computed_inputs") > 0, "computed")
        .otherwise("reported")
    )
    return (
        facts.withColumn("traits", flags)
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(*spread(line_items, value="traits"))
        .join(companies, "ticker")
        .select(
            *COMPANY_YEAR_KEY,
            F.inline(F.array(*map(_build_metric_provenance, REPORTED_METRICS))),
        )
        .select(
            *COMPANY_YEAR_KEY,
            "metric",
            status.alias("status"),
            "missing_inputs",
            "computed_inputs",
        )
    )


def _get_metric_inputs(metric: str) -> list[str]:
    """Return the sorted line items that a metric depends on. A line item resolves to itself."""
    terms = RATIOS.get(metric) or DIFFERENCES.get(metric)
    return (
        sorted(item for term in terms for item in _get_metric_inputs(term))
        if terms
        else [metric]
    )


def _build_metric_provenance(metric: str) -> Column:
    def has_flag(item: str, flag: int) -> Column:
        return F.col(item).bitwiseAND(flag) > 0

    missing_inputs = [
        F.when(F.isnull(item), item) for item in _get_metric_inputs(metric)
    ]
    computed_inputs = [
        F.when(has_flag(item, _COMPUTED_BIT), item)
        for item in _get_metric_inputs(metric)
    ]
    divides_by_zero = (
        has_flag(RATIOS[metric][1], _ZERO_BIT) if metric in RATIOS else F.lit(False)
    )
    return F.struct(
        F.lit(metric).alias("metric"),
        F.array_compact(F.array(*missing_inputs)).alias("missing_inputs"),
        F.array_compact(F.array(*computed_inputs)).alias("computed_inputs"),
        divides_by_zero.alias("divides_by_zero"),
    )


def run_metric_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain null metrics and identify metrics that depend on computed inputs."""
    tables = InputTables(spark, data_dir)
    return metric_provenance(tables.facts, tables.companies)
