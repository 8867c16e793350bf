"""Warehouse audits: value provenance, coverage gaps and fallback formula accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import percentage, ratio
from ledgerloom.functions.metrics import item_history_window
from ledgerloom.functions.provenance import (
    is_computed,
    is_direct,
    is_missing,
    provenance,
)
from ledgerloom.model import COMPANY_YEAR_KEY, FACT_COLUMNS, FACT_KEY
from ledgerloom.normalize.fallbacks import STANDARD_FALLBACKS, Fallback
from ledgerloom.operators.order_statistics import group_quantile
from ledgerloom.operators.reshape import spread
from ledgerloom.operators.selection import top_per_group
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize, materialize_as_table, new_scratch_path

_BREAKDOWNS = ["line_item", "fiscal_year", "subsector"]
_LEADING_DIGITS = 2


def provenance_coverage(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Count reported, computed and missing facts, overall and by line item, year and subsector."""
    count_exprs = {
        "attempted": F.count("*"),
        "direct": F.count_if(is_direct()),
        "computed": F.count_if(is_computed()),
        "missing": F.count_if(is_missing()),
    }
    base_counts_df = (
        facts.join(companies, "ticker")
        .groupBy(*_BREAKDOWNS)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    group_map = F.map_from_arrays(
        F.lit([*_BREAKDOWNS, "all"]),
        F.array(*[F.col(name).cast("string") for name in _BREAKDOWNS], F.lit("")),
    )
    return (
        base_counts_df.select(
            F.explode(group_map).alias("group_kind", "group_value"), *count_exprs
        )
        .groupBy("group_kind", "group_value")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
        .withColumn("missing_rate_pct", percentage("missing", "attempted"))
    )


def gap_runs(facts: DataFrame) -> DataFrame:
    """Return each item's runs of consecutive null years, with the surrounding non-null years."""
    history_window = item_history_window()
    year = F.col("fiscal_year")
    is_gap = F.isnull("value")
    value_year = F.when(~is_gap, year)
    forward_window = history_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    runs_df = facts.withColumns(
        {
            # Gaps and islands: the year minus the running null count identifies each run.
            "run": year - F.count_if(is_gap).over(history_window),
            "last_value_year": F.max(value_year).over(history_window),
            "next_value_year": F.min(value_year).over(forward_window),
        }
    )
    return (
        runs_df.where(is_gap)
        .groupBy("ticker", "line_item", "run")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.count("*").cast("int").alias("gap_years"),
            F.max("last_value_year").alias("last_value_year"),
            F.max("next_value_year").alias("next_value_year"),
        )
        .drop("run")
    )


def tag_switches(facts: DataFrame) -> DataFrame:
    """Return reported values whose source tag differs from that of the previous reported value.

    A tag switch can cause a spurious jump in growth.
    """
    lag_sources = {
        "previous_year": "fiscal_year",
        "previous_tag": "source_tag",
        "previous_value": "value",
    }
    lag_cols = [
        F.lag(column).over(item_history_window()).alias(name)
        for name, column in lag_sources.items()
    ]
    relative_change = ratio(F.col("value") - F.col("previous_value"), "previous_value")
    return (
        facts.where(is_direct())
        .select(*FACT_COLUMNS, *lag_cols)
        .where(F.col("source_tag") != F.col("previous_tag"))
        .withColumn("relative_change", relative_change)
    )


def fallback_accuracy(
    facts: DataFrame, fallbacks: Sequence[Fallback] = STANDARD_FALLBACKS
) -> DataFrame:
    """Evaluate each fallback formula, by year, against directly reported values of its target.

    Formulas with helper inputs are skipped because the warehouse does not store those inputs.
    """
    rules = [rule for rule in fallbacks if not rule.helpers]
    line_items = list(
        dict.fromkeys(name for rule in rules for name in (rule.target, *rule.inputs))
    )
    reported_values = [
        F.max(F.when((F.col("line_item") == rule.target) & is_direct(), F.col("value")))
        for rule in rules
    ]
    values_by_item = dict(zip(line_items, spread(line_items), strict=True))
    comparisons = [
        F.struct(
            F.lit(rule.target).alias("line_item"),
            reported_value.alias("reported"),
            (rule.evaluate(values_by_item.get) - reported_value).alias("error"),
        )
        for rule, reported_value in zip(rules, reported_values, strict=True)
    ]
    group_cols = ["line_item", "fiscal_year"]
    error = F.col("error")
    errors_df = materialize(
        facts.where(F.col("line_item").isin(line_items))
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(F.inline(F.array(*comparisons)))
        .where(error.isNotNull())
        .select(
            *group_cols,
            "error",
            F.abs(ratio("error", "reported")).alias("relative_error"),
        )
    )
    counts_df = errors_df.groupBy(*group_cols).agg(
        F.count("*").alias("compared"),
        F.count_if(error == 0).alias("matched"),
        F.count_if(error > 0).alias("overstated"),
        F.count_if(error < 0).alias("understated"),
    )
    p90_df = group_quantile(
        errors_df, group_cols, "relative_error", 0.9, "p90_relative_error"
    )
    return counts_df.join(p90_df.drop("row_count"), group_cols)


def audit_sample(facts: DataFrame, seed: str, per_stratum: int = 25) -> DataFrame:
    """Draw a sample stratified by line item and provenance, for manual review against the filings.

    Rows are ranked by a hash of the seed and the fact key, so the sample is independent of row
    order. Rows are first counted by hash prefix, so that only those that could be among a stratum's
    smallest hashes are sorted.
    """
    key_cols = [F.col(name).cast("string") for name in FACT_KEY]
    hashed_df = facts.withColumns(
        {
            "provenance": provenance(),
            "draw": F.sha2(F.concat_ws("|", F.lit(seed), *key_cols), 256),
        }
    )
    strata_cols = ["line_item", "provenance"]
    hash_prefix = F.substring("draw", 1, _LEADING_DIGITS)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*strata_cols).orderBy("lead")
    )
    cutoffs_df = (
        hashed_df.groupBy(*strata_cols, hash_prefix.alias("lead"))
        .count()
        .withColumn("is_enough", cumulative_count >= per_stratum)
        .where("is_enough")
        .groupBy(*strata_cols)
        .agg(F.min("lead").alias("cutoff"))
    )
    cutoffs_df = materialize_as_table(
        cutoffs_df, new_scratch_path(facts.sparkSession, "cutoffs")
    )
    candidates_df = (
        hashed_df.join(cutoffs_df, strata_cols, "left")
        .where(F.isnull("cutoff") | (hash_prefix <= F.col("cutoff")))
        .select(*hashed_df.columns)
    )
    return top_per_group(
        candidates_df, strata_cols, ["draw"], per_stratum, "sample_rank"
    ).drop("draw")


def run_provenance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of the warehouse is reported, computed or missing."""
    tables = InputTables(spark, data_dir)
    return provenance_coverage(tables.facts, tables.companies)


def run_missing_year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year ranges in which a company's line item is missing."""
    return gap_runs(InputTables(spark, data_dir).facts)


def run_tag_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a line item's source tag changed."""
    return tag_switches(InputTables(spark, data_dir).facts)


def run_fallback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of fallback formulas against reported values."""
    return fallback_accuracy(InputTables(spark, data_dir).facts)


def run_audit_sample(
    spark: SparkSession, data_dir: str, seed: str = "audit"
) -> DataFrame:
    """Draw a reproducible sample of facts for manual review."""
    return audit_sample(InputTables(spark, data_dir).facts, seed)
