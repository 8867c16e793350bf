"""Search the filings for sums and differences of two tags that reproduce a line item.

Tag pairs are never enumerated. A line item's value and one operand determine the other operand,
which is looked up among the amounts of the same company-year.

Spurious matches grow with the number of companies. A small sample of company-years already tests
those formulas often enough to rule them out, so they are pruned before the full evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import with_dates
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.normalize.resolution import AnnualScope, within_tag_sort_keys
from ledgerloom.operators.selection import first_per_group
from ledgerloom.operators.skew import join_group_values, estimate_num_partitions
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import materialize

_KIND_COLUMNS = ["is_instant", "unit"]
_COMPANY_YEAR_KIND_KEY = [*COMPANY_YEAR_KEY, *_KIND_COLUMNS]
_FORMULA_KEY = ["line_item", "tag_a", "operator", "tag_b"]
_SUMS_TYPE = "array<decimal(21,4)>"
# Size ratio between consecutive samples of company-years.
_SAMPLE_GROWTH_FACTOR = 16
_MIN_SAMPLE_FIGURES = 2_000


def discover_fallback_rules(
    datapoints: DataFrame,
    tag_map: TagMap,
    min_companies: int = 3,
    min_match_percent: int = 50,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Find two-tag formulas that reproduce a line item.

    A formula must match for at least `min_companies` companies and in at least `min_match_percent`
    percent of the company-years tested. `tested` counts company-years in which the item and both
    inputs are non-zero. `gaps_filled` counts those in which both inputs have values and the item
    is missing. Tags already mapped to the item are excluded as inputs.
    """
    priorities = tag_map.priorities(datapoints.sparkSession)
    figures = materialize(_resolve_tag_figures(datapoints, tag_map, scope))
    mapped = figures.join(priorities, ["tag", *_KIND_COLUMNS])
    targets = materialize(
        first_per_group(
            mapped,
            [*_COMPANY_YEAR_KIND_KEY, "line_item"],
            ["priority"],
            [F.col("val").alias("target")],
        )
    )
    inputs = figures.where(F.isnotnull("val"))
    formulas = (
        _find_formula_matches(
            inputs.where(F.col("val") != 0), targets.where(F.col("target") != 0)
        )
        .groupBy(*_FORMULA_KEY, *_KIND_COLUMNS)
        .agg(
            F.count("*").alias("matched"), F.count_distinct("ticker").alias("companies")
        )
        .where(F.col("companies") >= min_companies)
    )
    tag_counts = inputs.groupBy("tag", *_KIND_COLUMNS).count()
    for tag_col in ("tag_a", "tag_b"):
        mapped_tags = priorities.select("line_item", F.col("tag").alias(tag_col))
        formulas = formulas.join(mapped_tags, ["line_item", tag_col], "left_anti")
        formulas = formulas.join(
            tag_counts.toDF(tag_col, *_KIND_COLUMNS, f"{tag_col}_uses"),
            [tag_col, *_KIND_COLUMNS],
        )
    formulas = materialize(formulas)

    meets_threshold = 100 * F.col("matched") >= min_match_percent * F.col("tested")
    for in_sample in _progressive_sample_filters(inputs.count()):
        rejected = _formula_coverage(
            formulas, inputs.where(in_sample), targets.where(in_sample)
        ).where(~meets_threshold)
        formulas = materialize(formulas.join(rejected, _FORMULA_KEY, "left_anti"))
    return _formula_coverage(formulas, inputs, targets).where(meets_threshold)


def _find_formula_matches(inputs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per company-year and formula that reproduces the line item's value."""
    amounts = inputs.groupBy(*_COMPANY_YEAR_KIND_KEY).agg(
        F.collect_set("val").alias("amounts")
    )
    target = F.col("target")
    is_sum = F.col("operator") == "+"
    complements = F.transform(
        "amounts", lambda b: F.when(is_sum, target - b).otherwise(target + b)
    )
    matches = (
        targets.join(amounts, _COMPANY_YEAR_KIND_KEY)
        .withColumn("operator", F.explode(F.lit(["+", "-"])))
        .withColumn(
            "a",
            F.explode(
                F.array_intersect(complements, F.col("amounts").cast(_SUMS_TYPE))
            ),
        )
        .withColumn(
            "b", F.when(is_sum, target - F.col("a")).otherwise(F.col("a") - target)
        )
    )
    for operand in "ab":
        operand_tags = inputs.withColumnsRenamed(
            {"tag": f"tag_{operand}", "val": operand}
        )
        matches = matches.join(
            operand_tags.hint("merge"), [*_COMPANY_YEAR_KIND_KEY, operand]
        )
    is_canonical_order = F.when(is_sum, F.col("tag_a") < F.col("tag_b"))
    return matches.where(is_canonical_order.otherwise(F.col("tag_a") != F.col("tag_b")))


def _progressive_sample_filters(num_figures: int) -> list[Column]:
    """Build filters for progressively larger company-year samples, excluding the full dataset."""
    filters, modulus = [], _SAMPLE_GROWTH_FACTOR
    while num_figures >= modulus * _MIN_SAMPLE_FIGURES:
        filters.insert(0, F.xxhash64(*COMPANY_YEAR_KEY) % modulus == 0)
        modulus *= _SAMPLE_GROWTH_FACTOR
    return filters


def _formula_coverage(
    formulas: DataFrame, inputs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute `tested` and `gaps_filled` for each formula, joining on its rarer tag first."""
    a_is_rarer = F.col("tag_a_uses") <= F.col("tag_b_uses")
    rarer_tag = F.when(a_is_rarer, F.col("tag_a")).otherwise(F.col("tag_b"))
    other_tag = F.when(a_is_rarer, F.col("tag_b")).otherwise(F.col("tag_a"))
    keyed_formulas = formulas.withColumns({"tag": rarer_tag, "other_tag": other_tag})
    other_inputs = inputs.withColumnsRenamed({"tag": "other_tag", "val": "other_val"})
    target = F.col("target")
    is_testable = (target != 0) & (F.col("val") != 0) & (F.col("other_val") != 0)
    return (
        join_group_values(
            inputs, keyed_formulas, ["tag", *_KIND_COLUMNS], "ticker", "inner"
        )
        .join(other_inputs.hint("merge"), [*_COMPANY_YEAR_KIND_KEY, "other_tag"])
        .join(targets, [*_COMPANY_YEAR_KIND_KEY, "line_item"], "left")
        .groupBy(*_FORMULA_KEY, "matched", "companies")
        .agg(
            F.count_if(is_testable).alias("tested"),
            F.count_if(target.isNull()).alias("gaps_filled"),
        )
        .select(*_FORMULA_KEY, "tested", "matched", "companies", "gaps_filled")
    )


def _resolve_tag_figures(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope
) -> DataFrame:
    """Select each tag's top-ranked value per company-year, as both an instant and a duration."""
    in_scope = datapoints.where(
        scope.covers_filing() & F.col("unit").isin({item.unit for item in tag_map})
    )
    in_scope = in_scope.repartition(
        estimate_num_partitions(in_scope), "ticker", "fy", "tag"
    )
    candidates = (
        with_dates(
            in_scope.withColumnRenamed("fy", "fiscal_year"), "start_date", "end_date"
        )
        .withColumn("is_instant", F.explode(F.lit([True, False])))
        .where(scope.fits_item())
    )
    return first_per_group(
        candidates, [*_COMPANY_YEAR_KIND_KEY, "tag"], within_tag_sort_keys(), ["val"]
    )


def run_discover_fallback_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sums and differences of tags that could fill gaps in a line item."""
    tables = InputTables(spark, data_dir)
    return discover_fallback_rules(tables.datapoints, tables.tag_map)
