"""Audits of the resolution rules: which datapoints they reject and which values they affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import with_dates
from ledgerloom.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from ledgerloom.functions.metrics import item_history_window
from ledgerloom.model import AMENDED_ANNUAL_FORM, COMPANY_YEAR_KEY, FACT_KEY
from ledgerloom.normalize.incremental import diff_facts
from ledgerloom.normalize.resolution import (
    AnnualScope,
    annual_candidates,
    resolve_annual_datapoints,
    candidate_sort_keys,
    within_tag_sort_keys,
    resolve_annual,
)
from ledgerloom.operators.selection import first_per_group, latest_first, nulls_last
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap

_DIAGNOSIS_STAGES = ["tag", "unit", "form", "year", "span"]


def _join_on_tag(datapoints: DataFrame, tag_map: TagMap) -> DataFrame:
    """Join each datapoint to every line item that lists its tag, regardless of unit."""
    priorities_df = tag_map.priorities(datapoints.sparkSession).withColumnRenamed(
        "unit", "item_unit"
    )
    mapped_df = datapoints.where(F.col("tag").isin(tag_map.tags))
    return with_dates(mapped_df, "start_date", "end_date").join(priorities_df, "tag")


def resolution_funnel(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Count, per line item, the datapoints rejected by each filter or tie-breaker, or selected."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    rejection_reason = (
        F.when(is_not_true(F.col("taxonomy") == scope.taxonomy), "taxonomy")
        .when(is_not_true(F.col("unit") == F.col("item_unit")), "unit")
        .when(is_not_true(F.col("form") == scope.form), "form")
        .when(is_not_true(scope.years.contain("fy")), "year")
        .when(is_not_true(scope.fits_item()), "span")
    )
    # Group candidates that tie on all but `point_id` into tiers to keep window partitions small.
    tier_cols = ["ticker", "fy", "priority", "end_date", "filed"]
    candidate_tier_cols = [
        F.when(F.isnull("rejection"), F.col(name)).alias(name) for name in tier_cols
    ]
    tiers_df = (
        _join_on_tag(datapoints, tag_map)
        .withColumn("rejection", rejection_reason)
        .groupBy(
            "line_item",
            "rejection",
            *candidate_tier_cols,
            bitmap_word_index("point_id"),
        )
        .agg(F.bit_count(F.bit_or(bitmap_bit_mask("point_id"))).alias("points"))
        .groupBy("line_item", "rejection", *tier_cols)
        .agg(F.sum("points").alias("points"))
    )
    ranking_window = Window.partitionBy("line_item", "ticker", "fy").orderBy(
        "priority", latest_first("end_date"), *nulls_last("filed")
    )

    def differs_from_top_tier(name: str) -> Column:
        return ~F.equal_null(name, F.first(name).over(ranking_window))

    tiebreak_reason = (
        F.when(differs_from_top_tier("priority"), "lost_tag")
        .when(differs_from_top_tier("end_date"), "lost_period")
        .when(differs_from_top_tier("filed"), "lost_filed")
    )
    top_tier_counts = F.create_map(
        F.lit("won"), F.lit(1), F.lit("lost_order"), F.col("points") - 1
    )
    outcome_counts = F.when(F.isnull("fate"), top_tier_counts).otherwise(
        F.create_map("fate", "points")
    )
    return (
        tiers_df.withColumn("fate", F.coalesce("rejection", tiebreak_reason))
        .select("line_item", F.explode(outcome_counts).alias("outcome", "points"))
        .where(F.col("points") > 0)
        .groupBy("line_item", "outcome")
        .agg(F.sum("points").alias("datapoint_count"))
    )


def missing_value_diagnosis(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """For each unreported item, return the first filter that left no datapoints.

    The result includes the item's last reported year, and distinguishes a company that stopped
    using a tag from a filter that is too strict.
    """
    passes_unit = F.col("unit") == F.col("item_unit")
    passes_form = passes_unit & (F.col("form") == scope.form)
    stages_passed = (
        F.when(passes_form & scope.fits_item(), 5)
        .when(passes_form, 4)
        .when(passes_unit, 2)
    )
    per_year_df = (
        _join_on_tag(datapoints.where(F.col("taxonomy") == scope.taxonomy), tag_map)
        .groupBy("ticker", "line_item", F.when(passes_form, F.col("fy")).alias("fy"))
        .agg(F.max(stages_passed.otherwise(1)).alias("passed"))
    )
    year_entry = F.when(scope.years.contain("fy"), F.struct("fy", "passed"))
    per_item_df = per_year_df.groupBy("ticker", "line_item").agg(
        F.map_from_entries(F.collect_list(year_entry)).alias("passed_in_year"),
        F.least(F.max("passed"), F.lit(3)).alias("passed_otherwise"),
        F.max("fy").alias("last_reported_fy"),
    )
    passed_in_year = F.try_element_at("passed_in_year", "fiscal_year")
    reason = F.get(
        F.lit(_DIAGNOSIS_STAGES),
        F.coalesce(passed_in_year, "passed_otherwise", F.lit(0)),
    )
    return (
        datapoints.select("ticker")
        .distinct()
        .withColumn("line_item", F.explode(tag_map.as_array()["line_item"]))
        .join(per_item_df, ["ticker", "line_item"], "left")
        .withColumn("fiscal_year", F.explode(scope.years.as_array()))
        .select(*FACT_KEY, reason.alias("reason"), "last_reported_fy")
        .where(F.isnotnull("reason"))
    )


def amendment_impact(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return the annual values that would change if the latest amended filing were applied."""
    is_amendment = F.col("is_amendment")
    # Amendments use the same filters as originals, so a single pass finds the candidates for both.
    annual_df = datapoints.where(
        F.col("form").isin(scope.form, AMENDED_ANNUAL_FORM)
    ).withColumns(
        {
            "is_amendment": F.col("form") == AMENDED_ANNUAL_FORM,
            "form": F.lit(scope.form),
        }
    )
    order_key = F.struct(
        -F.col("priority"), "end_date", "filed", F.bitwise_not("point_id")
    )
    amendment = F.max_by(F.struct("val", "accn"), F.when(is_amendment, order_key))
    difference = (F.col("amended_value") - F.col("original_value")).alias("difference")
    return (
        annual_candidates(annual_df, tag_map, scope)
        .groupBy(*FACT_KEY)
        .agg(
            F.min_by(
                "val", F.when(~is_amendment, F.struct(*candidate_sort_keys()))
            ).alias("original_value"),
            amendment["val"].alias("amended_value"),
            amendment["accn"].alias("amendment_accn"),
        )
        .where(F.isnotnull("amended_value"))
        .where(~F.equal_null("amended_value", "original_value"))
        .select(
            *FACT_KEY, "original_value", "amended_value", difference, "amendment_accn"
        )
    )


def stale_period_audit(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return resolved values whose period end looks stale.

    A period end is flagged if it precedes the latest one in its company-year or equals the prior
    year's. Either suggests that a prior-period comparative was selected because the current figure
    was filed differently.
    """
    columns = [F.col("tag").alias("source_tag"), "end_date"]
    resolved_df = resolve_annual_datapoints(datapoints, tag_map, columns, scope).where(
        F.isnotnull("end_date")
    )
    prior_end = F.max("end_date").over(item_history_window().rangeBetween(-1, -1))
    # A ticker has at most one resolved row per year and item, so both windows can share a shuffle.
    return (
        resolved_df.repartition("ticker")
        .withColumn(
            "latest_end", F.max("end_date").over(Window.partitionBy(*COMPANY_YEAR_KEY))
        )
        .withColumn("is_behind", F.col("end_date") < F.col("latest_end"))
        .withColumn("repeats_prior_year", F.equal_null("end_date", prior_end))
        .where(F.col("is_behind") | F.col("repeats_prior_year"))
    )


def tag_conflicts(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Find line items where a lower-priority tag has a different value for the same period end."""
    per_tag_df = first_per_group(
        annual_candidates(
            datapoints, tag_map.where(lambda item: len(item.tags) > 1), scope
        ),
        [*FACT_KEY, "priority"],
        within_tag_sort_keys(),
        ["tag", "val", "end_date"],
    )
    priority_window = Window.partitionBy(*FACT_KEY).orderBy("priority")
    top_candidate = F.first(F.struct("tag", "val", "end_date")).over(priority_window)
    return (
        per_tag_df.withColumn("winner", top_candidate)
        .where("end_date = winner.end_date AND val <> winner.val")
        .select(
            *FACT_KEY,
            F.col("tag").alias("other_tag"),
            F.col("winner.tag").alias("source_tag"),
            F.col("winner.val").alias("value"),
            F.col("val").alias("other_value"),
            (F.col("val") - F.col("winner.val")).alias("difference"),
        )
    )


def compute_tag_map_backfill(
    datapoints: DataFrame,
    old_tag_map: TagMap,
    new_tag_map: TagMap,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Return the reported values that a tag map change adds, removes or updates.

    Only the affected line items are resolved, once with each version of the tag map.
    """
    unchanged_items = set(old_tag_map) & set(new_tag_map)
    before_df, after_df = (
        resolve_annual(
            datapoints, tag_map.where(lambda item: item not in unchanged_items), scope
        )
        for tag_map in (old_tag_map, new_tag_map)
    )
    return diff_facts(before_df, after_df).drop("action")


def run_resolution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the datapoints rejected by each resolution rule, per line item."""
    tables = InputTables(spark, data_dir)
    return resolution_funnel(tables.datapoints, tables.tag_map)


def run_missing_value_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each unreported line item to the filter that left it without a datapoint."""
    tables = InputTables(spark, data_dir)
    return missing_value_diagnosis(tables.datapoints, tables.tag_map)


def run_amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which values would change if amended annual filings were applied."""
    tables = InputTables(spark, data_dir)
    return amendment_impact(tables.datapoints, tables.tag_map)


def run_stale_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resolved values that belong to an older period."""
    tables = InputTables(spark, data_dir)
    return stale_period_audit(tables.datapoints, tables.tag_map)


def run_tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values that are resolved by tag priority."""
    tables = InputTables(spark, data_dir)
    return tag_conflicts(tables.datapoints, tables.tag_map)
