"""Subsector-level aggregates: totals, largest companies and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import ratio
from ledgerloom.functions.metrics import value_at_year_offset
from ledgerloom.model import MONEY_TYPE, PEER_GROUP_KEY
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.operators.selection import top_per_group
from ledgerloom.sources.tables import InputTables

# The quantile sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 400
# Smaller amounts have at most 15 digits, so they round-trip through a double without loss.
_MAX_EXACT_AS_DOUBLE = 10**11


def subsector_rollup(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate revenue, pooled net margin and like-for-like growth per subsector and overall.

    Each ratio includes only the companies that have both of its inputs, so that companies entering
    or leaving are not counted as growth.
    """
    revenue = F.col("total_revenue")
    members = (
        pivot_matching_company_years(facts, ["total_revenue", "net_income"])
        .where(revenue.isNotNull())
        .join(companies, "ticker")
        .withColumn("prior_revenue", value_at_year_offset(-1, revenue))
    )
    revenue_with_income = F.sum(F.when(F.isnotnull("net_income"), revenue))
    growth = ratio(F.sum(revenue - F.col("prior_revenue")), F.sum("prior_revenue"))
    measures = {
        "companies": F.count("*"),
        "total_revenue": F.sum(revenue).cast("decimal(38,4)"),
        "pooled_net_margin": ratio(F.sum("net_income"), revenue_with_income),
        "like_for_like_growth": growth,
    }
    totals = members.groupingSets(
        [PEER_GROUP_KEY, ["fiscal_year"]], *PEER_GROUP_KEY
    ).agg(
        F.when(F.grouping("subsector") == 1, "all")
        .otherwise("subsector")
        .alias("group_kind"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    subsector = F.coalesce("subsector", F.lit("")).alias("subsector")
    return totals.select("fiscal_year", "group_kind", subsector, *measures)


def subsector_leaders(
    facts: DataFrame, companies: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each peer group's `top_n` companies by revenue, with revenue share and concentration.

    Concentration is the Herfindahl index: the sum of all members' squared shares.
    """
    members = (
        facts.where((F.col("line_item") == "total_revenue") & (F.col("value") > 0))
        .join(companies, "ticker")
        .select(*PEER_GROUP_KEY, "ticker", F.col("value").alias("total_revenue"))
    )
    group_revenue = F.sum("total_revenue")
    concentration = F.sum(F.pow("total_revenue", 2)) / F.pow(group_revenue, 2)
    group_stats = members.groupBy(*PEER_GROUP_KEY).agg(
        group_revenue.alias("market"), concentration.alias("concentration")
    )
    order = [F.desc("total_revenue"), "ticker"]
    leaders = top_per_group(members, PEER_GROUP_KEY, order, top_n, "revenue_rank")
    share = ratio("total_revenue", "market").alias("revenue_share")
    return leaders.join(group_stats, PEER_GROUP_KEY).select(
        *PEER_GROUP_KEY,
        "revenue_rank",
        "ticker",
        "total_revenue",
        share,
        "concentration",
    )


def approx_peer_quantiles(
    facts: DataFrame,
    companies: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of every line item per peer group, using a bounded-size sketch.

    Each estimate is an actual value from the group. The sketch uses doubles, so the rare amount
    that loses precision in the cast is recovered with a join afterwards.
    """
    group_key = [*PEER_GROUP_KEY, "line_item"]
    value = F.col("value")
    values = facts.where(value.isNotNull()).join(companies, "ticker")
    values = values.withColumn("near", value.cast("double"))
    sketch = F.percentile_approx(
        "near", [pct / 100 for pct in percentiles], _SKETCH_ACCURACY
    )
    estimates = (
        values.groupBy(*group_key)
        .agg(F.count("*").alias("companies"), sketch.alias("sketch"))
        .withColumn("by_percent", F.map_from_arrays(F.lit(list(percentiles)), "sketch"))
        .select(*group_key, "companies", F.explode("by_percent").alias("pct", "near"))
    )
    as_decimal = F.col("near").try_cast(MONEY_TYPE)
    is_large = (value >= _MAX_EXACT_AS_DOUBLE) | (value <= -_MAX_EXACT_AS_DOUBLE)
    lossy_values = values.where(is_large & ~value.eqNullSafe(as_decimal))
    exact_lookup = lossy_values.groupBy(*group_key, "near").agg(
        F.min(value).alias("exact")
    )
    return estimates.join(exact_lookup, [*group_key, "near"], "left").select(
        *group_key,
        "pct",
        "companies",
        F.coalesce("exact", as_decimal).alias("estimate"),
    )


def run_subsector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals for each subsector and the whole market."""
    tables = InputTables(spark, data_dir)
    return subsector_rollup(tables.facts, tables.companies)


def run_subsector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five largest companies of each subsector and year."""
    tables = InputTables(spark, data_dir)
    return subsector_leaders(tables.facts, tables.companies)


def run_approx_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every line item in each subsector and year."""
    tables = InputTables(spark, data_dir)
    return approx_peer_quantiles(tables.facts, tables.companies)
