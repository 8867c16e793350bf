"""Subsector net margin bridge: company margin, revenue mix, entry and exit effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import ratio
from ledgerloom.model import PEER_GROUP_KEY
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.sources.tables import InputTables


def subsector_margin_bridge(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each subsector's pooled net margin into four effects.

    Members need positive revenue and non-null net income. Those present in both years drive
    `own_effect` through their margins and `mix_effect` through their revenue shares; the rest drive
    the entry and exit effects.

    A share is revenue over the group total, so the division can be deferred until after summing.
    One partial aggregation is therefore enough, which avoids a skewed join back to the members.
    """
    members = pivot_matching_company_years(
        facts, ["total_revenue", "net_income"]
    ).where("total_revenue > 0 AND net_income IS NOT NULL")
    with_year_offsets = members.withColumn("age", F.explode(F.lit([0, 1])))
    year = (F.col("fiscal_year") + F.col("age")).alias("fiscal_year")
    year_pairs = with_year_offsets.groupBy("ticker", year).agg(
        *(
            F.max(F.when(F.col("age") == offset, F.col(item))).alias(f"{prefix}{item}")
            for offset, prefix in enumerate(["", "prior_"])
            for item in ("total_revenue", "net_income")
        )
    )

    revenue = F.col("total_revenue")
    prior_revenue = F.col("prior_total_revenue")
    margin = ratio("net_income", revenue)
    prior_margin = ratio("prior_net_income", prior_revenue)
    is_entry = prior_revenue.isNull()
    is_exit = revenue.isNull()
    is_continuing = ~is_entry & ~is_exit
    prior_pooled = ratio(F.sum("prior_net_income"), F.sum(prior_revenue))

    def weighted_sum(value: Column, weight: Column, mask: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(mask, weight * value))) / F.sum(weight)

    def weighted_excess(value: Column, weight: Column, mask: Column) -> Column:
        return weighted_sum(value, weight, mask) - prior_pooled * weighted_sum(
            F.lit(1.0), weight, mask
        )

    change = margin - prior_margin
    mean = (margin + prior_margin) / 2
    effects = {
        "own_effect": (
            weighted_sum(change, revenue, is_continuing)
            + weighted_sum(change, prior_revenue, is_continuing)
        )
        / 2,
        "mix_effect": weighted_excess(mean, revenue, is_continuing)
        - weighted_excess(mean, prior_revenue, is_continuing),
        "entry_effect": weighted_excess(margin, revenue, is_entry),
        "exit_effect": 0.0 - weighted_excess(prior_margin, prior_revenue, is_exit),
    }
    return (
        year_pairs.join(companies, "ticker")
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            prior_pooled.alias("prior_margin"),
            ratio(F.sum("net_income"), F.sum(revenue)).alias("pooled_margin"),
            F.count_if(is_continuing).alias("stayers"),
            F.count_if(is_entry).alias("entrants"),
            F.count_if(is_exit).alias("leavers"),
            *(effect.alias(name) for name, effect in effects.items()),
        )
        .dropna(subset=["prior_margin", "pooled_margin"])
    )


def run_subsector_margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each subsector's year-over-year change in net margin."""
    tables = InputTables(spark, data_dir)
    return subsector_margin_bridge(tables.facts, tables.companies)
