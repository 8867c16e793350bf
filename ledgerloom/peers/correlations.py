"""Correlations between profitability, liquidity and leverage ratios across companies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import comparable_ratio
from ledgerloom.functions.metrics import get_ratio_inputs, build_ratio_columns
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.operators.order_statistics import average_rank, with_ranks
from ledgerloom.operators.reshape import pivot_matching_company_years, spread
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize

CORRELATED_RATIOS = ("current_ratio", "debt_to_assets", "gross_margin", "net_margin")
_MIN_COMPANIES = 3


def ratio_correlations(
    facts: DataFrame, metrics: Sequence[str] = CORRELATED_RATIOS
) -> DataFrame:
    """Compute the Spearman correlation, which is robust to outliers, per ratio pair and year.

    Ranks are recomputed for each pair, over the companies that have both ratios.
    """
    amounts = pivot_matching_company_years(facts, get_ratio_inputs(metrics))
    wide_ratios = amounts.select(
        *COMPANY_YEAR_KEY, *build_ratio_columns(metrics, comparable_ratio)
    )
    side_structs = [
        F.when(
            F.isnotnull(metric_a) & F.isnotnull(metric_b),
            F.struct(
                *map(F.lit, (metric_a, metric_b, side)), F.col(name).alias("ratio")
            ),
        )
        for metric_a, metric_b in combinations(sorted(metrics), 2)
        for side, name in (("a", metric_a), ("b", metric_b))
    ]
    observations = materialize(wide_ratios).select(
        *COMPANY_YEAR_KEY,
        F.inline(F.array(*side_structs)).alias("metric_a", "metric_b", "side", "ratio"),
    )
    pair_key = ["fiscal_year", "metric_a", "metric_b"]
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    return (
        with_ranks(
            observations.dropna(), [*pair_key, "side"], "ratio", spread_by="ticker"
        )
        .withColumn("average_rank", average_rank())
        .groupBy(*pair_key, "ticker")
        .agg(*spread(["a", "b"], "side", "average_rank"))
        .groupBy(*pair_key)
        .agg(F.count("*").alias("companies"), correlation.alias("rank_correlation"))
        .where(F.col("companies") >= _MIN_COMPANIES)
    )


def run_ratio_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly rank correlations between the main ratios across companies."""
    return ratio_correlations(InputTables(spark, data_dir).facts)
