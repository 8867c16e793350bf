"""Significance tests of each subsector's margins against the rest of the market.

The Mann-Whitney U statistic is defined over pairs of companies but can be derived from rank sums,
so the market is ranked once for all subsectors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import decimal_ratio
from ledgerloom.functions.metrics import MARGINS, get_ratio_inputs, build_ratio_columns
from ledgerloom.operators.order_statistics import with_ranks
from ledgerloom.operators.reshape import pivot_matching_company_years, unpivot_columns
from ledgerloom.operators.skew import join_on_used_salts
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize

_TEST_FAMILY_KEY = ["metric", "fiscal_year"]
# Spark has no built-in error function, so use the one in its bundled Commons Math.
_ERF_CLASS = "org.apache.commons.math3.special.Erf"


def subsector_significance(
    facts: DataFrame, companies: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Test each subsector's gross and net margins against those of all other companies, by year.

    `win_share` is the probability that a margin in the subsector exceeds one outside it, with ties
    counting as half, and `z_score` is its tie-corrected standard score. `significant` applies the
    Benjamini-Hochberg procedure across the subsectors of each metric and year.
    """
    margins = (
        pivot_matching_company_years(facts, get_ratio_inputs(MARGINS))
        .join(companies, "ticker")
        .select("*", *build_ratio_columns(MARGINS, decimal_ratio))
        .select(
            "ticker",
            "fiscal_year",
            "subsector",
            unpivot_columns(MARGINS, "metric", "margin"),
        )
        .dropna()
    )
    return _with_fdr_significance(_rank_sum_tests(margins), false_discovery_rate)


def _rank_sum_tests(margins: DataFrame) -> DataFrame:
    # Number of smaller margins minus number of larger ones. Same-subsector pairs cancel in the sum.
    rank_score = (2 * F.col("smaller") + F.col("equal") - F.col("value_count")).cast(
        "double"
    )
    rank_sums = materialize(
        with_ranks(margins, _TEST_FAMILY_KEY, "margin", spread_by="ticker")
        .groupBy(*_TEST_FAMILY_KEY, "subsector")
        .agg(
            F.count("*").alias("companies"),
            (F.max("value_count") - F.count("*")).alias("others"),
            F.sum(rank_score).alias("lead"),
            F.sum(rank_score**2).alias("squares"),
        )
    )
    market_totals = rank_sums.groupBy(*_TEST_FAMILY_KEY).agg(
        F.sum("squares").alias("all_squares")
    )
    n1 = F.col("companies").cast("double")
    n2 = F.col("others")
    variance = n1 * n2 * F.try_divide("all_squares", (n1 + n2) * (n1 + n2 - 1))
    return join_on_used_salts(
        rank_sums, market_totals, _TEST_FAMILY_KEY, "subsector"
    ).select(
        *rank_sums.drop("lead", "squares").columns,
        F.try_divide(n1 * n2 + F.col("lead"), 2 * n1 * n2).alias("win_share"),
        F.try_divide("lead", F.sqrt(variance)).alias("z_score"),
    )


def _with_fdr_significance(tests: DataFrame, fdr: float) -> DataFrame:
    p_value = F.java_method(
        F.lit(_ERF_CLASS), F.lit("erfc"), F.abs("z_score") / math.sqrt(2)
    )
    with_p_values = tests.withColumn(
        "p", F.when(F.isnotnull("z_score"), p_value.cast("double"))
    )
    ranked = materialize(
        with_ranks(with_p_values, _TEST_FAMILY_KEY, "p", spread_by="subsector")
    )
    meets_threshold = F.col("p") <= fdr * (F.col("smaller") + F.col("equal")) / F.col(
        "value_count"
    )
    cutoffs = (
        ranked.where(meets_threshold)
        .groupBy(*_TEST_FAMILY_KEY)
        .agg(F.max("p").alias("cutoff"))
    )
    significant = F.coalesce(F.col("p") <= F.col("cutoff"), F.lit(False)).alias(
        "significant"
    )
    with_cutoffs = join_on_used_salts(ranked, cutoffs, _TEST_FAMILY_KEY, "subsector")
    return with_cutoffs.select(*tests.columns, significant)


def run_subsector_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which subsectors' margins differ from the rest of the market."""
    tables = InputTables(spark, data_dir)
    return subsector_significance(tables.facts, tables.companies)
