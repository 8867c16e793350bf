"""Earnings quality: accruals (profit minus cash flow) left unexplained by a peer regression.

This follows Jones, "Earnings Management During Import Relief Investigations" (1991), with capital
expenditures (capex) in place of fixed assets. Each peer group's regression is solved from its
moments, which support partial aggregation, so no task has to hold an entire group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip, ratio
from ledgerloom.functions.metrics import value_at_year_offset
from ledgerloom.model import COMPANY_YEAR_KEY, PEER_GROUP_KEY
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.operators.skew import join_on_used_salts
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize

_FLOW_ITEMS = [
    "net_income",
    "operating_cash_flow",
    "capital_expenditures",
    "total_revenue",
]
# Capex is collinear with growth if less than this fraction of its variance is left unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def abnormal_accruals(
    facts: DataFrame, companies: DataFrame, min_peers: int = 10
) -> DataFrame:
    """Compute each company-year's actual, expected and abnormal (residual) accruals.

    Accruals are regressed on revenue growth and capex within each peer group, all three scaled by
    prior-year assets and clipped to [-1, 1]. A constant or collinear predictor is dropped, which
    does not change the fitted values. Groups smaller than `min_peers` get null estimates.
    """
    amounts = {
        "accruals": F.col("net_income") - F.col("operating_cash_flow"),
        "growth": F.col("total_revenue") - value_at_year_offset(-1, "total_revenue"),
        "spending": F.col("capital_expenditures"),
    }
    observations = materialize(
        pivot_matching_company_years(facts, [*_FLOW_ITEMS, "total_assets"])
        .withColumns({**amounts, "assets": value_at_year_offset(-1, "total_assets")})
        .where("assets > 0")
        .select(
            *COMPANY_YEAR_KEY,
            *(clip(ratio(n, "assets"), -1.0, 1.0).alias(n) for n in amounts),
        )
        .dropna()
        .join(companies.select("ticker", "subsector"), "ticker")
    )
    fits = observations.groupBy(*PEER_GROUP_KEY).agg(
        F.count("*").alias("companies"),
        *(F.avg(n).alias(f"mean_{n}") for n in amounts),
        *_regression_slopes(),
    )
    effects = (
        F.col(f"per_{n}") * (F.col(n) - F.col(f"mean_{n}"))
        for n in ("growth", "spending")
    )
    expected = F.when(
        F.col("companies") >= min_peers, sum(effects, F.col("mean_accruals"))
    )
    return join_on_used_salts(observations, fits, PEER_GROUP_KEY, "ticker").select(
        *COMPANY_YEAR_KEY,
        "subsector",
        "companies",
        "accruals",
        expected.alias("expected_accruals"),
        (F.col("accruals") - expected).alias("abnormal_accruals"),
    )


def _regression_slopes() -> list[Column]:
    """Return the least-squares slopes, found by partialling growth out of capex and accruals."""

    def slope_on_growth(name: str) -> Column:
        return F.zeroifnull(
            F.try_divide(F.covar_pop("growth", name), F.var_pop("growth"))
        )

    def partial_covar(name: str) -> Column:
        return F.covar_pop("spending", name) - slope_on_growth(
            "spending"
        ) * F.covar_pop("growth", name)

    residual_var = partial_covar("spending")
    is_identifiable = residual_var > _COLLINEARITY_TOLERANCE * F.var_pop("spending")
    capex_slope = F.when(
        is_identifiable, partial_covar("accruals") / residual_var
    ).otherwise(0.0)
    growth_slope = slope_on_growth("accruals") - capex_slope * slope_on_growth(
        "spending"
    )
    return [growth_slope.alias("per_growth"), capex_slope.alias("per_spending")]


def run_abnormal_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's abnormal accruals relative to its peers."""
    tables = InputTables(spark, data_dir)
    return abnormal_accruals(tables.facts, tables.companies)
