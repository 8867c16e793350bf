"""Test peer regressions and significance tests against reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest

from ledgerloom.peers.accruals import abnormal_accruals
from ledgerloom.peers.significance import subsector_significance
from tests.building import company, make_dataframe, statement
from tests.comparing import assert_documented_columns


def test_expected_accruals_match_least_squares_with_degenerate_predictors(spark):
    rng = random.Random(1)
    # Per subsector, map two random amounts to revenue growth and capital expenditures.
    predictors = {
        "free": lambda a, b: (a, b),
        "flat growth": lambda a, b: (30, b),
        "flat spending": lambda a, b: (a, 500 + b),
        "both flat": lambda a, b: (7, 7),
        "collinear": lambda a, b: (a // 4, 3 * (a // 4) + 1),
        "small": lambda a, b: (a, b),
    }
    facts, companies, expected = [], [], {}
    for subsector, make_predictors in predictors.items():
        size = 9 if subsector == "small" else 10
        samples = [[rng.randint(-120, 120) for _ in range(3)] for _ in range(size)]
        amounts = [(accrual, *make_predictors(a, b)) for accrual, a, b in samples]
        accruals, *features = (np.array(amounts) / 100).clip(-1, 1).T
        design = np.column_stack([np.ones(size), *features])
        fitted = design @ np.linalg.lstsq(design, accruals, rcond=1e-9)[0]
        for n, (accrual, growth, capex) in enumerate(amounts):
            ticker = f"{subsector}{n}"
            cash_flows = {"operating_cash_flow": 50, "capital_expenditures": capex}
            facts += statement(ticker, 2020, total_assets=100, total_revenue=0)
            facts += statement(
                ticker,
                2021,
                net_income=50 + accrual,
                total_revenue=growth,
                **cash_flows,
            )
            facts += statement(
                ticker, 2022, net_income=1, total_revenue=1, **cash_flows
            )
            companies.append(company(ticker, subsector))
            fit = (fitted[n], accruals[n] - fitted[n]) if size == 10 else (None, None)
            expected[ticker] = pytest.approx(
                (2021, subsector, size, accruals[n], *fit), abs=1e-9
            )
    result = abnormal_accruals(
        make_dataframe(spark, "fact_financials", facts),
        make_dataframe(spark, "dim_company", companies),
    )
    assert_documented_columns(result, "abnormal_accruals")
    assert sorted((row[0], row[1:]) for row in result.collect()) == sorted(
        expected.items()
    )


def test_significance_matches_brute_force_mann_whitney(spark):
    rng = random.Random(2)
    shifts = [-9, -4, -2, 0, 0, 0, 1, 3, 4, 8]
    profits = {
        f"s{n}": rng.choices(range(shift, shift + 13), k=4 + n)
        for n, shift in enumerate(shifts)
    }
    facts = statement("s0-0", 2022, total_revenue=1, gross_profit=1)
    companies = []
    for subsector, sample in profits.items():
        for n, profit in enumerate(sample):
            ticker = f"{subsector}-{n}"
            facts += statement(
                ticker, 2020, total_revenue=30, gross_profit=profit, net_income=3
            )
            companies.append(company(ticker, subsector))

    all_profits = sum(profits.values(), [])
    expected = {}
    size = len(all_profits)
    tie_term = sum(n**3 - n for n in Counter(all_profits).values())
    for subsector, sample in profits.items():
        other_profits = list((Counter(all_profits) - Counter(sample)).elements())
        pair_count = len(sample) * len(other_profits)
        u_statistic = sum((a > b) + (a == b) / 2 for a in sample for b in other_profits)
        z = (u_statistic - pair_count / 2) / (
            pair_count / 12 * (size + 1 - tie_term / size / (size - 1))
        ) ** 0.5
        expected[subsector] = (
            len(sample),
            len(other_profits),
            u_statistic / pair_count,
            z,
        )
    p_values = {
        name: 2 * NormalDist().cdf(-abs(row[-1])) for name, row in expected.items()
    }
    ranked = enumerate(sorted(p_values.values()), 1)
    cutoff = max(p for rank, p in ranked if p <= 0.05 * rank / len(shifts))

    result = subsector_significance(
        make_dataframe(spark, "fact_financials", facts),
        make_dataframe(spark, "dim_company", companies),
    )
    assert_documented_columns(result, "subsector_significance")
    actual = {row[:3]: row[3:] for row in result.collect()}
    assert actual["gross_margin", 2022, "s0"] == (1, 0, None, None, False)
    for name, row in expected.items():
        assert actual["gross_margin", 2020, name] == pytest.approx(
            (*row, p_values[name] <= cutoff)
        )
        assert actual["net_margin", 2020, name] == (*row[:2], 0.5, None, False)
