"""Test non-iterative solvers and sketch-based jobs against naive reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerloom.audits.identities import (
    run_solve_statement_identities,
    solve_statement_identities,
)
from ledgerloom.models.effects import run_company_and_year_effects
from ledgerloom.peers.subsectors import approx_peer_quantiles
from ledgerloom.sources.tables import InputTables
from ledgerloom.tags.usage import run_approx_tag_reach
from tests.building import company, make_dataframe, collect_sorted_rows, statement
from tests.comparing import connect_duckdb

CASH = "cash_and_equivalents"
CASH_FLOW_ITEMS = ["operating_cash_flow", "investing_cash_flow", "financing_cash_flow"]
# In each list the first term equals the sum of the others.
IDENTITIES = {
    1: ["total_revenue", "gross_profit", "cost_of_revenue"],
    2: [
        "gross_profit",
        "operating_income",
        "research_and_development_expense",
        "sga_expense",
    ],
    3: ["total_assets", "total_liabilities", "total_equity"],
    4: [CASH, *CASH_FLOW_ITEMS],
}


@pytest.fixture(params=["small_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def solve_iteratively(facts):
    known = {tuple(fact[:3]): fact.value for fact in facts if fact.value is not None}
    company_years = {tuple(fact[:2]) for fact in facts}
    equations = []
    for (identity_id, items), (ticker, year) in itertools.product(
        IDENTITIES.items(), sorted(company_years)
    ):
        terms = [(ticker, year, item) for item in items]
        if identity_id < 4:
            equations.append((identity_id, terms))
        elif (ticker, year - 1) in company_years:
            equations.append((identity_id, [*terms, (ticker, year - 1, CASH)]))
    solved = []
    for iteration in itertools.count(1):
        newly_solved = {}
        for identity_id, terms in equations:
            unknown = [term for term in terms if term not in known]
            if len(unknown) == 1:
                total, *parts = (known.get(term, 0) for term in terms)
                value = sum(parts) if unknown[0] == terms[0] else total - sum(parts)
                newly_solved.setdefault(unknown[0], (value, identity_id, iteration))
        if not newly_solved:
            return solved
        known |= {term: value for term, (value, _, _) in newly_solved.items()}
        solved += [(*term, *solution) for term, solution in newly_solved.items()]


def test_identity_solver_matches_iterative_reference(spark, data_dir):
    expected = solve_iteratively(InputTables(spark, data_dir).facts.collect())
    assert sorted(
        collect_sorted_rows(run_solve_statement_identities(spark, data_dir))
    ) == sorted(expected)


def test_cash_propagates_forward_and_backward_across_long_gaps(spark):
    rng = random.Random(5)
    rows = []
    for ticker, year in itertools.product("ABCDEFGHIJKL", range(2000, 2040)):
        values = {
            item: rng.randint(-9, 9) if rng.random() < 0.97 else None
            for item in CASH_FLOW_ITEMS
        }
        values[CASH] = rng.randint(0, 99) if rng.random() < 0.15 else None
        rows += statement(ticker, year, **values) if rng.random() < 0.97 else []
    facts = make_dataframe(spark, "fact_financials", rows)
    expected = solve_iteratively(facts.collect())
    assert max(iteration for *_, iteration in expected) > 8
    assert sorted(collect_sorted_rows(solve_statement_identities(facts))) == sorted(
        expected
    )


def test_fixed_effects_match_dense_least_squares_fit(spark, data_dir):
    fitted = run_company_and_year_effects(spark, data_dir).toPandas()
    assert len(fitted) > 50
    for _, group in fitted.groupby("subsector"):
        design = pd.get_dummies(group[["ticker", "fiscal_year"]].astype(str)).to_numpy(
            float
        )
        effects = np.linalg.lstsq(design, group.gross_margin, rcond=1e-10)[0]
        np.testing.assert_allclose(group.fitted_margin, design @ effects, atol=1e-11)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark):
    rng = random.Random(6)
    values = {
        "large": [round(rng.lognormvariate(10, 3)) for _ in range(6_000)],
        "tied": [rng.choice([0, 0, 1, None]) for _ in range(300)],
        "long": [
            "9999999999999999.9999",
            "1234567890123456.7891",
            "-1234567890123.0001",
        ],
        "single": ["0.0001"],
    }
    members = [
        (f"{name}{n}", name, v) for name in values for n, v in enumerate(values[name])
    ]
    facts = [
        statement(ticker, 2020, total_assets=value)[0] for ticker, _, value in members
    ]
    companies = make_dataframe(
        spark, "dim_company", [company(ticker, name) for ticker, name, _ in members]
    )
    non_null_values = defaultdict(list)
    for fact, (_, name, _) in zip(facts, members, strict=True):
        non_null_values[name] += [] if fact["value"] is None else [fact["value"]]

    quantiles = approx_peer_quantiles(
        make_dataframe(spark, "fact_financials", facts).repartition(16), companies
    )
    assert quantiles.count() == 5 * len(values)
    for row in quantiles.collect():
        group = sorted(non_null_values[row.subsector])
        ranks = [
            rank for rank, value in enumerate(group, start=1) if value == row.estimate
        ]
        assert row.companies == len(group)
        target_rank = len(group) * row.pct / 100
        assert min(abs(rank - target_rank) for rank in ranks) <= len(group) / 100 + 1


def test_approx_tag_reach_is_close_to_exact_counts(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        "SELECT taxonomy, tag, count(DISTINCT ticker), count(DISTINCT accn) "
        "FROM datapoints GROUP BY ALL"
    )
    estimates = sorted(collect_sorted_rows(run_approx_tag_reach(spark, data_dir)))
    for estimate, expected in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)
