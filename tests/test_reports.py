"""Test metrics and reports against hand-calculated results."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerloom.audits.units import find_unit_scale_errors
from ledgerloom.reports import semantic
from ledgerloom.reports.dupont import FACTORS, dupont_decomposition
from tests.building import company, make_dataframe, collect_sorted_rows, statement


def make_warehouse_tables(spark, *statements, alone=()):
    facts = [fact for facts in statements for fact in facts]
    tickers = {fact["ticker"] for fact in facts}
    companies = [
        company(ticker, ticker if ticker in alone else "Chips") for ticker in tickers
    ]
    return make_dataframe(spark, "fact_financials", facts), make_dataframe(
        spark, "dim_company", companies
    )


def test_dupont_effects_sum_to_change_in_return_on_equity(spark):
    prior = statement(
        "A", 2020, net_income=10, total_revenue=100, total_assets=200, total_equity=50
    )
    current = statement(
        "A", 2021, net_income=-6, total_revenue=150, total_assets=180, total_equity=20
    )
    [row] = (
        dupont_decomposition(*make_warehouse_tables(spark, prior, current))
        .dropna()
        .collect()
    )
    assert sum(row[f"{factor}_effect"] for factor in FACTORS) == pytest.approx(
        -0.3 - 0.2
    )


def test_only_isolated_1000x_spike_is_flagged_as_unit_error(spark):
    series = {
        "slip": [100, 110_000, 120],
        "grew": [100, 110_000, 120_000],
        "loss": [5, -5_000, 5],
    }
    statements = [
        statement(ticker, year, net_income=value)
        for ticker, values in series.items()
        for year, value in enumerate(values, start=2020)
    ]
    facts, _ = make_warehouse_tables(spark, *statements)
    assert collect_sorted_rows(
        find_unit_scale_errors(facts), "ticker", "suggested_value"
    ) == [("slip", 110)]


def test_republishing_replaces_views(spark):
    line_items = {"total_revenue": 100, "gross_profit": 30}
    semantic.publish_semantic_layer(
        *make_warehouse_tables(spark, statement("OLD", 2020, **line_items))
    )
    statements = [statement(ticker, 2020, **line_items) for ticker in "ABC"]
    semantic.publish_semantic_layer(
        *make_warehouse_tables(spark, *statements, alone="C")
    )
    flags = spark.sql(
        "SELECT ticker, peer_comparison_available FROM semantic_peer_comparison"
    )
    assert collect_sorted_rows(flags) == [("A", True), ("B", True), ("C", False)]
    views = [semantic.FINANCIALS_VIEW, semantic.METRICS_VIEW, semantic.MEDIANS_VIEW]
    assert [spark.table(view).count() for view in views] == [3, 3, 2]
