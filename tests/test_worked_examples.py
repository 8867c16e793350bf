"""Test jobs on small synthetic inputs (ties, nulls, boundaries) against hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.catalog import discover_jobs
from tests.building import (
    company,
    make_datapoint,
    document,
    entry,
    landing,
    line,
    statement,
    write_inputs,
)

REVENUE = "total_revenue"
FILED = "2021-02-15"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job and returns its rows as a set of tuples.

    Dates become ISO strings, lists become tuples, and floats and decimals are rounded. Unless
    dim_company is passed, it has one company per ticker in the facts, all in the same peer group.
    """

    def normalize_value(value):
        if isinstance(value, list):
            return tuple(value)
        if isinstance(value, float | Decimal):
            return round(float(value), 9)
        return value.isoformat() if isinstance(value, date) else value

    def run_job(job_name, points=(), facts=(), where="true", **tables):
        facts = [fact for group in facts for fact in group]
        companies = map(company, {fact["ticker"] for fact in facts})
        tables = {
            "datapoints": points,
            "fact_financials": facts,
            "dim_company": companies,
            **tables,
        }
        result_df = discover_jobs()[job_name](
            spark, write_inputs(tmp_path, tables)
        ).where(where)
        rows = [tuple(map(normalize_value, row)) for row in result_df.collect()]
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_job


def make_period_datapoint(point_id, val, start, end, **overrides):
    return make_datapoint(
        point_id, val, period_start=start, period_end=end, **overrides
    )


def with_source_tag(source_tag, facts):
    return [{**fact, "source_tag": source_tag} for fact in facts]


def peers(line_item, values):
    """Build a 2020 statement per value for tickers T00, T01, etc., each with revenue of 100."""
    return [
        statement(f"T{n:02}", 2020, total_revenue=100, **{line_item: v})
        for n, v in enumerate(values)
    ]


def test_flatten_facts_keeps_duplicates_and_invalid_dates_from_latest_landing(run):
    points = [
        make_datapoint(1, "1.5"),
        make_datapoint(2, "1.5"),
        make_period_datapoint(3, None, None, "2021", unit="EUR"),
    ]
    landings = [
        landing(2, "A", document(points)),
        landing(1, "A", document([make_datapoint(1, 9)])),
    ]
    filing = ("a-1", 2020, "10-K", FILED)
    assert run("flatten_facts", roster=[entry(1, "A")], raw_documents=landings) == {
        ("A", "us-gaap", "Sales", "USD", 0, "2020-01-01", "2020-12-31", 1.5, *filing),
        ("A", "us-gaap", "Sales", "USD", 1, "2020-01-01", "2020-12-31", 1.5, *filing),
        ("A", "us-gaap", "Sales", "EUR", 0, None, "2021", None, *filing),
    }


def test_version_diff_skips_corrupt_landings_and_ignores_json_formatting(run):
    old = document([make_datapoint(1, 1), make_datapoint(2, 2)])
    new = document(
        [make_datapoint(1, 3), make_datapoint(2, 2), make_datapoint(3, 2)], indent=2
    )
    landings = [
        landing(n, "A", payload) for n, payload in enumerate([old, "[]", new, "{}"])
    ]
    assert run("document_version_diff", raw_documents=landings) == {
        (2, "A_companyfacts.json", 0, 1, 1, 1),
        (3, "A_companyfacts.json", 2, 0, 2, 0),
    }


def test_issuer_families_link_transitively_but_not_on_empty_tickers(run):
    roster = [
        entry(1, "A", cik=7),
        entry(2, "B", cik=7),
        entry(3, "B"),
        entry(4, ""),
        entry(5, ""),
    ]
    expected = {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)}
    assert run("issuer_families", roster=roster) == expected


def test_source_locators_pad_cik_without_truncating(run):
    roster = [
        entry(1, "a ", cik=-5),
        entry(2, "B", cik=12345678901),
        entry(3, "C", cik=None),
    ]
    base_url = "https://filings.example/companyfacts/CIK"
    assert run("source_locators", roster=roster) == {
        (1, "a ", "-000000005", f"{base_url}-000000005.json", "a _companyfacts.json"),
        (2, "B", "12345678901", f"{base_url}12345678901.json", "B_companyfacts.json"),
    }


def test_resolve_duration_accepts_330_to_380_day_periods_and_null_values(run):
    points = [
        make_period_datapoint(1, 1, "2020-01-01", "2020-11-25", tag="Short"),
        make_period_datapoint(2, 2, "2020-01-01", "2020-11-26", tag="Edge"),
        make_period_datapoint(3, 3, "2020-01-01", "2021-01-16"),
        make_period_datapoint(4, 4, "2020-01-01", "2021-01-15", filed=None),
        make_period_datapoint(5, None, "2020-01-01", "2021-1-15"),
        make_period_datapoint(6, 6, "2020-01-01", "2021-01-15"),
    ]
    assert run("resolve_duration", points) == {
        ("AAA", "Edge", 2020, 2, 2, "2020-01-01", "2020-11-26", FILED, "a-1"),
        ("AAA", "Sales", 2020, 5, None, "2020-01-01", "2021-01-15", FILED, "a-1"),
    }


def test_resolve_instant_accepts_null_start_and_invalid_end_dates(run):
    points = [
        make_period_datapoint(1, 1, None, "2019-12-31", tag="Assets"),
        make_period_datapoint(2, 2, None, "2020-12-31", tag="Assets"),
        make_period_datapoint(3, 3, None, "2021-02-30", tag="Assets"),
        make_period_datapoint(4, 4, None, "soon", tag="LiabilitiesNoncurrent"),
        make_period_datapoint(5, 5, None, "2020-12-31"),
    ]
    assert run("resolve_instant", points) == {
        ("AAA", "Assets", 2020, 2, 2, "2020-12-31", FILED, "a-1"),
        ("AAA", "LiabilitiesNoncurrent", 2020, 4, 4, None, FILED, "a-1"),
    }


def test_resolve_statement_computes_fallbacks_and_flags_missing_items(run):
    points = [
        make_datapoint(1, 100),
        make_datapoint(2, 0, tag="Costs"),
        make_datapoint(3, 5, tag="Research"),
    ]
    formula = "COMPUTED: total_revenue - cost_of_revenue"
    assert run(
        "resolve_statement", points, where="line_item RLIKE 'gross|operating_inc'"
    ) == {
        ("income_statement", "AAA", 2020, "gross_profit", 100, formula),
        ("income_statement", "AAA", 2020, "operating_income", None, "MISSING"),
    }


def test_primary_key_check_compares_exact_strings_and_skips_empty_keys(run):
    roster = [
        entry(n, ticker) for n, ticker in enumerate(["A", "a", "A", "", "", None])
    ]
    lines = [
        line(7, "1"),
        line(8, "2", statement_type="x"),
        line(9, "1", fiscal_year="2023.0"),
    ]
    assert run("check_primary_keys", roster=roster, statement_rows=lines) == {
        *[("roster", 0, 0, 2), ("roster", 2, 0, 2)],
        *[("statement_rows", 7, 7, 2), ("statement_rows", 8, 7, 2)],
    }


def test_row_can_violate_both_foreign_keys(run):
    roster = [entry(1, "AAA", cik=None), entry(2, None)]
    lines = [line(1, ""), line(2, "", ticker=""), line(3, "", ticker="aaa")]
    lines.append(line(4, "", ticker="aaa", line_item="x"))
    expected = {("ticker", "aaa", 2, 3), ("line_item", "x", 1, 4)}
    assert run("check_foreign_keys", roster=roster, statement_rows=lines) == expected


def test_field_rules_at_boundary_values(run):
    roster = [entry(1, "🙂" * 10, subsector=""), entry(2, "x" * 11, name=None)]
    lines = [
        line(1, "-" + "9" * 15 + ".5", fiscal_year="2100"),
        line(2, "", source_tag=""),
    ]
    lines.append(line(3, "9" * 16, fiscal_year="2101"))
    assert run("check_field_rules", roster=roster, statement_rows=lines) == {
        ("roster", 2, "ticker", "length"),
        ("roster", 2, "name", "not_null"),
        ("statement_rows", 2, "source_tag", "not_null"),
        ("statement_rows", 3, "fiscal_year", "domain"),
        ("statement_rows", 3, "value", "number"),
    }


def test_csv_round_trip_preserves_values_except_empty_strings(run):
    facts = [
        statement(' a,"é', 2020, total_assets=None, other=1),
        statement("", 2020, net_income=-1.25),
    ]
    assert run("statement_csv_round_trip", facts=facts) == {
        ("balance_sheet", ' a,"é', 2020, "total_assets", None, "MISSING"),
        ("income_statement", None, 2020, "net_income", -1.25, "Tag"),
    }


def test_densify_grid_distinguishes_stored_nulls_from_generated_rows(run):
    facts = [
        statement("A", year, net_income=v)
        for year, v in ((2018, 1), (2019, 0), (2020, None))
    ]
    assert run("densify_grid", facts=facts, where="line_item = 'net_income'") == {
        ("A", 2019, "net_income", 0, "Tag", True),
        *[
            ("A", year, "net_income", None, "MISSING", year == 2020)
            for year in range(2020, 2024)
        ],
    }


def test_pivot_line_items_lists_computed_items(run):
    computed = with_source_tag(
        "COMPUTED: x", statement("A", 2020, other=1, gross_profit=4)
    )
    actual = run(
        "pivot_line_items", facts=[statement("A", 2020, total_revenue=9), computed]
    )
    assert actual == {
        (
            "A",
            "A Inc.",
            "Chips",
            2020,
            9,
            None,
            4,
            *[None] * 17,
            ("gross_profit", "other"),
        )
    }


def test_company_screen_computes_medians_before_filtering_and_excludes_ties(run):
    cash_flows = {"operating_cash_flow": 30, "capital_expenditures": 10}
    profits = {"A": 10, "B": 20, "C": 30, "D": 40, "E": 50}
    facts = [
        statement(t, 2020, total_revenue=100, gross_profit=p, **cash_flows)
        for t, p in profits.items()
    ]
    facts += [
        statement(t, 2017, total_revenue=r)
        for t, r in (("C", 50), ("D", 80), ("E", 100))
    ]
    assert run("company_screen", facts=facts) == {
        ("D", "D Inc.", "Chips", 2020, 0.4, 0.2, 0.25)
    }


def test_restated_values_exclude_reverted_restatements(run):
    filing_dates = ["2021-2-1", "2021-10-1", "2021-10-1"]
    points = [
        make_datapoint(n, val, filed=filed)
        for n, (val, filed) in enumerate(zip((5, 9, 7), filing_dates))
    ]
    points += [
        make_datapoint(10 + n, val, tag="Net") for n, val in enumerate((1, 2, 1))
    ]
    fact_key = ("AAA", "Sales", "2020-01-01", "2020-12-31")
    assert run("restated_values", points) == {
        (*fact_key, 5, "2021-02-01", 7, "2021-10-01", 2, 3)
    }


def test_filing_index_deduplicates_datapoints(run):
    cover_page_point = make_period_datapoint(
        3, 1, None, "2021-02-01", taxonomy="dei", tag="Shares", form=None, fy=2019
    )
    points = [
        make_datapoint(1, 1),
        make_datapoint(1, 1),
        make_datapoint(2, 1),
        cover_page_point,
        make_datapoint(4, 1, accn=None),
    ]
    assert run("filing_index", points) == {
        ("AAA", "a-1", "10-K", 2019, FILED, "2020-12-31", 46, 3, 2)
    }


def test_heavy_hitter_threshold_includes_exactly_one_percent(run):
    tickers = ["AAA"] * 296 + ["B"] * 3 + ["C"]
    points = [make_datapoint(n, 1, ticker=ticker) for n, ticker in enumerate(tickers)]
    expected = {("ticker", "AAA", 296), ("ticker", "B", 3), ("tag", "Sales", 300)}
    assert run("heavy_filers_and_tags", points) == expected


def test_identity_checks_require_all_inputs_and_consecutive_years(run):
    cash_flows = {
        "operating_cash_flow": 5,
        "investing_cash_flow": -2,
        "financing_cash_flow": -1,
    }
    facts = [
        statement(
            "A",
            2019,
            cash_and_equivalents=10,
            total_assets=0,
            total_liabilities=3,
            total_equity=-1,
        ),
        statement(
            "A",
            2020,
            cash_and_equivalents=-4,
            total_assets=9,
            total_equity=1,
            **cash_flows,
        ),
        statement("A", 2022, cash_and_equivalents=99, **cash_flows),
    ]
    expected = {
        ("A", 2019, "balance", 0, 2, -2, None),
        ("A", 2020, "cash", -4, 12, -16, -4),
    }
    assert run("statement_identity_checks", facts=facts) == expected


def test_provenance_coverage_rounds_half_to_even(run):
    tags = ["MISSING", "COMPUTED: x", "missing", *["Tag"] * 13]
    facts = [
        with_source_tag(tag, statement(f"T{n}", 2020, x=1))
        for n, tag in enumerate(tags)
    ]
    groups = [
        ("all", ""),
        ("line_item", "x"),
        ("fiscal_year", "2020"),
        ("subsector", "Chips"),
    ]
    assert run("provenance_coverage", facts=facts) == {
        (*group, 16, 14, 1, 1, 6.2) for group in groups
    }


def test_gap_runs_split_at_years_with_no_row(run):
    values = {2015: 0, 2016: None, 2017: None, 2019: None, 2021: 5, 2022: None}
    assert run(
        "gap_runs", facts=[statement("A", year, x=v) for year, v in values.items()]
    ) == {
        ("A", "x", 2016, 2017, 2, 2015, 2021),
        ("A", "x", 2019, 2019, 1, 2015, 2021),
        ("A", "x", 2022, 2022, 1, 2021, None),
    }


def test_tag_switches_skip_computed_years(run):
    history = [("Old", -10), ("COMPUTED: x", 1), ("New", 0), ("Old", 3), ("Old", 4)]
    facts = [
        with_source_tag(tag, statement("A", year, x=v))
        for year, (tag, v) in enumerate(history, 2019)
    ]
    assert run("tag_switches", facts=facts) == {
        ("A", 2021, "x", 0, "New", 2019, "Old", -10, -1),
        ("A", 2022, "x", 3, "Old", 2021, "New", 0, None),
    }


def test_fallback_accuracy_interpolates_percentile_over_nonzero_reported_values(run):
    reported = {"A": 40, "B": 20, "C": 80, "D": 0, "E": None}
    facts = [
        statement(
            ticker, 2020, total_revenue=100, cost_of_revenue=60, gross_profit=value
        )
        for ticker, value in reported.items()
    ]
    assert run("fallback_accuracy", facts=facts) == {
        ("gross_profit", 2020, 4, 1, 2, 1, 0.9)
    }


def test_audit_sample_selects_up_to_25_rows_per_stratum(run):
    tickers = [f"T{n}" for n in range(30)]
    facts = [
        *(statement(ticker, 2020, x=1) for ticker in tickers),
        statement("G", 2020, x=None),
    ]
    tickers.sort(
        key=lambda ticker: hashlib.sha256(f"audit|{ticker}|2020|x".encode()).hexdigest()
    )
    assert run("audit_sample", facts=facts) == {
        ("G", 2020, "x", None, "MISSING", "missing", 1),
        *[
            (t, 2020, "x", 1, "Tag", "direct", rank)
            for rank, t in enumerate(tickers[:25], 1)
        ],
    }


def test_resolution_funnel_reports_first_failed_rule_per_datapoint(run):
    outcomes = {
        "won": {},
        "lost_order": {},
        "lost_filed": {"filed": None},
        "lost_period": {"period_end": "2020-12-30", "filed": "2020"},
        "lost_tag": {"tag": "Revenues"},
        "span": {"period_start": None},
        "year": {"fy": None, "period_start": None},
        "form": {"form": "10-k", "fy": 2018},
        "unit": {"unit": "usd", "form": None},
        "taxonomy": {"taxonomy": "dei", "unit": "EUR"},
    }
    points = [
        make_datapoint(n, None, **overrides)
        for n, overrides in enumerate(outcomes.values())
    ]
    assert run("resolution_funnel", points * 2) == {
        (REVENUE, outcome, 1) for outcome in outcomes
    }


def test_missing_value_diagnosis_reports_filter_that_removed_last_candidate(run):
    points = [
        make_period_datapoint(1, 1, "2020-10-01", "2020-12-31"),
        make_datapoint(2, 1, tag="Costs", fy=2024),
        make_datapoint(3, 1, tag="Gross", form="10-Q"),
        make_datapoint(4, 1, tag="Research", unit="EUR"),
        make_period_datapoint(5, None, None, None, tag="Assets"),
    ]
    predicate = "fiscal_year = 2020 AND line_item RLIKE 'revenue|gross|expense|assets'"
    assert run("missing_value_diagnosis", points, where=predicate) == {
        ("AAA", 2020, REVENUE, "span", 2020),
        ("AAA", 2020, "cost_of_revenue", "year", 2024),
        ("AAA", 2020, "gross_profit", "form", None),
        ("AAA", 2020, "research_and_development_expense", "unit", None),
        ("AAA", 2020, "sga_expense", "tag", None),
    }


def test_amendment_impact_uses_latest_amendment_even_without_original(run):
    amended = {"form": "10-K/A", "accn": "a-2"}
    points = [
        make_datapoint(1, 10),
        make_datapoint(2, 11, **amended),
        make_datapoint(3, 99, **amended, filed=None),
    ]
    points += [
        make_datapoint(n, val, **amended, filed="2021-06-01")
        for n, val in ((4, 12), (5, 13))
    ]
    points += [
        make_datapoint(6, 5, **amended, tag="Costs"),
        make_datapoint(7, 1, tag="Gross"),
    ]
    assert run(
        "amendment_impact", [*points, make_datapoint(8, 1, **amended, tag="Gross")]
    ) == {
        ("AAA", 2020, REVENUE, 10, 12, 2, "a-2"),
        ("AAA", 2020, "cost_of_revenue", None, 5, None, "a-2"),
    }


def test_value_can_be_both_stale_and_repeated_from_prior_year(run):
    points = [make_datapoint(1, 1), make_datapoint(2, 1, fy=2021)]
    points.append(
        make_period_datapoint(3, None, None, "2021-12-31", tag="Assets", fy=2021)
    )
    expected = ("AAA", 2021, REVENUE, "Sales", "2020-12-31", "2021-12-31", True, True)
    assert run("stale_period_audit", points) == {expected}


def test_tags_conflict_only_on_the_same_period(run):
    points = [
        make_datapoint(1, 10),
        make_datapoint(2, 12, tag="Turnover"),
        make_datapoint(3, 10, tag="Turnover"),
    ]
    points.append(make_datapoint(4, 15, tag="Revenues", period_end="2020-12-30"))
    assert run("tag_conflicts", points) == {
        ("AAA", 2020, REVENUE, "Turnover", "Sales", 10, 12, 2)
    }


def test_missing_input_takes_precedence_over_zero_divisor(run):
    computed = with_source_tag(
        "COMPUTED: x", statement("A", 2020, gross_profit=4, capital_expenditures=1)
    )
    facts = [
        computed,
        statement("A", 2020, total_revenue=0, operating_cash_flow=0, net_income=2),
    ]
    predicate = "metric RLIKE 'gross|operating|cash'"
    assert run("metric_provenance", facts=facts, where=predicate) == {
        ("A", 2020, "gross_margin", "zero_divisor", (), ("gross_profit",)),
        ("A", 2020, "operating_margin", "missing_input", ("operating_income",), ()),
        ("A", 2020, "free_cash_flow", "computed", (), ("capital_expenditures",)),
        ("A", 2020, "cash_flow_quality_ratio", "reported", (), ()),
    }


def test_discovers_fallback_rule_matching_exactly_half_of_cases(run):
    cases = [
        (7, 10, 3),
        (8, 12, 4),
        (9, 14, 5),
        (1, 50, 6),
        (1, 50, 6),
        (1, 50, 6),
        (None, 5, 0),
    ]
    records = [
        (f"T{n}", *pair)
        for n, case in enumerate(cases)
        for pair in zip(("Gross", "X", "Y"), case)
    ]
    points = [
        make_datapoint(n, val, ticker=ticker, tag=tag)
        for n, (ticker, tag, val) in enumerate(records)
    ]
    assert run("discover_fallback_rules", points) == {
        ("gross_profit", "X", "-", "Y", 6, 3, 3, 1)
    }


def test_unmapped_tags_with_equal_usage_share_a_rank(run):
    points = [
        make_datapoint(n, 1, ticker="AB"[n % 2], tag="XY"[n // 2], fy=2018 + n)
        for n in range(4)
    ]
    points += [
        points[0],
        make_datapoint(8, 1, tag="Z", accn=None, fy=None),
        make_datapoint(9, 1),
    ]
    assert run("unmapped_tag_usage", points) == {
        ("X", 2, 2, 2, 2018, 2019, 1),
        ("Y", 2, 2, 2, 2020, 2021, 1),
        ("Z", 1, 0, 1, None, None, 3),
    }


def test_tag_synonyms_require_three_nonzero_matches_and_group_transitively(run):
    values_by_tag = {
        "Sales": [1, 2, 3],
        "B": [1, 2, 3, 4, 5, 6],
        "C": [4, 5, 6, 0],
        "D": [5, 6, 0],
    }
    records = [(tag, val) for tag, values in values_by_tag.items() for val in values]
    points = [make_datapoint(n, val, tag=tag) for n, (tag, val) in enumerate(records)]
    assert run("tag_synonym_candidates", points) == {
        ("B", "C", 3, 6, 3),
        ("B", "Sales", 3, 6, 3),
    }
    expected = {(tag, "B", 3, (REVENUE,)) for tag in ("B", "C", "Sales")}
    assert run("tag_synonym_groups", points) == expected


def test_calendar_year_alignment_prorates_duplicate_period_once(run):
    points = [
        make_period_datapoint(n, val, "2020-12-01", "2021-11-30", fy=n)
        for n, val in ((2021, 730), (2022, 1))
    ]
    expected = {("AAA", REVENUE, 2020, 62, 31), ("AAA", REVENUE, 2021, 668, 334)}
    assert run("calendar_year_alignment", points) == expected


def test_reported_quarter_takes_precedence_over_derived_quarter(run):
    ytd_values = {
        "2020-03-31": 10,
        "2020-06-30": 25,
        "2020-09-30": 45,
        "2020-12-31": 70,
    }
    points = [
        make_period_datapoint(val, val, "2020-01-01", end, form="10-Q")
        for end, val in ytd_values.items()
    ]
    assert run(
        "quarterly_values",
        [*points, make_period_datapoint(1, 16, "2020-04-01", "2020-06-30")],
    ) == {
        ("AAA", "Sales", "2020-03-31", "2020-01-01", 10, False),
        ("AAA", "Sales", "2020-06-30", "2020-04-01", 16, False),
        ("AAA", "Sales", "2020-09-30", "2020-07-01", 20, True),
        ("AAA", "Sales", "2020-12-31", "2020-10-01", 25, True),
    }


def test_trailing_twelve_months_requires_prior_annual_and_ytd_values(run):
    points = [
        make_datapoint(1, 100),
        make_datapoint(2, 999, filed="2022-02-15"),
        make_period_datapoint(3, 20, "2020-01-01", "2020-03-31"),
        make_period_datapoint(4, 30, "2021-01-01", "2021-03-31"),
        make_period_datapoint(5, 70, "2021-01-01", "2021-06-30"),
    ]
    assert run("trailing_twelve_months", points) == {
        ("AAA", "Sales", "2021-01-01", "2021-03-31", 110)
    }


def test_point_in_time_facts_apply_amendment_from_filing_date(run):
    points = [
        make_datapoint(1, 10, filed="2023-06-30"),
        make_datapoint(2, 12, filed="2023-10-01", form="10-K/A", tag="Revenues"),
        make_period_datapoint(3, 5, "2019-01-01", "2019-12-31", filed="2023-11-01"),
    ]
    assert run("point_in_time_facts", points) == {
        ("AAA", REVENUE, "2023-06-30", 10, "Sales", "2020-12-31", "2023-06-30"),
        ("AAA", REVENUE, "2023-09-30", 10, "Sales", "2020-12-31", "2023-06-30"),
        ("AAA", REVENUE, "2023-12-31", 12, "Revenues", "2020-12-31", "2023-10-01"),
    }


def test_missing_year_shrinks_rolling_window_and_resets_streak(run):
    other_items = {
        "net_income": 10,
        "operating_cash_flow": 5,
        "capital_expenditures": 1,
    }
    revenues = {2018: 0, 2019: 20, 2020: 40, 2022: 50}
    facts = [
        statement("A", year, total_revenue=value, **other_items)
        for year, value in revenues.items()
    ]
    assert run("rolling_three_year_metrics", facts=facts) == {
        ("A", 2018, 0, None, None, 0),
        ("A", 2019, 1, 0.5, None, 1),
        ("A", 2020, 2, 0.375, 12, 2),
        ("A", 2022, 2, 0.225, None, 0),
    }


def test_outlier_clipping_iterates_until_convergence(run):
    facts = peers("net_income", [10, 20] * 10 + [200, 100_000, None])
    assert run("clipped_peer_benchmarks", facts=facts) == {
        ("Chips", 2020, 22, 20, 2, 0.15, 0.1, 0.2)
    }


def test_ratio_correlations_use_average_rank_for_ties(run):
    profits = [(10, 1), (10, 2), (30, 3), (40, None)]
    facts = [
        statement(f"T{n}", 2020, total_revenue=100, gross_profit=gross, net_income=net)
        for n, (gross, net) in enumerate(profits)
    ]
    assert run("ratio_correlations", facts=facts) == {
        (2020, "gross_margin", "net_margin", 3, 0.866025404)
    }


def test_peer_median_excludes_only_the_company_itself(run):
    assert run(
        "peer_median_excluding_self", facts=peers("gross_profit", [10, 10, 40, None])
    ) == {
        ("T00", 2020, "Chips", 0.1, 2, 0.25),
        ("T01", 2020, "Chips", 0.1, 2, 0.25),
        ("T02", 2020, "Chips", 0.4, 2, 0.1),
        ("T03", 2020, "Chips", None, 3, 0.1),
    }


def test_ratio_ranks_ignore_nulls(run):
    companies = [
        company("T00"),
        company("T01"),
        company("T02", "Robots"),
        company("T03"),
    ]
    facts = peers("gross_profit", [10, 20, 30, None])
    assert run("peer_ranks_all_ratios", facts=facts, dim_company=companies) == {
        ("T00", 2020, "gross_margin", "Chips", 0.1, 0, 0),
        ("T01", 2020, "gross_margin", "Chips", 0.2, 1, 0.5),
        ("T02", 2020, "gross_margin", "Robots", 0.3, 0, 1),
    }


def test_peer_outliers_exclude_score_of_exactly_five(run):
    facts = peers("net_income", [-30, 20, 20, 30, 40, 40, 80])
    assert run("peer_outliers", facts=facts) == {
        ("T00", 2020, "net_margin", "Chips", -0.3, 0.3, 0.1, -6)
    }


def test_common_size_denominator_depends_on_statement_type(run):
    facts = [
        statement(
            "A",
            2020,
            total_revenue=50,
            net_income=-5,
            total_assets=200,
            total_liabilities=50,
        ),
        statement("B", 2020, total_revenue=0, net_income=5),
    ]
    assert run(
        "common_size_statements", facts=facts, where="line_item RLIKE 'net|liab'"
    ) == {
        ("A", 2020, "net_income", "income_statement", -0.1, -0.1),
        ("A", 2020, "total_liabilities", "balance_sheet", 0.25, 0.25),
        ("B", 2020, "net_income", "income_statement", None, -0.1),
    }


def test_subsector_rollup_excludes_new_companies_from_growth(run):
    facts = [
        statement("A", 2019, total_revenue=100),
        statement("A", 2020, total_revenue=150),
    ]
    facts.append(statement("B", 2020, total_revenue=50, net_income=10))
    assert run("subsector_rollup", facts=facts) == {
        (year, *group, *measures)
        for year, measures in ((2019, (1, 100, None, None)), (2020, (2, 200, 0.2, 0.5)))
        for group in (("all", ""), ("subsector", "Chips"))
    }


def test_subsector_leaders_break_ties_by_ticker_and_use_full_group_totals(run):
    facts = [
        statement(t, 2020, total_revenue=v)
        for t, v in zip("ZABCDaN", [50, *[10] * 5, -7])
    ]
    assert run("subsector_leaders", facts=facts) == {
        ("Chips", 2020, 1, "Z", 50, 0.5, 0.3),
        *[
            ("Chips", 2020, rank, ticker, 10, 0.1, 0.3)
            for rank, ticker in enumerate("ABCD", 2)
        ],
    }


def test_trend_forecast_requires_three_positive_revenues(run):
    revenues = {
        "A": {2017: 1, 2018: 2, 2020: 8, 2021: 0},
        "B": {2018: 1, 2019: 2, 2020: -1},
    }
    facts = [
        statement(t, y, total_revenue=v)
        for t in revenues
        for y, v in revenues[t].items()
    ]
    expected = {("A", 2021, 3, 2, 16), ("A", 2022, 3, 2, 32), ("A", 2023, 3, 2, 64)}
    assert run("revenue_trend_forecast", facts=facts) == expected


def test_fiscal_year_ends_break_ties_by_latest_date_and_flag_changes(run):
    period_ends = [
        *[(2019, "Assets", "2019-12-28"), (2019, "Current", "2019-12-31")],
        *[(2020, tag, "2020-12-26") for tag in ("Assets", "Current")],
        *[(2020, "Liabilities", "2021-1-2"), (2021, "Assets", "2021-6-30")],
        (2023, "Assets", "2023-6-30"),
    ]
    points = [
        make_datapoint(n, 1, fy=year, tag=tag, period_end=end)
        for n, (year, tag, end) in enumerate(period_ends)
    ]
    assert run("fiscal_year_ends", points) == {
        ("AAA", 2019, "2019-12-31", 1, None, None),
        ("AAA", 2020, "2020-12-26", 2, 361, False),
        ("AAA", 2021, "2021-06-30", 1, 186, True),
        ("AAA", 2023, "2023-06-30", 1, None, None),
    }


def test_comparable_history_adjusts_for_restatements_and_stops_at_missing_comparative(
    run,
):
    records = [(2019, 2019, 70), (2020, 2020, 90), (2021, 2020, 80), (2021, 2021, 100)]
    records += [(2022, 2021, 50), (2022, 2021, 99), (2022, 2020, 1), (2022, 2022, 75)]
    points = [
        make_datapoint(
            n,
            val,
            fy=fy,
            accn=str(fy),
            period_start=f"{period_year}-1-1",
            period_end=f"{period_year}-12-31",
        )
        for n, (fy, period_year, val) in enumerate(records)
    ]
    assert run("comparable_history", points) == {
        ("AAA", 2019, REVENUE, 70, None, None, None),
        ("AAA", 2020, REVENUE, 90, None, None, 40),
        ("AAA", 2021, REVENUE, 100, 80, 0.25, 50),
        ("AAA", 2022, REVENUE, 75, 50, 0.5, 75),
    }
