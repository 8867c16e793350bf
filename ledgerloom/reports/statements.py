"""Spark SQL for the four semantic views and four reports, generated from one set of metrics.

A catalog can only store a view as SQL text, so these queries are the single source of truth for
the temporary views, persistent views, report files and report functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.arithmetic import round_sql, round_compound_rate_sql
from ledgerloom.functions.metrics import (
    CORE_RATIOS,
    LEVERAGE,
    LIQUIDITY,
    MARGINS,
    PROFITABILITY,
    STANDARD_METRICS,
    Metrics,
    get_ratio_inputs,
)
from ledgerloom.model import FiscalYears
from ledgerloom.reports.margins import (
    REPORT_ID_COLUMNS,
    comparison_query,
    medians_query,
    select_list,
)

VIEWS = (
    "company_year_financials",
    "company_year_metrics",
    "subsector_medians",
    "peer_comparison",
)
REPORTS = ("cash_flow_analysis", "core_ratios", "trend_analysis", "peer_ranking")

MAIN_ITEMS = [
    "total_revenue",
    "net_income",
    "gross_profit",
    "cost_of_revenue",
    "operating_income",
    "research_and_development_expense",
    "sga_expense",
    "operating_cash_flow",
    "capital_expenditures",
]

_ID_COLUMNS_SQL = ", ".join(REPORT_ID_COLUMNS)
_CASH_RATIOS = ["fcf_margin", "cash_flow_quality_ratio"]
_GROWTH_ITEMS = {
    "revenue_yoy_growth": "total_revenue",
    "net_income_yoy_growth": "net_income",
}
_COMPANY_WINDOWS = """
    WINDOW so_far AS (PARTITION BY ticker ORDER BY fiscal_year),
    history AS (
        PARTITION BY ticker ORDER BY fiscal_year
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )"""


@dataclass(frozen=True)
class ReportQueries:
    """Query builder over the `facts` and `companies` tables. The trend report spans `years`.

    Views include every company-year with any fact. Reports include only company-years with a row
    for one of the report's own line items, regardless of which items its metrics reference.
    """

    facts: str = "{facts}"
    companies: str = "{companies}"
    metrics: Metrics = STANDARD_METRICS
    years: FiscalYears = FiscalYears()

    def text(self, name: str) -> str:
        """Return the SQL for one of the `VIEWS` or `REPORTS`, indented by parenthesis depth."""
        lines, depth = [], 0
        for line in filter(
            None, map(str.strip, getattr(self, f"_{name}")().splitlines())
        ):
            lines.append("    " * (depth - line.startswith(")")) + line)
            depth += line.count("(") - line.count(")")
        return "\n".join(lines) + "\n"

    def run(
        self, name: str, facts: DataFrame, companies: DataFrame | None = None
    ) -> DataFrame:
        """Run the named query, binding the DataFrames to the default table placeholders."""
        return facts.sparkSession.sql(self.text(name), facts=facts, companies=companies)

    def _company_year_financials(self) -> str:
        return self._pivot(MAIN_ITEMS)

    def _company_year_metrics(self) -> str:
        first, last = (
            f"{func}(total_revenue) OVER history" for func in ("first", "last")
        )
        year_span = "last(fiscal_year) OVER history - first(fiscal_year) OVER history"
        cagr = self.metrics.sql(
            "compound_growth", first=first, last=last, years=year_span
        )
        columns = (
            self._defined([*MARGINS, "free_cash_flow", *_CASH_RATIOS]) | self._growth()
        )
        ratios = {
            n: f"double({expr})" for n, expr in columns.items() if n != "free_cash_flow"
        }
        return f"""
            SELECT ticker, fiscal_year, {", ".join(MAIN_ITEMS)}, company_name, subsector,
                {select_list(columns | ratios)},
                if({last} <> 0, {cagr}, NULL) AS revenue_cagr_5yr
            FROM {self._company_years(MAIN_ITEMS, columns.values())} {_COMPANY_WINDOWS}"""

    def _subsector_medians(self) -> str:
        return medians_query(self._margins(), self.metrics)

    def _peer_comparison(self) -> str:
        has_peers = "subsector_company_count > 1 AS peer_comparison_available"
        return comparison_query(
            self._margins(), self.metrics, "subsector_company_count", has_peers
        )

    def _cash_flow_analysis(self) -> str:
        output_items = ["operating_cash_flow", "capital_expenditures", "net_income"]
        columns = self._defined(["free_cash_flow"]) | _round_columns(
            self._defined(_CASH_RATIOS)
        )
        return f"""
            SELECT {_ID_COLUMNS_SQL}, {", ".join(output_items)},
                {select_list(columns)}
            FROM {self._company_years([*output_items, "total_revenue"], columns.values(), only=True)}
            ORDER BY ticker, fiscal_year"""

    def _core_ratios(self) -> str:
        columns = self._defined(
            [*PROFITABILITY, *LIQUIDITY, "working_capital", *LEVERAGE]
        )
        return f"""
            SELECT {_ID_COLUMNS_SQL},
                {select_list(columns | _round_columns(self._defined(CORE_RATIOS)))}
            FROM {self._company_years(get_ratio_inputs(CORE_RATIOS), columns.values(), only=True)}
            ORDER BY ticker, fiscal_year"""

    def _trend_analysis(self) -> str:
        start = self.years.start
        end = self.years.end
        growth = self._growth()
        revenue_for_year = (
            "max(if(fiscal_year = {}, total_revenue, NULL)) OVER history".format
        )
        endpoints = {"first": "first_revenue", "last": "last_revenue"}
        cagr = self.metrics.sql("compound_growth", **endpoints, years=str(end - start))
        return f"""
            WITH yearly AS (
                SELECT {_ID_COLUMNS_SQL}, total_revenue, net_income,
                    {select_list(_round_columns(growth))},
                    {revenue_for_year(start)} AS first_revenue,
                    {revenue_for_year(end)} AS last_revenue
                FROM {self._company_years([*_GROWTH_ITEMS.values()], growth.values(), only=True)}
                {_COMPANY_WINDOWS}
            )
            SELECT * EXCEPT (first_revenue, last_revenue, rate),
                {round_compound_rate_sql("rate", **endpoints, years=end - start)} AS revenue_cagr_5yr
            FROM (SELECT *, {cagr} AS rate FROM yearly)
            ORDER BY ticker, fiscal_year"""

    def _peer_ranking(self) -> str:
        return f"""
            {comparison_query(self._margins(only=True), self.metrics)}
            ORDER BY subsector, fiscal_year, ticker"""

    def _defined(self, metric_names: Iterable[str]) -> dict[str, str]:
        return {name: self.metrics.sql(name) for name in metric_names}

    def _growth(self) -> dict[str, str]:
        """Build growth expressions against the company's previous row, even across missing years."""
        return {
            name: self.metrics.sql(
                "growth", value=item, prior=f"lag({item}) OVER so_far"
            )
            for name, item in _GROWTH_ITEMS.items()
        }

    def _margins(self, only: bool = False) -> str:
        margins = {
            name: f"{self.metrics.sql(name)}::decimal(38,18)" for name in MARGINS
        }
        return f"""(
            SELECT {_ID_COLUMNS_SQL},
                {select_list(margins)}
            FROM {self._company_years(get_ratio_inputs(MARGINS), margins.values(), only)}
        )"""

    def _company_years(
        self, items: list[str], formulas: Iterable[str], only: bool = False
    ) -> str:
        """Pivot `items` and the line items referenced by `formulas`, then join to the companies."""
        referenced_items = self.metrics.items_in(" ".join(formulas))
        pivot = self._pivot(
            list(dict.fromkeys([*items, *referenced_items])), items if only else ()
        )
        return f"({pivot}\n) JOIN {self.companies} USING (ticker)"

    def _pivot(self, items: Sequence[str], required: Sequence[str] = ()) -> str:
        """Pivot `items` to columns. With `required`, keep only company-years with one of those."""
        columns = {
            item: f"max(value) FILTER (WHERE line_item = '{item}')" for item in items
        }
        return f"""
            SELECT ticker, fiscal_year,
                {select_list(columns)}
            FROM {self.facts}
            {f"WHERE {_line_item_predicate(items)}" if required else ""}
            GROUP BY ticker, fiscal_year
            {f"HAVING bool_or({_line_item_predicate(required)})" if 0 < len(required) < len(items) else ""}"""


def _line_item_predicate(items: Iterable[str]) -> str:
    return f"line_item IN ({', '.join(map(repr, items))})"


def _round_columns(columns: dict[str, str]) -> dict[str, str]:
    return {name: round_sql(expr) for name, expr in columns.items()}
