"""Canonical financial metric definitions, over wide rows with one column per line item."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import ratio
from ledgerloom.tag_map import STANDARD_TAG_MAP

Divide = Callable[[Column | str, Column | str], Column]

# Each ratio's numerator and divisor. Balances are closing balances, and debt is long-term debt.
RATIOS = {
    "gross_margin": ("gross_profit", "total_revenue"),
    "operating_margin": ("operating_income", "total_revenue"),
    "net_margin": ("net_income", "total_revenue"),
    "return_on_equity": ("net_income", "total_equity"),
    "return_on_assets": ("net_income", "total_assets"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "debt_to_equity": ("total_debt_long_term", "total_equity"),
    "debt_to_assets": ("total_debt_long_term", "total_assets"),
    "fcf_margin": ("free_cash_flow", "total_revenue"),
    "cash_flow_quality_ratio": ("operating_cash_flow", "net_income"),
    "cash_flow_margin": ("operating_cash_flow", "total_revenue"),
    "equity_ratio": ("total_equity", "total_assets"),
    "asset_turnover": ("total_revenue", "total_assets"),
    "equity_multiplier": ("total_assets", "total_equity"),
}
# Metrics defined as one line item minus another.
DIFFERENCES = {
    "free_cash_flow": ("operating_cash_flow", "capital_expenditures"),
    "working_capital": ("current_assets", "current_liabilities"),
}

MARGINS = ["gross_margin", "net_margin"]
PROFITABILITY = [
    "gross_margin",
    "operating_margin",
    "net_margin",
    "return_on_equity",
    "return_on_assets",
]
LIQUIDITY = ["current_ratio"]
LEVERAGE = ["debt_to_equity", "debt_to_assets"]
CORE_RATIOS = [*PROFITABILITY, *LIQUIDITY, *LEVERAGE]

# Formulas whose inputs a view or report supplies. Growth keeps the divisor's sign, so a recovery
# from a loss is negative, and compound growth is null where no real root exists.
_FORMULA_TEMPLATES = {
    "growth": "try_divide(value - prior, prior)",
    "compound_growth": (
        "nanvl(pow(try_divide(double(last), first), try_divide(1, years)), NULL) - 1"
    ),
    "median": "(low + high) / 2",
    "percentile": "smaller::decimal(19,0) / greatest(members - 1, 1)",
}
_VARIABLE_PATTERN = re.compile(r"\b\w+\b(?!\s*\()")


@dataclass(frozen=True, eq=False)
class Metrics:
    """Metric definitions as Spark SQL expressions over `line_items` and other metrics."""

    formulas: Mapping[str, str]
    line_items: frozenset[str] = frozenset(STANDARD_TAG_MAP.names)

    def changed(self, **formulas: str) -> Metrics:
        """Return a copy with the given formulas overridden. Dependent metrics use the overrides."""
        if unknown := formulas.keys() - self.formulas.keys():
            raise ValueError(f"no such metric: {', '.join(sorted(unknown))}")
        return replace(self, formulas={**self.formulas, **formulas})

    def sql(self, name: str, **inputs: str) -> str:
        """Return a metric's SQL with `inputs` substituted and referenced metrics expanded."""

        def substitute(match: re.Match) -> str:
            if match[0] in inputs:
                return f"({inputs[match[0]]})"
            return self.sql(match[0]) if match[0] in self.formulas else match[0]

        return f"({_VARIABLE_PATTERN.sub(substitute, self.formulas[name])})"

    def items_in(self, sql: str) -> list[str]:
        """Return the line items referenced by a SQL expression."""
        return sorted(self.line_items.intersection(_VARIABLE_PATTERN.findall(sql)))


STANDARD_METRICS = Metrics(
    {
        **{name: "{} - {}".format(*terms) for name, terms in DIFFERENCES.items()},
        **{name: "try_divide({}, {})".format(*terms) for name, terms in RATIOS.items()},
        **_FORMULA_TEMPLATES,
    }
)


def get_ratio_inputs(names: Iterable[str]) -> list[str]:
    """Return the distinct input columns of the named ratios."""
    return list(dict.fromkeys(item for name in names for item in RATIOS[name]))


def build_ratio_columns(names: Iterable[str], divide: Divide = ratio) -> list[Column]:
    """Build a column for each named ratio, unrounded unless `divide` rounds."""
    return [divide(*RATIOS[name]).alias(name) for name in names]


def free_cash_flow() -> Column:
    return F.expr(STANDARD_METRICS.sql("free_cash_flow"))


def company_history_window() -> WindowSpec:
    """Return a per-company window ordered by year. One row per year keeps partitions small."""
    return Window.partitionBy("ticker").orderBy("fiscal_year")


def item_history_window() -> WindowSpec:
    """Return a window per company and line item, ordered by year, for long-format facts."""
    return Window.partitionBy("ticker", "line_item").orderBy("fiscal_year")


def value_at_year_offset(offset: int, value: Column | str) -> Column:
    """Return the company's `value` exactly `offset` years away, or null if that year is missing."""
    return F.max(value).over(company_history_window().rangeBetween(offset, offset))
