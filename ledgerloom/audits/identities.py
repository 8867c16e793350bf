"""Validate accounting identities when all terms are known, and solve them when one is missing."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import ratio
from ledgerloom.functions.metrics import company_history_window, value_at_year_offset
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.operators.reshape import (
    pivot_matching_company_years,
    pivot_all_company_years,
)
from ledgerloom.sources.tables import InputTables

_EXACT_DECIMAL_TYPE = "decimal(38,4)"
_CASH = "cash_and_equivalents"
_OPENING_CASH = "opening_cash"
_CASH_FLOW_ITEMS = ("operating_cash_flow", "investing_cash_flow", "financing_cash_flow")


class Identity(NamedTuple):
    """An accounting identity in which `total` equals the sum of `parts`."""

    number: int
    total: str
    parts: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        return (self.total, *self.parts)

    def solve_for(
        self, term: str, overrides: Mapping[str, Column] | None = None
    ) -> Column:
        """Derive `term` from the other terms, returning null if any of them is null.

        Each term is read from `overrides` if present, otherwise from the column of the same name.
        """

        def resolve_term(name: str) -> Column:
            return overrides[name] if overrides and name in overrides else F.col(name)

        other_parts_sum = reduce(
            operator.add, [resolve_term(name) for name in self.parts if name != term]
        )
        return (
            other_parts_sum
            if term == self.total
            else resolve_term(self.total) - other_parts_sum
        )


REVENUE_IDENTITY = Identity(1, "total_revenue", ("gross_profit", "cost_of_revenue"))
GROSS_PROFIT_IDENTITY = Identity(
    2,
    "gross_profit",
    ("operating_income", "research_and_development_expense", "sga_expense"),
)
BALANCE_SHEET_IDENTITY = Identity(
    3, "total_assets", ("total_liabilities", "total_equity")
)
CASH_IDENTITY = Identity(4, _CASH, (_OPENING_CASH, *_CASH_FLOW_ITEMS))


def _get_line_items(*identities: Identity) -> list[str]:
    terms = dict.fromkeys(term for identity in identities for term in identity.terms)
    return [term for term in terms if term != _OPENING_CASH]


def statement_identity_checks(facts: DataFrame) -> DataFrame:
    """Find unbalanced balance sheets and cash flows that do not reconcile to the change in cash."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(identity.total).alias("reported"),
            identity.solve_for(identity.total)
            .cast(_EXACT_DECIMAL_TYPE)
            .alias("expected"),
        )
        for name, identity in {
            "balance": BALANCE_SHEET_IDENTITY,
            "cash": CASH_IDENTITY,
        }.items()
    ]
    return (
        pivot_matching_company_years(
            facts, _get_line_items(BALANCE_SHEET_IDENTITY, CASH_IDENTITY)
        )
        .withColumn(_OPENING_CASH, value_at_year_offset(-1, _CASH))
        .select(*COMPANY_YEAR_KEY, F.inline(F.array(*checks)))
        .withColumn("gap", F.col("reported") - F.col("expected"))
        .where(F.col("gap") != 0)
        .withColumn("relative_gap", ratio("gap", F.abs("reported")))
    )


def solve_statement_identities(facts: DataFrame) -> DataFrame:
    """Derive every missing value that the identities determine, in any direction and across years.

    `round_number` is the number of steps in the term's shortest derivation. Ties are broken by
    lowest identity number, then by earliest year. The identities share only gross profit and cash,
    so they can be solved in a single pass rather than iteratively.
    """
    wide_df = pivot_all_company_years(
        facts,
        _get_line_items(
            REVENUE_IDENTITY,
            GROSS_PROFIT_IDENTITY,
            BALANCE_SHEET_IDENTITY,
            CASH_IDENTITY,
        ),
    )
    balance_solutions = [
        _build_solution(
            term, BALANCE_SHEET_IDENTITY, BALANCE_SHEET_IDENTITY.solve_for(term), 1
        )
        for term in BALANCE_SHEET_IDENTITY.terms
    ]
    solutions = F.array(
        *_solve_income_identities(), *balance_solutions, *_solve_cash_identity()
    )
    solved_df = _with_cash_roll_forward(wide_df).select(
        *COMPANY_YEAR_KEY, F.inline(solutions)
    )
    return solved_df.where(F.isnotnull("value"))


def _build_solution(
    term: str, identity: Identity, value: Column, steps: Column | int
) -> Column:
    """Build a result struct whose value is null if the term is already known or unsolvable."""
    return F.struct(
        F.lit(term).alias("line_item"),
        F.when(F.isnull(term), value).cast(_EXACT_DECIMAL_TYPE).alias("value"),
        F.lit(identity.number).alias("identity_number"),
        F.lit(steps).alias("round_number"),
    )


def _solve_income_identities() -> list[Column]:
    """Derive gross profit from either income identity, then solve the other's remaining unknown."""
    from_revenue = REVENUE_IDENTITY.solve_for("gross_profit")
    from_operating_income = GROSS_PROFIT_IDENTITY.solve_for("gross_profit")
    overrides = {
        "gross_profit": F.coalesce("gross_profit", from_revenue, from_operating_income)
    }
    steps = F.when(F.isnull("gross_profit"), 2).otherwise(1)
    return [
        _build_solution("gross_profit", REVENUE_IDENTITY, from_revenue, 1),
        _build_solution(
            "gross_profit",
            GROSS_PROFIT_IDENTITY,
            F.when(from_revenue.isNull(), from_operating_income),
            1,
        ),
        *[
            _build_solution(term, identity, identity.solve_for(term, overrides), steps)
            for identity in (REVENUE_IDENTITY, GROSS_PROFIT_IDENTITY)
            for term in identity.terms
            if term != "gross_profit"
        ],
    ]


def _with_cash_roll_forward(wide_df: DataFrame) -> DataFrame:
    """Add `closing` and `opening` cash structs, each with an `amount` and its derivation `steps`.

    Consecutive years with all three cash flows form a chain. Within a chain, cash minus cumulative
    cash flow should be constant, so a missing balance is derived using that baseline from the
    nearest year with a known balance.
    """
    year = F.col("fiscal_year")
    history_window = company_history_window()
    is_consecutive_year = F.lag(year).over(history_window) == year - 1
    net_cash_flow = F.when(
        is_consecutive_year, reduce(operator.add, map(F.col, _CASH_FLOW_ITEMS))
    )
    chained_df = wide_df.withColumn("change", net_cash_flow).withColumns(
        {
            "chain": F.count_if(F.isnull("change")).over(history_window),
            "flowed": F.coalesce(F.sum("change").over(history_window), F.lit(0)),
        }
    )
    chain_window = Window.partitionBy("ticker", "chain").orderBy(year)
    baseline = (F.col(_CASH) - F.col("flowed")).alias("level")
    known_baseline = F.when(F.isnotnull(_CASH), F.struct("fiscal_year", baseline))
    forward_window = chain_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    anchored_df = chained_df.withColumns(
        {
            "before": F.max(known_baseline).over(chain_window),
            "after": F.min(known_baseline).over(forward_window),
        }
    )
    is_next_closer = F.col("after.fiscal_year") - year < year - F.col(
        "before.fiscal_year"
    )
    anchor = F.when(is_next_closer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    closing_cash = F.struct(
        (anchor["level"] + F.col("flowed")).alias("amount"),
        F.abs(anchor["fiscal_year"] - year).alias("steps"),
    )
    return anchored_df.withColumn("closing", closing_cash).withColumn(
        "opening", value_at_year_offset(-1, "closing")
    )


def _solve_cash_identity() -> list[Column]:
    """Derive cash from the roll-forward, and one missing flow from opening and closing cash."""
    overrides = {_CASH: F.col("closing.amount"), _OPENING_CASH: F.col("opening.amount")}
    steps = F.greatest("closing.steps", "opening.steps") + 1
    return [
        _build_solution(_CASH, CASH_IDENTITY, overrides[_CASH], F.col("closing.steps")),
        *[
            _build_solution(
                flow, CASH_IDENTITY, CASH_IDENTITY.solve_for(flow, overrides), steps
            )
            for flow in _CASH_FLOW_ITEMS
        ],
    ]


def run_statement_identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-years whose statements do not reconcile."""
    return statement_identity_checks(InputTables(spark, data_dir).facts)


def run_solve_statement_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing values from accounting identities."""
    return solve_statement_identities(InputTables(spark, data_dir).facts)
