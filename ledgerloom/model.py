"""Definitions shared by all jobs: key columns, statement names and the fiscal year range."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dividing two values of this type keeps 18 decimal places. A wider type would keep only 6.
MONEY_TYPE = "decimal(20,4)"

INCOME_STATEMENT = "income_statement"
BALANCE_SHEET = "balance_sheet"
CASH_FLOW_STATEMENT = "cash_flow_statement"
STATEMENT_TYPES = [INCOME_STATEMENT, BALANCE_SHEET, CASH_FLOW_STATEMENT]

# Labels as they appear in filings. They are always matched exactly.
US_GAAP = "us-gaap"
USD = "USD"
ANNUAL_FORM = "10-K"
AMENDED_ANNUAL_FORM = "10-K/A"
QUARTERLY_FORM = "10-Q"

# Minimum and maximum length of an annual period, in days. Covers 52- and 53-week years.
FULL_YEAR_DAYS = (330, 380)
# Minimum and maximum days between the same closing date in two consecutive years.
ONE_YEAR_APART_DAYS = (358, 372)

COMPANY_YEAR_KEY = ["ticker", "fiscal_year"]
FACT_KEY = [*COMPANY_YEAR_KEY, "line_item"]
FACT_COLUMNS = [*FACT_KEY, "value", "source_tag"]
# Identifies one reported figure across all filings that contain it.
FIGURE_KEY = ["ticker", "tag", "start_date", "end_date"]
PEER_GROUP_KEY = ["subsector", "fiscal_year"]

# Resolves a field by name, so the same rule works on rows (`F.col`) and on structs in an array.
FieldAccessor = Callable[[str], Column]


@dataclass(frozen=True)
class FiscalYears:
    """An inclusive range of fiscal years."""

    start: int = 2019
    end: int = 2023

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the first fiscal year ({self.start}) is after the last ({self.end})"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.start, self.end + 1))

    def contain(self, column: str, field: FieldAccessor = F.col) -> Column:
        return field(column).between(self.start, self.end)

    def as_array(self) -> Column:
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def as_columns(self) -> list[Column]:
        """Return the start and end years as literal columns for run summaries."""
        return [
            F.lit(self.start).alias("fiscal_year_start"),
            F.lit(self.end).alias("fiscal_year_end"),
        ]
