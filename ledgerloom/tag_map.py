"""Mapping from each standard line item to its source filing tags, in priority order.

The tag map is manually maintained configuration. It is loaded once, with a size limit, so that
jobs can push tag filters down to their scans and broadcast it safely.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import BALANCE_SHEET, CASH_FLOW_STATEMENT, INCOME_STATEMENT, USD
from ledgerloom.sources.literals import literal_table

MAX_LINE_ITEMS = 5_000
MAX_TAG_ENTRIES = 100_000

LINE_ITEM_SCHEMA = "line_item string, statement_type string, display_name string"


@dataclass(frozen=True)
class LineItem:
    name: str
    statement_type: str
    tags: tuple[str, ...]
    display_name: str | None = None
    unit: str = USD

    @property
    def is_instant(self) -> bool:
        """Whether this is a point-in-time balance sheet item. All other items cover a period."""
        return self.statement_type == BALANCE_SHEET


@dataclass(frozen=True)
class TagMap:
    items: tuple[LineItem, ...]

    def __post_init__(self) -> None:
        num_entries = sum(len(item.tags) for item in self.items)
        if len(self.items) > MAX_LINE_ITEMS or num_entries > MAX_TAG_ENTRIES:
            raise ValueError(
                f"a tag map holds at most {MAX_LINE_ITEMS} line items and {MAX_TAG_ENTRIES} tags"
            )
        if len(set(self.names)) < len(self.items):
            raise ValueError("the tag map lists a line item twice")

    @classmethod
    def from_table(cls, df: DataFrame) -> TagMap:
        """Build a map from `line_item, statement_type, display_name, tags` and optional `unit`."""
        rows = [row.asDict() for row in df.take(MAX_LINE_ITEMS + 1)]
        items = (
            LineItem(
                name=row["line_item"],
                statement_type=row["statement_type"],
                tags=tuple(tag for tag in row["tags"] if tag is not None),
                display_name=row["display_name"],
                unit=row.get("unit") or USD,
            )
            for row in rows
        )
        return cls(tuple(items))

    def __iter__(self) -> Iterator[LineItem]:
        return iter(self.items)

    @property
    def names(self) -> list[str]:
        return [item.name for item in self]

    @property
    def tags(self) -> list[str]:
        return sorted({tag for item in self for tag in item.tags})

    @property
    def series(self) -> list[tuple[str, str]]:
        """The sorted, distinct `(tag, unit)` pairs across all line items."""
        return sorted({(tag, item.unit) for item in self for tag in item.tags})

    def where(self, predicate: Callable[[LineItem], bool]) -> TagMap:
        return TagMap(tuple(filter(predicate, self)))

    def with_standard_names(self) -> TagMap:
        """Return a copy with default display names for standard items that have none."""
        return TagMap(
            tuple(
                (
                    replace(item, display_name=_STANDARD_NAMES.get(item.name))
                    if item.display_name is None
                    else item
                )
                for item in self
            )
        )

    def as_array(self) -> Column:
        """Return a constant array of `line_item, statement_type` to explode for each company."""
        entries = [
            {"line_item": item.name, "statement_type": item.statement_type}
            for item in self
        ]
        schema = "array<struct<line_item: string, statement_type: string>>"
        return F.from_json(F.lit(json.dumps(entries)), schema)

    def suppliers(self) -> Column:
        """Return a constant array of `line_item, is_instant, tags`, with tags in priority order.

        Each `tag` is paired with `place`, its index in `series`.
        """
        series_index = {tag_unit: index for index, tag_unit in enumerate(self.series)}
        entries = [
            {
                "line_item": item.name,
                "is_instant": item.is_instant,
                "tags": [
                    {"tag": tag, "place": series_index[tag, item.unit]}
                    for tag in item.tags
                ],
            }
            for item in self
        ]
        tags_type = "array<struct<tag: string, place: int>>"
        schema = (
            f"array<struct<line_item: string, is_instant: boolean, tags: {tags_type}>>"
        )
        return F.from_json(F.lit(json.dumps(entries)), schema)

    def priorities(self, spark: SparkSession) -> DataFrame:
        """Return one row per line item and tag, with a broadcast hint. Priority 0 is highest."""
        rows = [
            (item.name, item.is_instant, tag, item.unit, priority)
            for item in self
            for priority, tag in enumerate(dict.fromkeys(item.tags))
        ]
        schema = "line_item string, is_instant boolean, tag string, unit string, priority int"
        return F.broadcast(literal_table(spark, rows, schema))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the line item dimension table. `display_name` defaults to the item's name."""
        rows = [(item.name, item.statement_type, item.display_name) for item in self]
        return literal_table(spark, rows, LINE_ITEM_SCHEMA).withColumn(
            "display_name", F.coalesce("display_name", "line_item")
        )


# The US GAAP source tags for each standard line item, in priority order.
_STANDARD_TAGS = {
    INCOME_STATEMENT: {
        "total_revenue": (
            "RevenueFromContractWithCustomerExcludingAssessedTax",
            "RevenueFromContractWithCustomerIncludingAssessedTax",
            "Revenues",
            "SalesRevenueNet",
        ),
        "cost_of_revenue": (
            "CostOfGoodsAndServicesSold",
            "CostOfRevenue",
            "CostOfGoodsSold",
        ),
        "gross_profit": ("GrossProfit",),
        "operating_income": ("OperatingIncomeLoss",),
        "net_income": ("NetIncomeLoss", "ProfitLoss"),
        "research_and_development_expense": ("ResearchAndDevelopmentExpense",),
        "sga_expense": ("SellingGeneralAndAdministrativeExpense",),
        "diluted_eps": ("EarningsPerShareDiluted",),
    },
    BALANCE_SHEET: {
        "total_assets": ("Assets",),
        "total_liabilities": ("Liabilities",),
        "total_equity": (
            "StockholdersEquity",
            "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
        ),
        "cash_and_equivalents": (
            "CashAndCashEquivalentsAtCarryingValue",
            "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents",
        ),
        "current_assets": ("AssetsCurrent",),
        "current_liabilities": ("LiabilitiesCurrent",),
        "total_debt_long_term": ("LongTermDebtNoncurrent", "LongTermDebt"),
    },
    CASH_FLOW_STATEMENT: {
        "operating_cash_flow": ("NetCashProvidedByUsedInOperatingActivities",),
        "investing_cash_flow": ("NetCashProvidedByUsedInInvestingActivities",),
        "financing_cash_flow": ("NetCashProvidedByUsedInFinancingActivities",),
        "capital_expenditures": ("PaymentsToAcquirePropertyPlantAndEquipment",),
        "depreciation_and_amortization": (
            "DepreciationDepletionAndAmortization",
            "DepreciationAmortizationAndAccretionNet",
        ),
    },
}

# Display names default to the item name in title case, with the overrides below.
_STANDARD_NAMES = {
    **{
        name: name.replace("_", " ").title()
        for items in _STANDARD_TAGS.values()
        for name in items
    },
    "cost_of_revenue": "Cost of Revenue",
    "research_and_development_expense": "Research & Development Expense",
    "sga_expense": "Selling, General & Administrative Expense",
    "diluted_eps": "Diluted Earnings Per Share",
    "cash_and_equivalents": "Cash & Cash Equivalents",
    "total_debt_long_term": "Long-Term Debt",
    "depreciation_and_amortization": "Depreciation & Amortization",
}

STANDARD_TAG_MAP = TagMap(
    tuple(
        LineItem(name, statement_type, tags)
        for statement_type, items in _STANDARD_TAGS.items()
        for name, tags in items.items()
    )
).with_standard_names()
STANDARD_ITEMS = tuple(STANDARD_TAG_MAP.names)
