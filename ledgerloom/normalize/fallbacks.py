"""Fallback formulas that derive line items a company did not report.

Reported values, including zeros, are never overwritten, and a formula with a missing input is
skipped: a null is safer than a guess. Rules apply in order, so later ones can use earlier results.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.provenance import COMPUTED_PREFIX
from ledgerloom.model import BALANCE_SHEET, MONEY_TYPE
from ledgerloom.operators.barrier import with_columns_once
from ledgerloom.tag_map import LineItem, TagMap


@dataclass(frozen=True)
class Fallback:
    """A rule that computes `target` as the sum of `add` minus the sum of `subtract`.

    The first input supplies the audit trail. `helpers` are inputs outside the tag map; they are
    resolved like line items but never published.
    """

    target: str
    add: tuple[str, ...]
    subtract: tuple[str, ...] = ()
    helpers: tuple[LineItem, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.add + self.subtract

    @property
    def source_tag(self) -> str:
        formula = " - ".join([" + ".join(self.add), *self.subtract])
        return f"{COMPUTED_PREFIX} {formula}"

    def evaluate(self, get_value: Callable[[str], Column]) -> Column:
        total = reduce(operator.add, map(get_value, self.add))
        return reduce(operator.sub, map(get_value, self.subtract), total)

    def fill(self, items: Column) -> Column:
        """Add the target to a map of line item to fact, if it is missing and can be computed."""
        value = self.evaluate(lambda name: items[name]["value"]).try_cast(MONEY_TYPE)
        fact = items[self.add[0]].withField("value", value)
        fact = fact.withField("source_tag", F.lit(self.source_tag))
        entry = F.create_map(F.lit(self.target), fact)
        is_fillable = items[self.target].isNull() & value.isNotNull()
        return F.when(is_fillable, F.map_concat(items, entry)).otherwise(items)


_NONCURRENT_LIABILITIES = LineItem(
    "LiabilitiesNoncurrent", BALANCE_SHEET, ("LiabilitiesNoncurrent",)
)

# Long-term debt and capital expenditures have no rule: they cannot be derived from other items.
STANDARD_FALLBACKS = (
    Fallback("gross_profit", add=("total_revenue",), subtract=("cost_of_revenue",)),
    Fallback(
        "operating_income",
        add=("gross_profit",),
        subtract=("research_and_development_expense", "sga_expense"),
    ),
    Fallback(
        "total_liabilities",
        add=("current_liabilities", _NONCURRENT_LIABILITIES.name),
        helpers=(_NONCURRENT_LIABILITIES,),
    ),
)


def with_helper_items(tag_map: TagMap, fallbacks: Sequence[Fallback]) -> TagMap:
    """Return the tag map extended with the helper inputs of `fallbacks`."""
    helpers = {helper.name: helper for rule in fallbacks for helper in rule.helpers}
    missing_helpers = [
        helper for name, helper in helpers.items() if name not in tag_map.names
    ]
    return TagMap((*tag_map, *missing_helpers))


def apply_fallbacks(
    resolved: DataFrame, key_columns: Sequence[str], fallbacks: Sequence[Fallback]
) -> DataFrame:
    """Group by `key_columns` into `items`, a map of line item to reported or computed fact.

    `resolved` has one row per company-year and `line_item`, so the tag map bounds the map's size.
    Its remaining columns, including `value` and `source_tag`, form the fact struct.
    """
    fact = F.struct(*resolved.drop(*key_columns, "line_item").columns)
    entry = F.when(
        F.isnotnull("line_item") & F.isnotnull("value"), F.struct("line_item", fact)
    )
    items = F.map_from_entries(F.collect_list(entry))
    filled = resolved.groupBy(*key_columns).agg(items.alias("items"))
    for rule in fallbacks:
        filled = with_columns_once(filled, {"items": rule.fill(F.col("items"))})
    return filled
