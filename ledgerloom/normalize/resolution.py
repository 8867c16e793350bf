"""Resolve the annual value from all datapoints filed under one fiscal year.

An annual filing repeats prior years and individual quarters under its own `fy`, and companies use
different tags for the same line item. Annual candidates are ranked by tag priority, then latest
period end, then earliest filing (the value as originally reported), then position in the source.
The fiscal year is always the filing's `fy` and is never derived from the dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import span_days, with_dates
from ledgerloom.model import (
    ANNUAL_FORM,
    FACT_KEY,
    FULL_YEAR_DAYS,
    US_GAAP,
    USD,
    FieldAccessor,
    FiscalYears,
)
from ledgerloom.normalize.fallbacks import STANDARD_FALLBACKS, with_helper_items
from ledgerloom.operators.selection import (
    Columns,
    first_per_group,
    latest_first,
    nulls_last,
)
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap

_TAG_YEAR_KEY = ["ticker", "tag", "fiscal_year"]


@dataclass(frozen=True)
class AnnualScope:
    """Filter criteria that a datapoint must meet to qualify as an annual value."""

    years: FiscalYears = FiscalYears()
    taxonomy: str = US_GAAP
    form: str = ANNUAL_FORM
    full_year_days: tuple[int, int] = FULL_YEAR_DAYS

    def covers_filing(self) -> Column:
        return (F.col("taxonomy") == self.taxonomy) & self.covers_form_and_year()

    def covers_form_and_year(self, field: FieldAccessor = F.col) -> Column:
        return (field("form") == self.form) & self.years.contain("fy", field)

    def spans_full_year(self, field: FieldAccessor = F.col) -> Column:
        return span_days(field).between(*self.full_year_days)

    def fits_item(self, field: FieldAccessor = F.col) -> Column:
        """Check that the line item is an instant (a balance) or the period spans a full year."""
        return field("is_instant") | self.spans_full_year(field)


def within_tag_sort_keys(field: FieldAccessor = F.col) -> list[Column]:
    return [
        latest_first("end_date", field),
        *nulls_last("filed", field),
        field("point_id"),
    ]


def candidate_sort_keys(field: FieldAccessor = F.col) -> list[Column]:
    """Return ascending sort keys that rank a line item's preferred candidate first."""
    return [field("priority"), *within_tag_sort_keys(field)]


def mapped_datapoints(datapoints: DataFrame, tag_map: TagMap) -> DataFrame:
    """Return one row per datapoint and line item it maps to, with parsed period dates."""
    filtered = datapoints.where(F.col("tag").isin(tag_map.tags))
    priorities = tag_map.priorities(datapoints.sparkSession)
    return with_dates(filtered, "start_date", "end_date").join(
        priorities, ["tag", "unit"]
    )


def annual_candidates(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return the candidate datapoints for each ticker, `fiscal_year` and `line_item`."""
    mapped = mapped_datapoints(datapoints.where(scope.covers_filing()), tag_map)
    return mapped.where(scope.fits_item()).withColumnRenamed("fy", "fiscal_year")


def resolve_annual_datapoints(
    datapoints: DataFrame,
    tag_map: TagMap,
    columns: Columns,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Return `columns` of the top-ranked candidate per ticker, fiscal year and line item.

    Its value may be null. A preferred tag takes precedence even if it only has an older period.
    """
    candidates = annual_candidates(datapoints, tag_map, scope)
    return first_per_group(candidates, FACT_KEY, candidate_sort_keys(), columns)


def value_and_tag(field: FieldAccessor = F.col) -> list[Column]:
    """Alias a datapoint's value and tag to the fact column names."""
    return [field("val").alias("value"), field("tag").alias("source_tag")]


def resolve_annual(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return each reported annual value with its lineage columns, as they appear in the filing.

    If the top-ranked candidate has a null value, the item stays unresolved; the next is not used.
    """
    lineage_columns = {
        "period_start": "period_start",
        "period_end": "period_end",
        "filed_date": "filed",
        "accession_number": "accn",
    }
    columns = [
        F.coalesce(source, F.lit("")).alias(name)
        for name, source in lineage_columns.items()
    ]
    resolved = resolve_annual_datapoints(
        datapoints, tag_map, [*value_and_tag(), *columns], scope
    )
    return resolved.where(F.isnotnull("value"))


def _annual_dollar_amounts(datapoints: DataFrame, scope: AnnualScope) -> DataFrame:
    annual = datapoints.where(scope.covers_filing() & (F.col("unit") == USD))
    return annual.withColumnRenamed("fy", "fiscal_year")


def resolve_duration(
    datapoints: DataFrame, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return the full-year value of every tag, mapped or not, per company and year."""
    amounts = with_dates(
        _annual_dollar_amounts(datapoints, scope), "start_date", "end_date"
    )
    columns = ["point_id", "val", "start_date", "end_date", "filed", "accn"]
    full_year_amounts = amounts.where(scope.spans_full_year())
    return first_per_group(
        full_year_amounts, _TAG_YEAR_KEY, within_tag_sort_keys(), columns
    )


def resolve_instant(
    datapoints: DataFrame, tag_map: TagMap, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """The closing balance under each of the map's balance sheet tags, per company and year."""
    is_balance = F.col("tag").isin(tag_map.where(lambda item: item.is_instant).tags)
    balances = with_dates(
        _annual_dollar_amounts(datapoints, scope).where(is_balance), "end_date"
    )
    columns = ["point_id", "val", "end_date", "filed", "accn"]
    return first_per_group(balances, _TAG_YEAR_KEY, within_tag_sort_keys(), columns)


def run_resolve_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line item's reported annual value, with its lineage."""
    tables = InputTables(spark, data_dir)
    return resolve_annual(tables.datapoints, tables.tag_map)


def run_resolve_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the annual value of every duration tag."""
    return resolve_duration(InputTables(spark, data_dir).datapoints)


def run_resolve_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the closing balance of every balance sheet tag, those that fallbacks need included."""
    tables = InputTables(spark, data_dir)
    return resolve_instant(
        tables.datapoints, with_helper_items(tables.tag_map, STANDARD_FALLBACKS)
    )
