"""Data quality checks for the warehouse's constraints, which Parquet does not enforce.

String comparisons are case-sensitive and do not trim whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import FACT_COLUMNS, FACT_KEY, STATEMENT_TYPES
from ledgerloom.operators.skew import with_group_aggregates
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "ticker": 10,
    "name": 100,
    "company_name": 100,
    "subsector": 50,
    "line_item": 50,
    "statement_type": 30,
    "display_name": 100,
    "source_tag": 150,
}
YEAR_RANGE = (2000, 2100)

_YEAR_PATTERN = r"^(20\d\d|2100)\z"
_DECIMAL_PATTERN = r"^-?\d{1,15}(\.\d+)?\z"


class Rule(NamedTuple):
    """A validation rule for one column. A row passes if `broken` is false or null."""

    column: str
    name: str
    broken: Column


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", F.isnull(column))


def _max_length_rule(column: str) -> Rule:
    return Rule(column, "length", F.length(column) > MAX_LENGTHS[column])


def _required_text_rules(*columns: str) -> list[Rule]:
    return [*map(not_null, columns), *map(_max_length_rule, columns)]


def company_rules() -> list[Rule]:
    return _required_text_rules("ticker", "name", "subsector")


def line_item_rules() -> list[Rule]:
    domain_rule = Rule(
        "statement_type", "domain", ~F.col("statement_type").isin(STATEMENT_TYPES)
    )
    return [
        _max_length_rule("line_item"),
        domain_rule,
        _max_length_rule("display_name"),
    ]


def fact_rules() -> list[Rule]:
    """Return the rules shared by raw and typed facts. Only `value` is nullable."""
    is_invalid_year = ~F.col("fiscal_year").cast("string").rlike(_YEAR_PATTERN)
    year_rules = [
        not_null("fiscal_year"),
        Rule("fiscal_year", "domain", is_invalid_year),
    ]
    return [*_required_text_rules("ticker", "line_item", "source_tag"), *year_rules]


def statement_row_rules() -> list[Rule]:
    """Return the validation rules for rows of a statement file."""
    return [
        *fact_rules(),
        Rule("value", "number", ~F.col("value").rlike(_DECIMAL_PATTERN)),
    ]


def first_rule_violation(rules: Sequence[Rule]) -> Column:
    """Return `<column>: <rule>` for the first rule a row violates, or null if all rules pass."""
    return F.coalesce(
        *[F.when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules]
    )


def blanks_as_null(statement_rows: DataFrame) -> DataFrame:
    """Convert empty strings to null, since statement files encode null as an empty field."""
    fields = ["statement_type", *FACT_COLUMNS]
    return statement_rows.withColumns(
        {name: F.nullif(name, F.lit("")) for name in fields}
    )


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Return rows with a duplicate, fully non-null `key`, adding its `first_id` and `copies`."""
    aggregates = [F.min(id_column).alias("first_id"), F.count("*").alias("copies")]
    return with_group_aggregates(
        rows, key, aggregates, id_column, having=F.col("copies") > 1
    )


def _select_with_record_id(
    rows: DataFrame, table_name: str, id_column: str, *columns: Column | str
) -> DataFrame:
    record_columns = [
        F.lit(table_name).alias("table_name"),
        F.col(id_column).alias("record_id"),
    ]
    return rows.select(*record_columns, *columns)


def check_primary_keys(roster: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Return all roster entries and statement rows with a duplicate primary key."""
    duplicate_entries = find_duplicate_keys(
        roster.where(F.col("ticker") != ""), ["ticker"], "entry_id"
    )
    duplicate_rows = find_duplicate_keys(
        blanks_as_null(statement_rows), FACT_KEY, "row_id"
    )
    return _select_with_record_id(
        duplicate_entries, "roster", "entry_id", "first_id", "copies"
    ).union(
        _select_with_record_id(
            duplicate_rows, "statement_rows", "row_id", "first_id", "copies"
        )
    )


def check_foreign_keys(
    statement_rows: DataFrame, roster: DataFrame, tag_map: TagMap
) -> DataFrame:
    """Return the tickers and line items in statement rows that would match no dimension row."""

    def count_by_value(column: str) -> DataFrame:
        non_empty = statement_rows.where(F.col(column) != "")
        return non_empty.groupBy(
            F.lit(column).alias("column_name"), F.col(column).alias("unknown_value")
        ).agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))

    value = F.col("unknown_value")
    known_tickers = roster.select("ticker").distinct()
    unknown_tickers = count_by_value("ticker").join(
        known_tickers, value == F.col("ticker"), "left_anti"
    )
    return unknown_tickers.union(
        count_by_value("line_item").where(~value.isin(tag_map.names))
    )


def check_field_rules(roster: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Return one row per violation of a not-null, domain, number format or length rule."""

    def explode_violations(rules: Sequence[Rule]) -> Column:
        violations = [
            F.when(
                is_violated,
                F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("rule")),
            )
            for column, name, is_violated in rules
        ]
        return F.inline(F.array(*violations))

    is_unknown_type = ~F.col("statement_type").isin(STATEMENT_TYPES)
    row_rules = [
        not_null("statement_type"),
        Rule("statement_type", "domain", is_unknown_type),
        *statement_row_rules(),
    ]
    rows = blanks_as_null(statement_rows)
    checked = _select_with_record_id(
        roster, "roster", "entry_id", explode_violations(company_rules())
    ).union(
        _select_with_record_id(
            rows, "statement_rows", "row_id", explode_violations(row_rules)
        )
    )
    return checked.where(F.isnotnull("rule"))


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that would violate the warehouse's primary key constraints."""
    tables = InputTables(spark, data_dir)
    return check_primary_keys(tables.roster, tables.statement_rows)


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that would violate the warehouse's foreign key constraints."""
    tables = InputTables(spark, data_dir)
    return check_foreign_keys(tables.statement_rows, tables.roster, tables.tag_map)


def run_check_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run field-level validation on the input roster and statement rows."""
    tables = InputTables(spark, data_dir)
    return check_field_rules(tables.roster, tables.statement_rows)
