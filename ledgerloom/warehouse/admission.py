"""Pre-load validation: each input row is either accepted or rejected with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.model import FACT_COLUMNS, FACT_KEY, MONEY_TYPE
from ledgerloom.sources.outputs import write_and_count
from ledgerloom.tag_map import TagMap
from ledgerloom.warehouse.constraints import (
    Rule,
    blanks_as_null,
    company_rules,
    fact_rules,
    first_rule_violation,
    not_null,
    statement_row_rules,
)
from ledgerloom.workspace import new_scratch_path

DUPLICATE_KEY_REASON = "key: repeated"

KeepStrategy = Literal["first", "last"]


class ValidationResult(NamedTuple):
    """`accepted` rows are ready to load. `rejected` holds the input rows plus a `reason` column.

    If the rows were staged after validation, `offered` is the row count observed by that write.
    """

    accepted: DataFrame
    rejected: DataFrame
    offered: int | None = None


def validate_companies(roster: DataFrame) -> ValidationResult:
    """Validate the roster for the company dimension, keeping the first valid entry per ticker."""
    checked = roster.withColumn(
        "reason", first_rule_violation([not_null("cik"), *company_rules()])
    )
    accepted, rejected = _split_duplicates(checked, ["ticker"], "entry_id", "first")
    companies = accepted.selectExpr("ticker", "name AS company_name", "subsector")
    return ValidationResult(companies, rejected)


def validate_statement_rows(
    rows: DataFrame, companies: DataFrame, tag_map: TagMap, keep: KeepStrategy = "first"
) -> ValidationResult:
    """Validate fields and foreign keys, then deduplicate on the fact key in `row_id` order."""
    return _build_validation_result(
        check_statement_rows(rows, companies, tag_map), keep
    )


def validate_facts(
    facts: DataFrame, companies: DataFrame, tag_map: TagMap
) -> ValidationResult:
    """Like `validate_statement_rows`, for facts that are already typed."""
    checked = _with_rejection_reason(facts, fact_rules(), companies, tag_map)
    return _build_validation_result(
        checked.withColumn("row_id", F.monotonically_increasing_id()), "first"
    )


def validate_fact_foreign_keys(
    facts: DataFrame, companies: DataFrame, tag_map: TagMap
) -> ValidationResult:
    """Validate only the company and line item foreign keys, for previously loaded facts."""
    checked = _with_rejection_reason(facts, [], companies, tag_map)
    is_valid = F.isnull("reason")
    return ValidationResult(
        checked.where(is_valid).drop("reason"), checked.where(~is_valid)
    )


def check_statement_rows(
    rows: DataFrame, companies: DataFrame, tag_map: TagMap
) -> DataFrame:
    """Add a rejection `reason`, null for valid rows. Does not check for duplicate keys."""
    return _with_rejection_reason(
        blanks_as_null(rows), statement_row_rules(), companies, tag_map
    )


def cast_to_facts(rows: DataFrame) -> DataFrame:
    """Cast valid statement rows to the fact schema, keeping `row_id`. Ties round away from zero."""
    column_types = {"fiscal_year": "int", "value": MONEY_TYPE}
    casts = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in column_types.items()
    }
    return rows.withColumns(casts).select(*FACT_COLUMNS, "row_id")


def _with_rejection_reason(
    rows: DataFrame, rules: Sequence[Rule], companies: DataFrame, tag_map: TagMap
) -> DataFrame:
    foreign_key_rules = [
        Rule("ticker", "unknown", F.isnull("_known")),
        Rule("line_item", "unknown", ~F.col("line_item").isin(tag_map.names)),
    ]
    # Join two plain tables so that AQE can split partitions skewed by a hot ticker.
    joined = rows.join(
        companies.select("ticker", F.lit(True).alias("_known")), "ticker", "left"
    )
    return joined.select(
        *rows.columns,
        first_rule_violation([*rules, *foreign_key_rules]).alias("reason"),
    )


def _build_validation_result(
    checked: DataFrame, keep: KeepStrategy
) -> ValidationResult:
    spark = checked.sparkSession
    path = new_scratch_path(checked.sparkSession, "checked")
    input_count = write_and_count(checked, lambda df: df.write.parquet(path))
    staged = spark.read.schema(checked.schema).parquet(path)
    accepted, rejected = _split_duplicates(staged, FACT_KEY, "row_id", keep)
    return ValidationResult(cast_to_facts(accepted), rejected, input_count)


def _split_duplicates(
    checked: DataFrame, key: Sequence[str], id_column: str, keep: KeepStrategy
) -> tuple[DataFrame, DataFrame]:
    """Accept the first or last valid row per key, and reject duplicates and invalid rows."""
    valid = checked.where(F.isnull("reason")).drop("reason")
    id_agg, row_agg = (F.min, F.min_by) if keep == "first" else (F.max, F.max_by)
    kept_row = row_agg(F.struct(*valid.drop(*key).columns), id_column).alias("kept")
    accepted = valid.groupBy(*key).agg(kept_row).select(*key, "kept.*")
    kept_id = F.when(F.count("*") > 1, id_agg(id_column)).alias("kept_id")
    duplicate_keys = valid.groupBy(*key).agg(kept_id).where(F.isnotnull("kept_id"))
    # Join two plain tables so that AQE can split partitions skewed by a hot key.
    duplicates = valid.join(duplicate_keys, list(key)).where(
        F.col(id_column) != F.col("kept_id")
    )
    rejected = checked.where(F.isnotnull("reason")).unionByName(
        duplicates.select(*valid.columns, F.lit(DUPLICATE_KEY_REASON).alias("reason"))
    )
    return accepted, rejected
