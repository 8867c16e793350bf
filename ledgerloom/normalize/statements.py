"""Normalize raw company documents into complete annual statements.

A single document contains everything a company filed, so the `resolution` rules are applied to the
arrays within that row, with no explode, sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.provenance import MISSING
from ledgerloom.ingest.documents import LANDING_ORDER, PARSED, with_series
from ledgerloom.model import FACT_COLUMNS, MONEY_TYPE
from ledgerloom.normalize.fallbacks import (
    STANDARD_FALLBACKS,
    Fallback,
    with_helper_items,
)
from ledgerloom.normalize.resolution import (
    AnnualScope,
    candidate_sort_keys,
    value_and_tag,
)
from ledgerloom.operators.barrier import with_columns_once
from ledgerloom.tag_map import TagMap

NORMALIZED_SCHEMA = (
    "ticker string, landed_at timestamp_ntz, landing_id bigint, status string, "
    "facts array<struct<statement_type: string, fiscal_year: int, line_item: string, "
    f"value: {MONEY_TYPE}, source_tag: string>>"
)

_DOCUMENT_COLUMNS = ["ticker", *LANDING_ORDER, "status"]


def normalize_documents(
    documents: DataFrame,
    tag_map: TagMap,
    scope: AnnualScope = AnnualScope(),
    fallbacks: Sequence[Fallback] = STANDARD_FALLBACKS,
) -> DataFrame:
    """Normalize each company's document into one row of `NORMALIZED_SCHEMA`.

    A valid document, even an empty one, gets a fact for every year and line item: reported,
    computed or `MISSING`. A corrupt one gets null `facts`. Each payload is parsed once.
    """
    extended_tag_map = with_helper_items(tag_map, fallbacks)
    years = scope.years.as_array()
    payloads = documents.select("ticker", *LANDING_ORDER, "payload")
    item_candidates = F.transform(
        extended_tag_map.suppliers(),
        lambda item: _line_item_candidates(F.col("series"), item, scope),
    )
    candidates_df = with_columns_once(
        with_series(payloads, scope.taxonomy, extended_tag_map.series),
        {"offers": item_candidates},
    )
    items = F.transform(
        years, lambda year: _resolve_reported_items(F.col("offers"), year)
    )
    for rule in fallbacks:
        items = F.transform(items, rule.fill)
    statements = F.zip_with(
        items,
        years,
        lambda year_items, year: complete_statements(year_items, year, tag_map),
    )
    facts = F.when(F.col("status") == PARSED, F.flatten(statements))
    return with_columns_once(candidates_df, {"facts": facts}).select(
        *_DOCUMENT_COLUMNS, "facts"
    )


def complete_statements(items: Column, year: Column, tag_map: TagMap) -> Column:
    """Build an array with one fact per line item from a year's `items`. Gaps are null, not zero."""

    def build_fact(item: Column) -> Column:
        resolved = items[item["line_item"]]
        return F.struct(
            item["statement_type"].alias("statement_type"),
            year.alias("fiscal_year"),
            item["line_item"].alias("line_item"),
            resolved["value"].alias("value"),
            F.coalesce(resolved["source_tag"], F.lit(MISSING)).alias("source_tag"),
        )

    return F.transform(tag_map.as_array(), build_fact)


def explode_statement_facts(normalized: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode normalized documents into one row per fact, appending `passthrough_cols`."""
    facts = normalized.select("ticker", *passthrough_cols, F.inline("facts"))
    return facts.select("statement_type", *FACT_COLUMNS, *passthrough_cols)


def _line_item_candidates(series: Column, item: Column, scope: AnnualScope) -> Column:
    """Build a struct of a `line_item` and its annual `candidates` for all years from `series`."""

    def get_tag_candidates(tag_entry: Column, priority: Column) -> Column:
        def build_candidate(point: Column, index: Column) -> Column:
            return F.struct(
                *(point[name].alias(name) for name in ("fy", "filed", "val")),
                parse_date("start", point.getField).alias("start_date"),
                parse_date("end", point.getField).alias("end_date"),
                item["is_instant"].alias("is_instant"),
                tag_entry["tag"].alias("tag"),
                priority.alias("priority"),
                index.alias("point_id"),
            )

        points = F.coalesce(series[tag_entry["place"]], F.array())
        annual_points = F.filter(
            points, lambda point: scope.covers_form_and_year(point.getField)
        )
        return F.transform(annual_points, build_candidate)

    all_candidates = F.flatten(F.transform(item["tags"], get_tag_candidates))
    candidates = F.filter(
        all_candidates, lambda candidate: scope.fits_item(candidate.getField)
    )
    return F.struct(
        item["line_item"].alias("line_item"), candidates.alias("candidates")
    )


def _resolve_reported_items(item_candidates: Column, year: Column) -> Column:
    """A map of line item to the year's winning fact. A winner without a value leaves a gap."""

    def with_sort_keys(candidate: Column) -> Column:
        fact = F.struct(*value_and_tag(candidate.getField)).alias("fact")
        return F.when(
            candidate["fy"] == year,
            F.struct(*candidate_sort_keys(candidate.getField), fact),
        )

    def resolve_item(item: Column) -> Column:
        top_candidate = F.array_min(F.transform(item["candidates"], with_sort_keys))
        return F.struct(item["line_item"], top_candidate["fact"].alias("fact"))

    resolved = F.transform(item_candidates, resolve_item)
    return F.map_from_entries(
        F.filter(resolved, lambda entry: entry["fact"]["value"].isNotNull())
    )
