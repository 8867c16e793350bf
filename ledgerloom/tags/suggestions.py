"""Suggest tag map entries using a classifier trained on the tags that are already mapped.

Several signals indicate that a tag represents a line item: companies that use it either lack the
item or report the same value for it; it is consistent with the item's prior-year value; it has the
item's typical magnitude and sign; and its name often shares words with the item's other names.

To avoid label leakage, a mapped tag is compared only with the values of other tags (leave-one-out).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import with_dates
from ledgerloom.functions.metrics import value_at_year_offset
from ledgerloom.model import COMPANY_YEAR_KEY, FACT_KEY
from ledgerloom.models.features import save_and_reload_model
from ledgerloom.normalize.resolution import AnnualScope, within_tag_sort_keys
from ledgerloom.operators.barrier import with_columns_once
from ledgerloom.operators.selection import first_per_group
from ledgerloom.sources.literals import literal_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import materialize, new_scratch_path

# Below 0.5 to favor recall: suggestions are reviewed manually, which costs less than a missed alias.
MIN_CONFIDENCE = 0.3
MIN_COMPANIES = 2

EVIDENCE_FEATURES = ["no_conflict", "continuity", "size_fit", "sign_fit", "name_fit"]

_TAG_UNIT_KEY = ["tag", "unit"]
# Maximum relative year-over-year change for a series to count as continuous.
_CONTINUITY_SCALE = 0.3
# Pseudo-count added to ratio denominators so that a few chance matches cannot score highly.
_SMOOTHING_COUNT = 2


def suggest_tag_mappings(
    datapoints: DataFrame,
    tag_map: TagMap,
    output_dir: str,
    scope: AnnualScope = AnnualScope(),
) -> DataFrame:
    """Return the most likely line item and its features per unmapped tag and unit in annual filings.

    `gaps_filled` counts the company-years that the mapping would populate, and `is_proposed` flags
    the mappings worth adding. Values whose unit differs from the item's fill no gaps and are never
    proposed. The fitted model is saved under `output_dir`.
    """
    figures = materialize(annual_figures(datapoints, scope))
    evidence = materialize(tag_evidence(figures, tag_map))
    is_mapped = F.col("tag").isin(tag_map.tags)
    training_data = evidence.where(
        is_mapped & F.col("in_item_unit") & F.col("has_others")
    )
    scored = _with_confidence(training_data, evidence.where(~is_mapped), output_dir)
    output_columns = [
        "line_item",
        "in_item_unit",
        "confidence",
        "gaps_filled",
        *EVIDENCE_FEATURES,
    ]
    sort_keys = [~F.col("in_item_unit"), -F.col("confidence"), "line_item"]
    meets_thresholds = (F.col("confidence") >= MIN_CONFIDENCE) & (
        F.col("companies") >= MIN_COMPANIES
    )
    company_counts = figures.groupBy(*_TAG_UNIT_KEY).agg(
        F.count_distinct("ticker").alias("companies")
    )
    top_matches = first_per_group(
        scored, _TAG_UNIT_KEY, sort_keys, output_columns
    ).join(company_counts, _TAG_UNIT_KEY)
    return top_matches.withColumn(
        "is_proposed", F.col("in_item_unit") & meets_thresholds
    )


def annual_figures(
    datapoints: DataFrame, scope: AnnualScope = AnnualScope()
) -> DataFrame:
    """Return one non-zero annual value per company, fiscal year, tag and unit."""
    in_scope = datapoints.where(scope.covers_filing() & (F.col("val") != 0))
    with_periods = with_dates(in_scope, "start_date", "end_date").withColumns(
        {"fiscal_year": F.col("fy"), "is_instant": F.isnull("period_start")}
    )
    columns = ["is_instant", F.col("val").cast("double").alias("val")]
    annual = with_periods.where(scope.fits_item())
    return first_per_group(
        annual, [*COMPANY_YEAR_KEY, *_TAG_UNIT_KEY], within_tag_sort_keys(), columns
    )


def _with_context(figures: DataFrame, tag_map: TagMap) -> DataFrame:
    """Add current-year `items`, prior-year `earlier_items` and `size`, based on the other tags.

    `size` is the log ratio of the row's absolute value to the median absolute value in `items`.
    """
    mapped = figures.join(
        tag_map.priorities(figures.sparkSession), [*_TAG_UNIT_KEY, "is_instant"]
    )
    # List size is bounded by the tag map. Keep two so one remains after excluding the row's own tag.
    candidates = F.slice(
        F.sort_array(F.collect_list(F.struct("priority", "tag", "val"))), 1, 2
    )
    statements = (
        mapped.groupBy(*FACT_KEY)
        .agg(candidates.alias("suppliers"))
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("line_item", "suppliers"))
            ).alias("items")
        )
        .withColumn(
            "earlier_items",
            F.map_from_entries(value_at_year_offset(-1, F.map_entries("items"))),
        )
    )

    def get_other_tag_value(_: Column, candidates: Column) -> Column:
        return F.get(
            F.filter(candidates, lambda entry: entry["tag"] != F.col("tag")), 0
        )["val"]

    other_tag_values = {
        name: F.transform_values(name, get_other_tag_value)
        for name in ("items", "earlier_items")
    }
    enriched = with_columns_once(
        figures.join(statements, COMPANY_YEAR_KEY, "left"), other_tag_values
    )
    abs_values = F.sort_array(
        F.transform(F.array_compact(F.map_values("items")), lambda v: F.abs(v))
    )
    median = F.get(abs_values, F.floor(F.size(abs_values) / 2).cast("int"))
    return enriched.withColumn("size", F.log(F.abs("val") / median))


def tag_evidence(figures: DataFrame, tag_map: TagMap) -> DataFrame:
    """Compute `EVIDENCE_FEATURES` (0 to 1) per tag, unit and line item of the same period type."""
    instant_items, duration_items = (
        tag_map.where(
            lambda item, is_instant=is_instant: item.is_instant == is_instant
        ).as_array()["line_item"]
        for is_instant in (True, False)
    )
    value = F.col("val")
    current_value = F.try_element_at("items", "line_item")
    prior_value = F.try_element_at("earlier_items", "line_item")
    no_conflict = current_value.isNull() | (current_value == value)
    is_continuous = F.abs(value / prior_value - 1) <= _CONTINUITY_SCALE
    totals = {
        "cases": F.count("*"),
        "negatives": F.count_if(value < 0),
        "sized": F.count("size"),
        "sizes": F.sum(F.zeroifnull("size")),
    }
    in_item_unit = F.col("unit") == F.col("item_unit")
    pair_stats = materialize(
        _with_context(figures, tag_map)
        .withColumn(
            "line_item",
            F.explode(
                F.when(F.col("is_instant"), instant_items).otherwise(duration_items)
            ),
        )
        .groupBy(*_TAG_UNIT_KEY, "line_item")
        .agg(
            F.count_if(current_value.isNull()).alias("gaps"),
            (F.count_if(no_conflict) / (F.count("*") + _SMOOTHING_COUNT)).alias(
                "no_conflict"
            ),
            (
                F.count_if(is_continuous) / (F.count(prior_value) + _SMOOTHING_COUNT)
            ).alias("continuity"),
            *[total.alias(name) for name, total in totals.items()],
        )
        .join(F.broadcast(_item_names(figures.sparkSession, tag_map)), "line_item")
        .withColumn(
            "label",
            (F.array_contains("tags", F.col("tag")) & in_item_unit).cast("double"),
        )
    )
    # Sum the totals of each line item's mapped tags, giving one row per line item in the tag map.
    tag_totals = {name: F.col(name) * F.col("label") for name in totals}
    item_totals = pair_stats.groupBy("line_item").agg(
        *[F.sum(tag_totals[n]).alias(f"item_{n}") for n in totals]
    )

    def deviation_from_item_mean(total: str, count: str) -> Column:
        other_totals = (
            F.col(f"item_{name}") - tag_totals[name] for name in (total, count)
        )
        return F.abs(F.try_divide(total, count) - F.try_divide(*other_totals))

    return (
        pair_stats.join(F.broadcast(item_totals), "line_item")
        .withColumns(
            {
                "in_item_unit": in_item_unit,
                "has_others": F.col("item_cases") > tag_totals["cases"],
                "gaps_filled": F.when(in_item_unit, F.col("gaps")).otherwise(0),
                "size_fit": F.exp(-deviation_from_item_mean("sizes", "sized")),
                "sign_fit": 1 - deviation_from_item_mean("negatives", "cases"),
                "name_fit": _name_fit(),
            }
        )
        .select(
            *_TAG_UNIT_KEY,
            "line_item",
            "in_item_unit",
            "has_others",
            "gaps_filled",
            *EVIDENCE_FEATURES,
            "label",
        )
        .fillna(0.0, EVIDENCE_FEATURES)
    )


def _item_names(spark: SparkSession, tag_map: TagMap) -> DataFrame:
    rows = [
        (i.name, f"{i.name} {i.display_name or ''}", i.tags, i.unit) for i in tag_map
    ]
    schema = "line_item string, wording string, tags array<string>, item_unit string"
    return literal_table(spark, rows, schema)


def _name_fit() -> Column:
    """Return the fraction of the tag's tokens found in the line item's names and other tags."""

    def tokenize(text: Column) -> Column:
        normalized = F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return F.array_distinct(F.regexp_extract_all(normalized, F.lit("[a-z]{4,}"), 0))

    tag_tokens = tokenize(F.col("tag"))
    item_tokens = tokenize(
        F.concat_ws(" ", "wording", F.array_remove("tags", F.col("tag")))
    )
    return F.try_divide(
        F.size(F.array_intersect(tag_tokens, item_tokens)), F.size(tag_tokens)
    )


def _with_confidence(
    mapped: DataFrame, unmapped: DataFrame, output_dir: str
) -> DataFrame:
    """Score `unmapped` with a model fit on `mapped`, or the feature mean if a class is missing."""
    pair_count, positive_count = mapped.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < positive_count < pair_count:
        return unmapped.withColumn(
            "confidence", sum(map(F.col, EVIDENCE_FEATURES)) / len(EVIDENCE_FEATURES)
        )
    features = array_to_vector(F.array(*EVIDENCE_FEATURES)).alias("features")
    # Upweight positives to offset class imbalance: only items with multiple tags produce them.
    weight = F.when(
        F.col("label") == 1, (pair_count / positive_count - 1) ** 0.5
    ).otherwise(1.0)
    training_data = mapped.select("label", features, weight.alias("weight"))
    estimator = LogisticRegression(
        regParam=0.01, maxIter=25, tol=1e-4, weightCol="weight"
    )
    model = save_and_reload_model(
        estimator.fit(training_data), output_dir, "tag_mapping"
    )
    confidence = vector_to_array(F.col("probability"))[1]
    return model.transform(unmapped.select("*", features)).withColumn(
        "confidence", confidence
    )


def run_suggest_tag_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a line item for each unmapped tag."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "model")
    return suggest_tag_mappings(tables.datapoints, tables.tag_map, output_dir)
