"""Predict subsectors from financial ratios, to classify new companies and flag suspect labels.

The model is naive Bayes, stored as a table with one row per training subsector, however small.
Each row holds the class count and each ratio's location and scale. Fitting uses only aggregations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip, ratio
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.sources.outputs import write_summary, write_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize, new_scratch_path

# Cost and asset structure features: line items as shares of these two denominators.
_SHARE_ITEMS_BY_BASE = {
    "total_revenue": [
        "gross_profit",
        "net_income",
        "research_and_development_expense",
        "sga_expense",
        "capital_expenditures",
        "investing_cash_flow",
        "depreciation_and_amortization",
        "total_assets",
    ],
    "total_assets": ["total_equity", "current_assets", "cash_and_equivalents"],
}
_MAX_SHARE = 5.0
_MIN_VARIANCE = 1e-12
# Features are modelled with a Student's t distribution for robustness to outliers.
_DEGREES_OF_FREEDOM = 4
_PREDICTION_COLUMN = "predicted_subsector"
_SCORE_SCHEMA = "struct<total: double, subsector: string>"
_SUBSECTORS_PER_BLOCK = 64
# Well above the floating-point error of a log-probability.
_TOLERANCE = 1e-6


def _build_company_examples(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each company's median shares across years, holding out about 25% by ticker hash."""
    shares = {
        item: ratio(item, base)
        for base, items in _SHARE_ITEMS_BY_BASE.items()
        for item in items
    }
    medians = [
        clip(F.median(share), -_MAX_SHARE, _MAX_SHARE) for share in shares.values()
    ]
    held_out = (F.sha2("ticker", 256) < "4").alias("held_out")
    return (
        pivot_matching_company_years(facts, ["total_revenue", *shares])
        .where(F.col("total_revenue") > 0)
        .groupBy("ticker")
        .agg(F.array(*medians).alias("shares"))
        .join(companies, "ticker")
        .select("ticker", "subsector", held_out, "shares")
    )


def fit_subsector_model(training: DataFrame) -> DataFrame:
    """Fit each subsector's `companies` count and `profile` of per-feature `centre` and `spread`.

    Each feature's within-class variance is pooled across subsectors. A mean estimated from few
    companies is shrunk towards the global mean and gets a wider spread.
    """
    non_null_count = F.col("known")
    mean = F.col("mean")
    class_stats = materialize(
        training.select("subsector", F.posexplode("shares").alias("place", "share"))
        .groupBy("subsector", "place")
        .agg(
            F.count("*").alias("companies"),
            F.count("share").alias("known"),
            F.coalesce(F.avg("share"), F.lit(0.0)).alias("mean"),
            F.var_pop("share").alias("variance"),
        )
    )
    global_mean = F.coalesce(
        F.try_divide(F.sum(non_null_count * mean), F.sum(non_null_count)), F.lit(0.0)
    )
    within_var = F.try_divide(
        F.sum(non_null_count * F.col("variance")),
        F.sum(F.greatest(non_null_count - 1, F.lit(0))),
    )
    between_var = (
        F.try_divide(F.sum(non_null_count * mean**2), F.sum(non_null_count))
        - global_mean**2
    )
    # One row per feature, so it is small enough to broadcast.
    pooled_stats = class_stats.groupBy("place").agg(
        global_mean.alias("market"),
        F.greatest(within_var, F.lit(_MIN_VARIANCE)).alias("within"),
        F.greatest(between_var, F.lit(_MIN_VARIANCE)).alias("between"),
    )
    prior_weight = F.col("within") / F.col("between")
    location = (non_null_count * mean + prior_weight * F.col("market")) / (
        non_null_count + prior_weight
    )
    scale = F.sqrt(F.col("within") * (1 + 1 / (non_null_count + prior_weight)))
    entry = F.struct("place", location.alias("centre"), scale.alias("spread"))
    return (
        class_stats.join(F.broadcast(pooled_stats), "place")
        .groupBy("subsector", "companies")
        .agg(F.sort_array(F.collect_list(entry)).alias("profile"))
    )


def _best_subsector_score(spark: SparkSession, subsectors: list[Row]) -> Column:
    """Return the highest unnormalized log-posterior for the row's `shares`, with its subsector.

    Subsectors are scored in blocks, in descending order of size. A block is pruned for a company if
    its upper bound is below the best score so far. Ties go to the name that sorts last.
    """
    subsectors = sorted(subsectors, key=lambda row: row.subsector)
    class_params = [
        [(entry.centre, entry.spread) for entry in row.profile] for row in subsectors
    ]
    class_counts = [row.companies for row in subsectors]
    broadcast_model = spark.sparkContext.broadcast(
        (
            [row.subsector for row in subsectors],
            np.log(class_counts),
            np.array(class_params),
        )
    )

    @F.arrow_udf(_SCORE_SCHEMA)
    def predict_batch(batch: pa.Array) -> pa.Array:
        names, log_priors, profiles = broadcast_model.value
        locations = profiles[..., :1]
        scales = profiles[..., 1:]
        max_log_pdf = -np.log(scales)
        features = np.full((profiles.shape[1], len(batch)), np.nan)
        for row_idx, row_features in enumerate(batch.to_pylist()):
            if row_features:
                features[: len(row_features), row_idx] = row_features[: len(features)]
        observed = 1.0 - np.isnan(features)
        features = np.nan_to_num(features)
        best_scores = np.full(len(batch), -np.inf)
        best_classes = np.zeros(len(batch), np.int64)
        class_order = np.argsort(-log_priors)
        for block in np.array_split(
            class_order, math.ceil(len(names) / _SUBSECTORS_PER_BLOCK)
        ):
            upper_bound = log_priors[block].max() + (
                observed * max_log_pdf[block].max(axis=0)
            ).sum(axis=0)
            active_rows = np.flatnonzero(upper_bound + _TOLERANCE >= best_scores)
            values = features.take(active_rows, axis=1)
            mask = observed.take(active_rows, axis=1)
            active_scores = best_scores[active_rows]
            active_classes = best_classes[active_rows]
            for class_idx in block:
                residuals = mask * (values - locations[class_idx]) / scales[class_idx]
                penalty = (
                    (_DEGREES_OF_FREEDOM + 1)
                    / 2
                    * np.log((1 + residuals**2 / _DEGREES_OF_FREEDOM).prod(axis=0))
                )
                scores = (
                    log_priors[class_idx]
                    + (mask * max_log_pdf[class_idx]).sum(axis=0)
                    - penalty
                )
                is_better = (scores > active_scores) | (
                    (scores == active_scores) & (class_idx > active_classes)
                )
                active_scores[is_better], active_classes[is_better] = (
                    scores[is_better],
                    class_idx,
                )
            best_scores[active_rows], best_classes[active_rows] = (
                active_scores,
                active_classes,
            )
        fields = [
            pa.array(best_scores),
            pa.array(names, pa.string()).take(best_classes),
        ]
        return pa.StructArray.from_arrays(fields, ["total", "subsector"])

    return predict_batch("shares")


def predict_subsectors(
    examples: DataFrame, model: DataFrame, at_once: int = 20_000
) -> DataFrame:
    """Add a column with the most likely subsector, or null if the model is empty.

    The model is broadcast in chunks of about `at_once` subsectors, with one scoring pass per chunk.
    """
    num_chunks = math.ceil(model.count() / at_once)
    scored = examples.withColumn("best", F.lit(None).cast(_SCORE_SCHEMA))
    for chunk in range(num_chunks):
        in_chunk = F.pmod(F.xxhash64("subsector"), F.lit(num_chunks)) == chunk
        if subsectors := model.where(in_chunk).collect():
            best = F.greatest(
                "best", _best_subsector_score(examples.sparkSession, subsectors)
            )
            scored = materialize(scored.withColumn("best", best))
    return scored.withColumn(_PREDICTION_COLUMN, F.col("best.subsector")).drop("best")


def subsector_classifier(
    facts: DataFrame, companies: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each company's subsector, and save the model and its holdout accuracy."""
    examples = materialize(_build_company_examples(facts, companies))
    fitted = fit_subsector_model(examples.where(~F.col("held_out")))
    model = write_table(fitted, output_dir, "models/subsector")
    predictions = predict_subsectors(examples, model).drop("shares")
    is_correct = F.equal_null("subsector", _PREDICTION_COLUMN).cast("double")
    metrics = predictions.where("held_out").agg(
        F.count("*").alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
    write_summary(metrics, output_dir, "subsector_measures")
    return predictions


def run_subsector_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a subsector classifier on financial figures and predict every company's subsector."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "model")
    return subsector_classifier(tables.facts, tables.companies, output_dir)
