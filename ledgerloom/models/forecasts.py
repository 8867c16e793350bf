"""Forecast next year's revenue and the probability of a net loss.

The ML models train on outcomes up to a cutoff year and are evaluated on the years after it.
Features use only data up to the base year, which prevents look-ahead leakage.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip
from ledgerloom.functions.metrics import (
    company_history_window,
    value_at_year_offset,
    get_ratio_inputs,
    build_ratio_columns,
)
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.models.features import build_feature_vector, save_and_reload_model
from ledgerloom.operators.order_statistics import average_rank, with_ranks
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.sources.outputs import write_summary
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize, new_scratch_path

LAST_TRAINING_YEAR = 2021

# Annual log revenue growth is clipped to this, because larger changes are mostly unit errors.
_MAX_LOG_GROWTH = 0.4
_RISK_RATIOS = [
    "net_margin",
    "operating_margin",
    "cash_flow_margin",
    "return_on_assets",
]
# Margins are clipped to this, because more extreme values add no signal about loss risk.
_MAX_MARGIN = 0.5


def _filter_revenue_facts(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("line_item") == "total_revenue")


def revenue_trend_forecast(
    facts: DataFrame, horizon: int = 3, min_years: int = 3
) -> DataFrame:
    """Fit a linear trend to each company's log revenue and extrapolate it `horizon` years."""
    log_revenue = F.log("value")
    year = F.col("fiscal_year")
    trends = (
        _filter_revenue_facts(facts)
        .where(F.col("value") > 0)
        .groupBy("ticker")
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.regr_slope(log_revenue, year).alias("slope"),
            F.avg(log_revenue).alias("mean_level"),
            F.avg(year).alias("mean_year"),
            F.sequence(F.max(year) + 1, F.max(year) + horizon).alias("years_ahead"),
        )
        .where(F.col("years_used") >= min_years)
    )
    log_forecast = F.col("mean_level") + F.col("slope") * (
        F.col("forecast_year") - F.col("mean_year")
    )
    return trends.withColumn("forecast_year", F.explode("years_ahead")).select(
        "ticker",
        "forecast_year",
        "years_used",
        F.exp("slope").alias("growth_factor"),
        F.exp(log_forecast).alias("forecast_revenue"),
    )


def _build_growth_examples(facts: DataFrame) -> DataFrame:
    """Build past growth features per company-year with revenue; `label` is next year's growth."""
    window = company_history_window()
    year = F.col("fiscal_year")
    log_revenue = F.log("value")
    years_apart = year - F.lag(year).over(window)
    last_growth = (log_revenue - F.lag(log_revenue).over(window)) / years_apart
    # Shrink the mean towards zero, because short histories give noisy estimates.
    mean_growth = F.sum("last_growth").over(window) / (
        F.count("last_growth").over(window) + 1
    )
    next_growth = F.log("actual_revenue") - log_revenue
    return (
        _filter_revenue_facts(facts)
        .withColumn("actual_revenue", value_at_year_offset(1, "value"))
        .where(F.col("value") > 0)
        .withColumn("last_growth", clip(last_growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH))
        .withColumn("usual_growth", mean_growth)
        .select(
            *COMPANY_YEAR_KEY,
            F.col("value").alias("base_revenue"),
            "actual_revenue",
            build_feature_vector(["last_growth", "usual_growth"]),
            clip(next_growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH).alias("label"),
        )
    )


def _train_test_split(
    examples: DataFrame, last_training_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training examples with labels known by the cutoff, and examples to forecast."""
    is_before_cutoff = F.col("fiscal_year") < last_training_year
    test = examples.where(~is_before_cutoff).withColumn(
        "forecast_year", F.col("fiscal_year") + 1
    )
    return examples.where(is_before_cutoff & F.isnotnull("label")), test


def revenue_growth_model(
    facts: DataFrame, output_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Forecast next year's revenue with a regression on past growth, pooled across companies.

    Saves the model and its test error alongside that of a zero-growth baseline. Falls back to zero
    growth if the training set has fewer than two distinct labels.
    """
    training, test = _train_test_split(
        materialize(_build_growth_examples(facts)), last_training_year
    )
    if training.select("label").distinct().limit(2).count() < 2:
        predictions = test.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
        predictions = save_and_reload_model(
            model, output_dir, "revenue_growth"
        ).transform(test)
    growth_factor = F.exp(clip(F.col("prediction"), -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH))
    forecasts = predictions.select(
        "ticker",
        "forecast_year",
        "base_revenue",
        "actual_revenue",
        (F.col("base_revenue") * growth_factor).alias("forecast_revenue"),
    )
    prediction_columns = {
        "median_log_error": "forecast_revenue",
        "no_growth_error": "base_revenue",
    }
    errors = [
        F.percentile_approx(F.abs(F.log(column) - F.log("actual_revenue")), 0.5).alias(
            name
        )
        for name, column in prediction_columns.items()
    ]
    labeled = forecasts.where(F.col("actual_revenue") > 0)
    metrics = labeled.agg(F.count("*").alias("tested"), *errors)
    write_summary(metrics, output_dir, "revenue_growth_measures")
    return forecasts


def _build_risk_examples(facts: DataFrame) -> DataFrame:
    """Build ratio features per company-year with revenue; `label` flags a net loss next year."""
    clipped = {
        name: clip(F.col(name), -_MAX_MARGIN, _MAX_MARGIN) for name in _RISK_RATIOS
    }
    return (
        pivot_matching_company_years(facts, get_ratio_inputs(_RISK_RATIOS))
        .withColumn("actual_loss", value_at_year_offset(1, "net_income") < 0)
        .where(F.isnotnull("net_income") & (F.col("total_revenue") > 0))
        .select(*COMPANY_YEAR_KEY, "actual_loss", *build_ratio_columns(_RISK_RATIOS))
        .withColumns(clipped)
        .withColumn(
            "usual_net_margin", F.avg("net_margin").over(company_history_window())
        )
        .select(
            *COMPANY_YEAR_KEY,
            "actual_loss",
            build_feature_vector([*_RISK_RATIOS, "usual_net_margin"]),
            F.col("actual_loss").cast("double").alias("label"),
        )
    )


def loss_risk_model(
    facts: DataFrame, output_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict each company's probability of a net loss next year with logistic regression.

    Saves the model and its test metrics. Unless the training set contains both classes, every
    company gets the same Laplace-smoothed loss rate.
    """
    training, test = _train_test_split(
        materialize(_build_risk_examples(facts)), last_training_year
    )
    num_examples, num_losses = training.agg(
        F.count("*"), F.count_if("actual_loss")
    ).first()
    if 0 < num_losses < num_examples:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training)
        test = save_and_reload_model(model, output_dir, "loss_risk").transform(test)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((num_losses + 1) / (num_examples + 2))
    predictions = test.select(
        "ticker", "forecast_year", "actual_loss", probability.alias("loss_probability")
    )
    write_summary(
        _evaluate_risk_predictions(predictions), output_dir, "loss_risk_measures"
    )
    return predictions


def _evaluate_risk_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the Brier score and a constant baseline's Brier score for each year."""
    labeled = predictions.where(F.isnotnull("actual_loss"))
    ranked = with_ranks(
        labeled, ["forecast_year"], "loss_probability", spread_by="ticker"
    )
    label = F.col("actual_loss").cast("double")
    positives = F.sum(label)
    negatives = F.sum(1 - label)
    base_rate = F.avg(label)
    rank_sum = F.sum(label * average_rank())
    u_statistic = rank_sum - positives * (positives + 1) / 2
    return ranked.groupBy("forecast_year").agg(
        F.count("*").alias("tested"),
        F.try_divide(u_statistic, positives * negatives).alias("area_under_roc"),
        F.avg(F.pow(F.col("loss_probability") - label, 2)).alias("squared_error"),
        (base_rate * (1 - base_rate)).alias("squared_error_of_constant"),
    )


def run_revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each company's revenue trend three years ahead."""
    return revenue_trend_forecast(InputTables(spark, data_dir).facts)


def run_revenue_growth_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a next-year revenue model across all companies and evaluate it on later years."""
    facts = InputTables(spark, data_dir).facts
    return revenue_growth_model(facts, output_dir or new_scratch_path(spark, "model"))


def run_loss_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each company's probability of a net loss next year."""
    facts = InputTables(spark, data_dir).facts
    return loss_risk_model(facts, output_dir or new_scratch_path(spark, "model"))
