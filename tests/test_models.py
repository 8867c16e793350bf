"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from ledgerloom.catalog import discover_jobs, get_job_package
from ledgerloom.models import forecasts, profiles
from ledgerloom.models.anomalies import OVERALL_SIZE, statement_anomaly_scores
from ledgerloom.models.classifier import (
    predict_subsectors,
    run_subsector_classifier,
    subsector_classifier,
)
from ledgerloom.plain_sql import load_sql
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.tags.suggestions import (
    annual_figures,
    suggest_tag_mappings,
    tag_evidence,
)
from tests.building import (
    TAG_MAP,
    company,
    make_datapoint,
    make_dataframe,
    read_json,
    collect_sorted_rows,
    statement,
    write_inputs,
)
from tests.comparing import assert_matches_sql, connect_duckdb

MODEL_JOBS = [
    name for name, job in discover_jobs().items() if get_job_package(job) == "models"
]


def test_revenue_forecasts_beat_zero_growth_baseline(spark, small_dir, out):
    result = forecasts.run_revenue_growth_model(spark, small_dir, out).toPandas()
    base_revenue_filter = (
        "line_item = 'total_revenue' AND value > 0 AND fiscal_year >= 2021"
    )
    assert (
        len(result)
        == InputTables(spark, small_dir).facts.where(base_revenue_filter).count()
    )
    assert (result.forecast_revenue > 0).all()
    revenues = result.filter(like="revenue").astype(float).query("actual_revenue > 0")
    errors = np.log(revenues.div(revenues.actual_revenue, axis=0)).abs().median()
    assert errors.forecast_revenue <= 0.85 * errors.base_revenue
    [metrics] = read_json(f"{out}/revenue_growth_measures")
    assert metrics["median_log_error"] == pytest.approx(
        errors.forecast_revenue, rel=0.05
    )
    assert LinearRegressionModel.load(f"{out}/models/revenue_growth").numFeatures > 0


def area_under_roc(predictions):
    probs = predictions.loss_probability.to_numpy()
    is_loss = predictions.actual_loss.to_numpy(bool)
    return (np.sign(np.subtract.outer(probs[is_loss], probs[~is_loss])).mean() + 1) / 2


def test_loss_risk_model_predicts_future_losses(spark, small_dir, out):
    result = forecasts.run_loss_risk_model(spark, small_dir, out).toPandas()
    assert result.loss_probability.between(0, 1).all()
    labeled = result.dropna()
    labels = labeled.actual_loss.astype(float)
    assert area_under_roc(labeled) >= 0.85
    assert ((labeled.loss_probability - labels) ** 2).mean() < labels.var(ddof=0)
    metrics = read_json(f"{out}/loss_risk_measures")
    reported_auc = {row["forecast_year"]: row["area_under_roc"] for row in metrics}
    expected_auc = {
        year: area_under_roc(rows) for year, rows in labeled.groupby("forecast_year")
    }
    assert reported_auc == pytest.approx(expected_auc)
    assert LogisticRegressionModel.load(f"{out}/models/loss_risk").numClasses == 2


@pytest.mark.parametrize(
    "model", [forecasts.revenue_growth_model, forecasts.loss_risk_model]
)
def test_forecasts_have_no_lookahead_bias(spark, tiny_dir, out, model):
    def get_2022_forecasts(facts):
        result = model(facts, out).where("forecast_year = 2022")
        return dict(collect_sorted_rows(result, "ticker", result.columns[-1]))

    facts = InputTables(spark, tiny_dir).facts
    historical_facts = facts.where("fiscal_year <= 2021")
    assert get_2022_forecasts(facts) == pytest.approx(
        get_2022_forecasts(historical_facts)
    )


def test_classifier_beats_majority_class_baseline(spark, large_dir, out):
    result = run_subsector_classifier(spark, large_dir, out).toPandas()
    held_out = result[result.held_out]
    accuracy = (held_out.subsector == held_out.predicted_subsector).mean()
    assert 0.2 < len(held_out) / len(result) < 0.3
    assert set(result.predicted_subsector) <= set(result[~result.held_out].subsector)
    assert accuracy >= held_out.subsector.value_counts(normalize=True).max() + 0.3
    assert read_json(f"{out}/subsector_measures")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    saved_model = spark.read.parquet(f"{out}/models/subsector").toPandas()
    assert set(saved_model.subsector) == set(result[~result.held_out].subsector)


def test_classifier_distinguishes_hundreds_of_small_subsectors(spark, out):
    members = [
        (f"T{subsector_id}-{n}", subsector_id, n)
        for subsector_id in range(700)
        for n in range(12)
    ]
    companies = make_dataframe(
        spark,
        "dim_company",
        [company(ticker, f"S{subsector_id}") for ticker, subsector_id, _ in members],
    )
    facts = [
        fact
        for ticker, subsector_id, n in members
        for fact in statement(
            ticker, 2020, total_revenue=100_000, gross_profit=100 * subsector_id + n
        )
    ]
    result = subsector_classifier(
        make_dataframe(spark, "fact_financials", facts), companies, out
    ).toPandas()
    assert (result.subsector == result.predicted_subsector).all()
    model = spark.read.parquet(f"{out}/models/subsector")
    new_example = spark.sql("SELECT array(0.123D) AS shares")
    assert (
        predict_subsectors(new_example, model, at_once=250).first().predicted_subsector
        == "S123"
    )


def test_exact_scoring_scales_to_thousands_of_subsectors(spark):
    def build_profile_sql(seed_sql, template):
        return f"transform(sequence(1, 11), n -> {template.format(f'sin(n * ({seed_sql}))')})"

    # Subsectors come in identical pairs, so every prediction is a tie, broken by name descending.
    entry_template = (
        "named_struct('place', n - 1, 'centre', {}, 'spread', 0.2D + id div 2 % 3 / 10)"
    )
    model = spark.range(4_000).selectExpr(
        "format_string('S%04d', id) AS subsector",
        "1 + 2000 div (1 + id div 2) AS companies",
        f"{build_profile_sql('id div 2', entry_template)} AS profile",
    )
    shares_sql = build_profile_sql(
        "id % 2000", "if(id % 13 = n OR id = 0, NULL, {} + cos(id * n) / 3)"
    )
    examples = spark.range(30_000).selectExpr("id", f"{shares_sql} AS shares")
    start_time = time.monotonic()
    predictions = predict_subsectors(examples, model).where("id % 101 = 0").collect()
    assert time.monotonic() - start_time < 60
    model_rows = model.orderBy(F.desc("subsector")).collect()
    _, centres, scales = np.array([row.profile for row in model_rows]).transpose(
        2, 0, 1
    )
    log_priors = np.log([row.companies for row in model_rows])
    for row in predictions:
        distances = (np.array(row.shares, float) - centres) / scales
        log_likelihoods = -np.log(scales) - 2.5 * np.log1p(distances**2 / 4)
        assert (
            row.predicted_subsector
            == model_rows[
                np.argmax(log_priors + np.nansum(log_likelihoods, 1))
            ].subsector
        )


@pytest.fixture(scope="module")
def points(small_dir):
    table = connect_duckdb(small_dir).sql(load_sql("models/ratio_profiles")).df()
    return table.set_index(["ticker", "fiscal_year"])


def test_ratio_profiles_match_reference_sql(spark, hostile_dir):
    result = profiles.ratio_profiles(InputTables(spark, hostile_dir).facts)
    assert (
        assert_matches_sql(result, load_sql("models/ratio_profiles"), hostile_dir) > 0
    )


def test_nearest_peers_match_brute_force_reference(spark, small_dir, points):
    result = profiles.run_nearest_peers(spark, small_dir).toPandas()
    assert len(result) == 5 * len(points)
    for key, peers in result.groupby(["ticker", "fiscal_year"]):
        distances = np.linalg.norm(points.xs(key[1], level=1) - points.loc[key], axis=1)
        np.testing.assert_allclose(
            peers.sort_values("peer_rank").distance, np.sort(distances)[1:6]
        )


def test_clusters_are_compact_and_converged(spark, small_dir, points):
    result = profiles.run_cluster_peer_groups(spark, small_dir).toPandas()
    result = result.set_index(["ticker", "fiscal_year"]).loc[points.index]
    centroids = points.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(
        result.distance, distances[range(len(points)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.4 * points.var(ddof=0).sum() * len(points)


def test_principal_components_reconstruct_covariance_matrix(spark, small_dir, points):
    result = profiles.run_ratio_components(spark, small_dir).toPandas()
    loadings = result.pivot(index="metric", columns="component", values="loading")
    vectors = loadings.loc[points.columns]
    variances = result.groupby("component").component_variance.first()
    np.testing.assert_allclose(
        (vectors * variances) @ vectors.T, points.cov(), atol=1e-12
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert variances.is_monotonic_decreasing
    assert (vectors.max() == vectors.abs().max()).all()
    assert result.variance_share.sum() == pytest.approx(4)


def test_suggestions_recover_held_out_tag_mappings(spark, small_dir, out):
    tables = InputTables(spark, small_dir)
    held_out = {
        item.tags[-1]: item.name for item in tables.tag_map if len(item.tags) > 1
    }
    reduced_items = [
        replace(item, tags=item.tags[:-1] or item.tags) for item in tables.tag_map
    ]
    reduced_map = TagMap(tuple(reduced_items))
    suggestions = suggest_tag_mappings(tables.datapoints, reduced_map, out)
    proposed = dict(
        collect_sorted_rows(suggestions.where("is_proposed"), "tag", "line_item")
    )
    assert len(held_out) >= 5
    assert {tag: proposed.get(tag) for tag in held_out} == held_out
    assert len(proposed) < suggestions.count() / 4


def test_tag_evidence_respects_units_and_years_and_excludes_self_matches(spark):
    datapoints = [
        make_datapoint(1, 100),
        make_datapoint(2, 101, fy=2021),
        make_datapoint(3, 100, fy=2022, tag="Alias"),
        make_datapoint(4, 100, fy=2022, tag="Foreign", unit="EUR"),
        make_datapoint(5, 7, fy=2022, tag="Net"),
        make_datapoint(6, 100, ticker="BBB", fy=2019),
        make_datapoint(7, 100, ticker="BBB", fy=2023, tag="Late"),
        make_datapoint(8, 7, ticker="BBB", fy=2023, tag="Net"),
    ]
    evidence = tag_evidence(
        annual_figures(make_dataframe(spark, "datapoints", datapoints)), TAG_MAP
    )
    revenue = evidence.where("line_item = 'total_revenue' AND tag <> 'Net'")
    assert collect_sorted_rows(
        revenue, "tag", "unit", "gaps_filled", "continuity", "has_others"
    ) == [
        ("Alias", "USD", 1, 1 / 3, True),
        ("Foreign", "EUR", 0, 1 / 3, True),
        ("Late", "USD", 1, 0, True),
        ("Sales", "USD", 3, 0, False),
    ]


def test_unit_errors_get_highest_anomaly_scores(spark):
    facts = []
    for company_id in range(12):
        for year in range(2018, 2024):
            size = (company_id + 1) * (100 + year - 2018)
            values = {"total_revenue": 10 * size, "gross_profit": 4 * size + company_id}
            values |= {
                "net_income": size,
                "total_assets": 15 * size,
                "total_equity": 6 * size,
            }
            if (company_id, year) == (3, 2021):
                values["total_assets"] *= 1000
            if (company_id, year) == (7, 2022):
                values = {item: value * 1000 for item, value in values.items()}
            facts += statement(f"T{company_id}", year, **values)
    facts += statement("UNLISTED", 2021, total_revenue=0, net_income=None)
    companies = make_dataframe(
        spark, "dim_company", [company(f"T{company_id}") for company_id in range(12)]
    )
    scores = statement_anomaly_scores(
        make_dataframe(spark, "fact_financials", facts), companies
    )
    top_anomalies = scores.orderBy(F.desc("anomaly_score")).limit(2)
    assert collect_sorted_rows(
        top_anomalies, "ticker", "fiscal_year", "most_unusual_item", "rank_in_year"
    ) == [
        ("T3", 2021, "total_assets", 1),
        ("T7", 2022, OVERALL_SIZE, 1),
    ]
    unlisted = scores.where("ticker = 'UNLISTED'")
    assert collect_sorted_rows(unlisted, "anomaly_score", "peer_score") == [(0, None)]


@pytest.mark.parametrize("name", [*MODEL_JOBS, "suggest_tag_mappings"])
def test_models_handle_insufficient_training_data(spark, tmp_path, name):
    minimal_inputs = {
        "dim_company": [company("AAA")],
        "fact_financials": statement("AAA", 2021, total_revenue=5, net_income=1),
        "datapoints": [make_datapoint(1, 5, tag="Unmapped")],
    }
    assert (
        discover_jobs()[name](spark, write_inputs(tmp_path, minimal_inputs)).count()
        <= 1
    )
