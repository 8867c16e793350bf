"""Test the query plan properties that let jobs scale well beyond the test data."""

from __future__ import annotations

import hashlib
import random
import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.audits import provenance
from ledgerloom.catalog import discover_jobs
from ledgerloom.ingest.documents import get_latest_documents
from ledgerloom.ingest.roster import get_roster_companies
from ledgerloom.model import MONEY_TYPE
from ledgerloom.models import anomalies
from ledgerloom.normalize.statements import normalize_documents
from ledgerloom.operators import narrowing, overlap, skew
from ledgerloom.operators.order_statistics import group_median, with_ranks
from ledgerloom.operators.overlap import find_overlapping_sets
from ledgerloom.operators.skew import (
    join_group_values,
    join_on_used_salts,
    with_group_aggregates,
    with_previous,
)
from ledgerloom.peers import standing
from ledgerloom.plain_sql import load_sql
from ledgerloom.reports.semantic import company_screen, publish_semantic_layer
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.admission import check_statement_rows
from ledgerloom.workspace import CHECKPOINT_DIR_SETTING, materialize, new_scratch_path
from tests.building import TAG_MAP, make_datapoint, write_inputs
from tests.comparing import assert_matches_sql

# Simulate a cluster where all tables are too large to broadcast or coalesce.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(result):
    with settings(result.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        result.collect()
        return (
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (
            "resolve_annual",
            ["EqualTo(form,10-K)", "In(tag,", "LessThanOrEqual(fy,2023)"],
            "fp:",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, job, pushed, unread
):
    plan = get_executed_plan(discover_jobs()[job](spark, tiny_dir))
    assert all(predicate in plan for predicate in pushed)
    assert unread not in plan


def test_peer_view_scans_facts_once_without_buffering_groups(spark, tiny_dir):
    plan = get_executed_plan(discover_jobs()["peer_comparison"](spark, tiny_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*line_item", plan)) == 1
    assert not re.search(
        r"percentile\(|percent_rank\(|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("job", ["audit_sample", "subsector_leaders"])
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, job):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(discover_jobs()[job](spark, tiny_dir)),
    )


def test_normalization_parses_each_document_once_without_shuffling(spark, tiny_dir):
    tables = InputTables(spark, tiny_dir)
    documents = get_latest_documents(
        tables.landings, get_roster_companies(tables.roster)
    )
    plan = get_executed_plan(normalize_documents(documents, tables.tag_map))
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange hashpartitioning|Sort|Aggregate", plan)
    assert "MapType" not in plan


@pytest.mark.parametrize(("most_ids", "shuffles"), [(1_000, 0), (0, 2)])
def test_payloads_are_never_sorted_or_aggregated(
    spark, tiny_dir, monkeypatch, most_ids, shuffles
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_IDS", most_ids)
    tables = InputTables(spark, tiny_dir)
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            get_latest_documents(tables.landings, get_roster_companies(tables.roster))
        )
    assert not re.search("Sort|Aggregate", plan)
    assert plan.count("Exchange hashpartitioning") == shuffles


SKEWED_GROUP_OPERATORS = {
    "ranks": lambda df: with_ranks(df, ["key"], "x", "id"),
    "crowded ranks": lambda df: with_ranks(
        df.withColumn("x", 0.4 + F.col("id") * 1e-12), ["key"], "x", "id"
    ),
    "used lanes": lambda df: join_on_used_salts(
        df, df.groupBy("key").count(), ["key"], "id"
    ),
    "aggregates": lambda df: with_group_aggregates(df, ["key"], [F.count("*")], "id"),
    "lookup": lambda df: join_group_values(
        df, df.groupBy("key").count(), ["key"], "id"
    ),
    "previous": lambda df: with_previous(
        df, ["key"], ["id"], F.expr("id div 50"), ["x"]
    ),
}


@pytest.mark.parametrize("operator", SKEWED_GROUP_OPERATORS)
def test_skewed_group_with_ties_is_spread_across_partitions(spark, operator):
    df = spark.range(20_000).selectExpr(
        "id", "id div 20000 AS key", "greatest(sin(id), 0) AS x"
    )
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        result = SKEWED_GROUP_OPERATORS[operator](df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_fractions = result.toPandas().task.value_counts(normalize=True)
    assert partition_fractions.max() < 0.2


def test_ranks_and_medians_are_exact_when_ties_span_range_partitions(spark):
    value_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN id div 40 WHEN 2 THEN id ELSE 30 END AS x"
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 7, 2), 1) AS key", value_expr
    )
    with settings(spark, LARGE_DATA_CONF):
        ranked = with_ranks(df, ["key"], "x", "id").toPandas()
        medians = group_median(df, ["key"], "x", "median").collect()
    groups = ranked.groupby("key").x
    assert len(ranked) == 3000
    assert ranked.smaller.equals(groups.rank(method="min") - 1)
    assert (ranked.smaller + ranked.equal).equals(groups.rank(method="max"))
    assert {row.key: row.median for row in medians} == groups.median().to_dict()


def test_skewed_group_can_use_more_than_64_partitions(spark):
    df = spark.range(5_000).selectExpr("id", "id div 5000 AS key")
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "150"}):
        joined = SKEWED_GROUP_OPERATORS["lookup"](df).withColumn(
            "task", F.spark_partition_id()
        )
        assert joined.toPandas().task.nunique() > 64


def collect_operator_metrics(result, operator, metric):
    """Execute `result` and return `metric` for each matching operator in its final plan."""
    result.collect()
    values = []
    stack = [result._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith(operator):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(n) for n in range(node.children().size()))
    return values


def most_rows_broadcast(result):
    return max(
        collect_operator_metrics(result, "BroadcastExchange", "numOutputRows"),
        default=0,
    )


@pytest.fixture
def small_subsectors(spark):
    """Yield synthetic facts and companies: one year, three line items, 400 three-company subsectors."""
    companies = spark.range(1200).selectExpr(
        "string(id) AS ticker",
        "'Name' AS company_name",
        "string(id div 3) AS subsector",
    )
    items = "'total_revenue', 9000L, 'gross_profit', id, 'net_income', id % 7"
    facts = spark.range(1200).selectExpr(
        "string(id) AS ticker",
        "2020 AS fiscal_year",
        f"stack(3, {items}) AS (line_item, value)",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        yield facts.withColumn("value", F.col("value").cast(MONEY_TYPE)), companies


def test_median_shares_of_small_groups_are_not_replicated(small_subsectors):
    result = standing.common_size_statements(*small_subsectors, TAG_MAP)
    assert collect_operator_metrics(result, "Generate", "numOutputRows") == [400 * 3]


def test_dispersion_stats_of_small_groups_are_not_replicated(small_subsectors):
    result = standing.peer_outliers(*small_subsectors, limit=0.5)
    assert max(collect_operator_metrics(result, "Generate", "numOutputRows")) <= 400 * 2


def test_peer_moments_of_small_groups_are_not_replicated(small_subsectors, monkeypatch):
    intermediate_dfs = []

    def materialize_spy(df):
        intermediate_dfs.append(df.select("*"))
        return materialize(df)

    monkeypatch.setattr(anomalies, "materialize", materialize_spy)
    assert anomalies.statement_anomaly_scores(*small_subsectors).count() == 1200
    assert max(map(most_rows_broadcast, intermediate_dfs)) <= 400 * 4


def spy_on_materialize(module, monkeypatch):
    """Patch `module.materialize` and return a list that records each DataFrame passed to it."""
    intermediate_dfs = []

    def materialize_spy(df):
        intermediate_dfs.append(df.select("*"))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return intermediate_dfs


def test_anomaly_scores_do_not_broadcast_companies_or_moments(
    small_subsectors, monkeypatch
):
    intermediate_dfs = spy_on_materialize(anomalies, monkeypatch)
    assert anomalies.statement_anomaly_scores(*small_subsectors).count() == 1200
    assert max(map(most_rows_broadcast, intermediate_dfs)) == 0
    assert (
        max(collect_operator_metrics(intermediate_dfs[-1], "Join", "numOutputRows"))
        == 1200
    )


def test_outliers_do_not_broadcast_companies_or_margins(small_subsectors, monkeypatch):
    intermediate_dfs = spy_on_materialize(standing, monkeypatch)
    result = standing.peer_outliers(*small_subsectors, limit=0.5)
    assert max(map(most_rows_broadcast, [*intermediate_dfs, result])) == 0
    assert sum(row.metric == "gross_margin" for row in result.collect()) == 400 * 2


def test_medians_and_ranks_do_not_broadcast(spark):
    df = spark.range(1200).selectExpr("id", "id div 3 AS key", "sin(id) AS x")
    assert most_rows_broadcast(group_median(df, ["key"], "x", "median")) == 0
    assert most_rows_broadcast(with_ranks(df, ["key"], "x", "id")) == 0


def test_spurious_formulas_are_not_joined_to_every_company(spark, tmp_path):
    rng, datapoints = random.Random(1), []
    for company_id in range(900):
        values = {f"T{n}": rng.randrange(100) for n in range(20)}
        if company_id % 10:
            values["Gross"] = values["T0"] - values["T1"]
        for tag, value in values.items():
            datapoints.append(
                make_datapoint(len(datapoints), value, ticker=f"C{company_id}", tag=tag)
            )
    input_dir = write_inputs(tmp_path, {"datapoints": datapoints})
    result = discover_jobs()["discover_fallback_rules"](spark, input_dir)
    assert max(collect_operator_metrics(result, "Join", "numOutputRows")) <= 2 * len(
        datapoints
    )
    assert (
        assert_matches_sql(result, load_sql("tags/discover_fallback_rules"), input_dir)
        == 1
    )


def test_ranking_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    df = spark.range(30_000).selectExpr("id", "id div 30000 AS key", "id div 7 AS x")
    ranked = with_ranks(df, ["key"], "x", "id").withColumn(
        "task", F.spark_partition_id()
    )
    ranked = ranked.toPandas()
    assert ranked.task.value_counts().max() < 6_000
    assert ranked.smaller.equals(ranked.x * 7)


def test_company_screen_does_not_replicate_medians_of_small_groups(
    spark, small_subsectors
):
    facts, companies = small_subsectors
    revenue = facts.where("line_item = 'total_revenue'")
    scaled_revenue = revenue.withColumn("value", (F.col("value") / 10).cast(MONEY_TYPE))
    facts = (
        facts.union(scaled_revenue.withColumn("fiscal_year", F.lit(2019)))
        .union(revenue.withColumn("line_item", F.lit("operating_cash_flow")))
        .union(scaled_revenue.withColumn("line_item", F.lit("capital_expenditures")))
    )
    publish_semantic_layer(facts, companies)
    result = company_screen(spark)
    median_row_count, *_ = collect_operator_metrics(result, "Generate", "numOutputRows")
    assert median_row_count == 400
    assert len(result.collect()) == 400


def test_median_candidates_of_small_groups_are_not_replicated(small_subsectors):
    result = standing.peer_median_excluding_self(*small_subsectors)
    assert max(collect_operator_metrics(result, "Generate", "numOutputRows")) <= 400


def test_peer_median_excluding_self_does_not_broadcast(small_subsectors, monkeypatch):
    intermediate_dfs = spy_on_materialize(standing, monkeypatch)
    result = standing.peer_median_excluding_self(*small_subsectors)
    assert max(map(most_rows_broadcast, [*intermediate_dfs, result])) == 0
    medians = {int(row.ticker): row.peer_median for row in result.collect()}
    assert medians == pytest.approx(
        {n: (n // 3 * 9 + 3 - n) / 2 / 9000 for n in range(1200)}
    )


def test_restatements_are_aggregated_only_after_size_based_repartition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    datapoints = [make_datapoint(n, n, ticker=f"C{n // 2}") for n in range(2_000)]
    result = discover_jobs()["restated_values"](
        spark, write_inputs(tmp_path, {"datapoints": datapoints})
    )
    assert collect_operator_metrics(result, "Exchange", "numPartitions") == [20]
    assert "Aggregate" not in get_executed_plan(result).partition("Exchange")[2]
    assert [row.difference for row in result.collect()] == [1] * 1_000


def test_audit_sample_filters_candidates_before_sorting(spark, monkeypatch):
    candidate_counts = []
    top_per_group = provenance.top_per_group

    def top_per_group_spy(df, *args):
        candidate_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(provenance, "top_per_group", top_per_group_spy)
    line_item_expr = "if(id < 10, 'rare', 'usual') AS line_item"
    facts = spark.range(50_000).selectExpr(
        "string(id) AS ticker",
        "2020 AS fiscal_year",
        line_item_expr,
        "1 AS value",
        "'Tag' AS source_tag",
    )
    sample = provenance.audit_sample(facts, "seed").collect()
    hashes = {
        n: hashlib.sha256(f"seed|{n}|2020|usual".encode()).digest()
        for n in range(10, 50_000)
    }
    assert {int(row.ticker) for row in sample} == {
        *range(10),
        *sorted(hashes, key=hashes.get)[:25],
    }
    assert max(candidate_counts) < 500


def test_few_frequent_elements_produce_no_candidate_pairs(spark, monkeypatch):
    candidates = []
    count_cooccurrences = overlap._count_meetings

    def count_cooccurrences_spy(probe_df, members_df):
        candidates.append(count_cooccurrences(probe_df, members_df))
        return candidates[-1]

    monkeypatch.setattr(overlap, "_count_meetings", count_cooccurrences_spy)
    element_expr = "if(id % 100 < 3, -1 - id % 100, id) AS element"
    memberships = spark.range(100_000).selectExpr("id div 100 AS tag", element_expr)
    assert find_overlapping_sets(memberships, "tag", ["element"], 3, 5).isEmpty()
    assert [pairs.count() for pairs in candidates] == [0]


def test_company_lookup_uses_skew_join_for_hot_ticker(spark):
    ticker_expr = "string(if(id < 15000, 0, id)) AS ticker"
    other_columns = [
        "statement_type",
        "fiscal_year",
        "line_item",
        "value",
        "source_tag",
    ]
    df = spark.range(20_000).selectExpr(
        ticker_expr, *[f"string(id) AS {name}" for name in other_columns]
    )
    companies = spark.range(20_000).selectExpr("string(id) AS ticker")
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(
            check_statement_rows(df, companies, TAG_MAP)
        )


def test_history_lookup_uses_skew_join_for_hot_key(spark):
    history = spark.range(20_000).selectExpr(
        "xxhash64(if(id < 15000, 0, id)) AS figure", "id"
    )
    changed_keys = spark.range(20_000).selectExpr("id div 2 AS n").distinct()
    with settings(spark, LARGE_DATA_CONF):
        result = narrowing.filter_by_keys(
            history, changed_keys.selectExpr("xxhash64(n) AS figure")
        )
        assert "skew=true" in get_executed_plan(result)


def test_element_in_every_set_is_excluded_from_self_join(spark):
    # A self-join on this element would produce five billion rows and hang the test.
    element_expr = "explode(array(-1, 2 * (id div 2), 2 * (id div 2) + 1)) AS element"
    memberships = spark.range(100_000).selectExpr("id", element_expr)
    assert find_overlapping_sets(memberships, "id", ["element"], 3, 5).count() == 50_000


def make_fake_cluster_session(checkpoint_dir, master="yarn"):
    """Return a stub of a SparkSession running on a cluster."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_SETTING: checkpoint_dir}
    )


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    assert new_scratch_path(
        make_fake_cluster_session("hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
            new_scratch_path(make_fake_cluster_session(None, master), "job")
