"""Test the tables and views a load publishes for other sessions from shared metric definitions."""

from __future__ import annotations

import re

import pytest
from ledgerloom.sources.star import Warehouse
from ledgerloom.warehouse.lasting_names import LastingNames
from tests.building import TAG_MAP, statement
from tests.test_scale import LARGE_DATA_CONF, get_executed_plan, settings


def test_persistent_view_spreads_skewed_peer_group_across_partitions(spark, out):
    # A third of the margins are tied, a third are null and a third are within 0.001 of each other.
    companies = spark.range(9000).selectExpr("id", "string(id) AS ticker")
    profit_expr = "CASE id % 3 WHEN 0 THEN 1000 WHEN 1 THEN 400 + id / 10000 END"
    stack_expr = f"stack(2, 'total_revenue', 1000D, 'gross_profit', {profit_expr}) AS (line_item, amount)"
    facts = companies.selectExpr(
        "ticker", "2020 AS fiscal_year", "'Tag' AS source_tag", stack_expr
    )
    warehouse = Warehouse(spark, out)
    warehouse.replace(
        companies.selectExpr(
            "ticker", "ticker AS company_name", "'Chips' AS subsector"
        ),
        TAG_MAP.dimension(spark),
        facts.selectExpr("*", "amount::decimal(20,4) AS value"),
    )
    LastingNames(spark, out).publish(warehouse)

    reader_session = spark.newSession()
    with settings(
        reader_session,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"},
    ):
        view = reader_session.sql(
            "SELECT *, spark_partition_id() AS task FROM semantic.peer_comparison"
        )
        plan = get_executed_plan(view)
        rows = view.toPandas()
    assert len(re.findall(r"FileScan parquet \S+fact_financials", plan)) == 1
    assert rows.task.value_counts(normalize=True).max() < 0.25
    tied_rows = rows[rows.gross_margin == 1]
    assert set(tied_rows.gross_margin_percentile_in_subsector) == {
        round(3000 / 8999, 4)
    }
    assert set(rows.subsector_median_gross_margin) == {0.7004}


def test_publish_does_not_overwrite_table_created_outside_load(spark, out):
    spark.sql(f"CREATE NAMESPACE taken LOCATION '{out}/taken'")
    spark.range(3).write.saveAsTable("taken.dim_company")
    publisher = LastingNames(spark, out, tables="taken")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        publisher.publish_tables({"dim_company": Warehouse(spark, out).companies})
    assert spark.table("taken.dim_company").count() == 3
