"""Tests for persisted warehouse state after reruns, rejected loads and interrupted writes."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom.plain_sql import load_sql
from ledgerloom.reports.statements import VIEWS
from ledgerloom.sources.files import Files
from ledgerloom.sources.literals import literal_table
from ledgerloom.sources.parquet_table import FILER_GROUPS_SETTING, ParquetTable
from ledgerloom.sources.star import Warehouse
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.lasting_names import LastingNames, run_publish_catalog
from ledgerloom.warehouse.line_items import run_build_dim_line_item
from ledgerloom.warehouse.load import run_load_warehouse
from ledgerloom.warehouse.merge import (
    get_company_history_table,
    merge_companies,
    merge_facts,
    run_merge_dim_company,
    run_merge_statement_rows,
)
from ledgerloom.warehouse.refresh import (
    refresh_facts_atomically,
    refresh_fiscal_year,
    run_refresh_fiscal_year,
    run_strict_warehouse_refresh,
)
from tests.building import (
    TAG_MAP,
    company,
    entry,
    make_dataframe,
    line,
    collect_sorted_rows,
    statement,
    write_inputs,
)
from tests.comparing import assert_matches_sql

SCHEMA = "id int, year int, text string"


@pytest.fixture
def table(spark, out):
    table = ParquetTable(spark, out, SCHEMA, ["id", "year"], year="year")
    table.replace(
        literal_table(spark, [(1, 2020, "a"), (2, 2020, "b"), (1, 2021, "c")], SCHEMA)
    )
    return table


def test_table_is_readable_as_plain_parquet_after_upsert_overwrite_and_delete(
    spark, table
):
    table.merge(
        literal_table(
            spark, [(1, 2020, "new"), (5, 2021, "lost"), (6, 2019, "")], SCHEMA
        )
    )
    table.replace_year(
        2021, literal_table(spark, [(7, 2021, "d"), (9, 2020, "ignored")], SCHEMA)
    )
    changes = [(2, 2020, "", True), (8, 2021, "e", False), (6, 2019, "", True)]
    table.merge(
        literal_table(spark, changes, f"{SCHEMA}, gone boolean"), remove_if="gone"
    )
    expected = [(1, 2020, "new"), (7, 2021, "d"), (8, 2021, "e")]
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(table.path), "id", "year", "text")
        == expected
    )
    assert not list(Path(f"{table.path}.work").rglob("*.parquet"))


def test_merge_rewrites_only_affected_partitions(spark, out):
    schema = "ticker string, year int, text string"
    table = ParquetTable(
        spark, out, schema, ["ticker", "year"], year="year", by_filer=True
    )
    rows = [(ticker, year, "old") for ticker in "ABCDEFGHIJ" for year in (2020, 2021)]
    spark.conf.set(FILER_GROUPS_SETTING, "3")
    try:
        table.replace(literal_table(spark, rows, schema))
    finally:
        spark.conf.unset(FILER_GROUPS_SETTING)
    files_before = set(Path(out).rglob("*.parquet"))
    table.merge(literal_table(spark, [("A", 2020, "new")], schema))
    assert (
        len(files_before),
        len(files_before - set(Path(out).rglob("*.parquet"))),
    ) == (6, 1)
    assert collect_sorted_rows(table.read()) == [("A", 2020, "new"), *rows[1:]]


def test_next_writer_completes_merge_interrupted_during_overwrite(
    spark, table, monkeypatch
):
    def fail_on_table_write(
        writer, path, *args, original_write=DataFrameWriter.parquet
    ):
        if path != table.path:
            return original_write(writer, path, *args)
        # Simulate a partial overwrite: the old rows are deleted but the new ones are not written.
        original_write(
            table.read().drop("year").limit(0).write, f"{path}/year=2020", "overwrite"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", fail_on_table_write)
        table.merge(literal_table(spark, [(1, 2020, "new")], SCHEMA))
    assert collect_sorted_rows(table.read_for_update(), "text") == [
        ("b",),
        ("c",),
        ("new",),
    ]


def test_read_returns_new_rows_after_interrupted_directory_swap(
    spark, table, monkeypatch
):
    def fail_on_move_to_table(fs, source, target, original_move=Files.move):
        if target == table.path:
            raise OSError("stopped")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Files, "move", fail_on_move_to_table)
        table.replace(literal_table(spark, [(4, 2022, "new")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(4, 2022, "new")]


def test_partial_write_is_not_visible_to_readers(spark, table):
    rows_before = collect_sorted_rows(table.read())
    text_col = (
        F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise("x").alias("text")
    )
    ids_df = spark.range(4, numPartitions=4)
    failing_df = ids_df.select(
        F.col("id").cast("int"), F.lit(2020).alias("year"), text_col
    )
    for write in (table.replace, table.merge):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before
    table.merge(literal_table(spark, [(3, 2020, "d")], SCHEMA))
    assert table.read().count() == len(rows_before) + 1


@pytest.fixture
def inputs(spark, tmp_path):
    tables = {
        "roster": [
            entry(1, "AAA", name="Renamed"),
            entry(2, "AAA"),
            entry(3, "NEW"),
            entry(4, None),
        ],
        "dim_company": [company("AAA"), company("AAA ")],
        "fact_financials": [
            *statement("AAA", 2022, total_revenue=1, net_income=None),
            *statement("AAA", 2023, total_revenue=2),
            *statement("AAA ", 2023, total_revenue=3),
        ],
        "statement_rows": [
            line(1, "10"),
            line(2, "20"),
            line(3, "n/a", line_item="net_income"),
            line(4, "", line_item="net_income"),
            line(5, "1", ticker="WHO"),
            line(6, "1", fiscal_year="1999"),
        ],
    }
    return InputTables(spark, write_inputs(tmp_path / "in", tables))


def test_load_reconciles_row_counts_and_is_idempotent(spark, inputs, out, caplog):
    first_run_rows = collect_sorted_rows(run_load_warehouse(spark, inputs.folder, out))
    loaded_df = run_load_warehouse(spark, inputs.folder, out)
    assert collect_sorted_rows(loaded_df) == first_run_rows
    assert collect_sorted_rows(loaded_df, "line_item", "value") == [
        ("net_income", None),
        ("total_revenue", 10),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine/facts"), "row_id", "reason"
    ) == [
        (2, "key: repeated"),
        (3, "value: number"),
        (5, "ticker: unknown"),
        (6, "fiscal_year: domain"),
    ]
    rejected_entries = collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine/roster"), "entry_id", "reason"
    )
    assert rejected_entries == [(2, "key: repeated"), (4, "ticker: not_null")]
    assert "skipping balance_sheet" in caplog.text
    assert "were expected" not in caplog.text
    expected_summary = {
        "offered": 6,
        "rejected": 4,
        "written": 2,
        "stored": 2,
        "reconciled": True,
    }
    assert json.loads(Path(out, "load_summary.json").read_text()) == expected_summary


def test_catalog_views_reflect_merges_and_reloads(spark, inputs, tmp_path, out):
    def read_revenues():
        view_df = spark.newSession().table("semantic.company_year_financials")
        return collect_sorted_rows(view_df, "fiscal_year", "total_revenue")

    run_load_warehouse(spark, inputs.folder, out)
    updates = {
        "dim_company": [company("AAA")],
        "statement_rows": [line(1, "7", fiscal_year="2024")],
    }
    run_merge_statement_rows(spark, write_inputs(tmp_path / "later", updates), out)
    assert read_revenues() == [(2023, 10), (2024, 7)]
    run_load_warehouse(
        spark, write_inputs(tmp_path / "none", {"roster": [entry(1, "AAA")]}), out
    )
    assert read_revenues() == []


def test_rejected_refresh_preserves_facts_and_quarantines_violations(
    spark, inputs, out
):
    warehouse = Warehouse(spark, out)
    warehouse.facts.replace(inputs.facts)
    refresh_facts_atomically(
        warehouse, inputs.statement_rows, inputs.companies, TAG_MAP
    )
    assert collect_sorted_rows(warehouse.facts.read()) == collect_sorted_rows(
        inputs.facts
    )
    assert spark.read.parquet(f"{out}/quarantine/attempt_1").count() == 4


def test_fiscal_year_refresh_does_not_rewrite_other_partitions(spark, inputs, out):
    warehouse = Warehouse(spark, out)
    warehouse.facts.replace(inputs.facts)
    files_before = set(Path(out).rglob("fiscal_year=2023/*"))
    refresh_fiscal_year(
        warehouse, 2022, inputs.statement_rows, inputs.companies, TAG_MAP
    )
    assert set(Path(out).rglob("fiscal_year=2023/*")) == files_before
    assert collect_sorted_rows(warehouse.facts.read(), "fiscal_year", "value") == [
        (2023, 2),
        (2023, 3),
    ]


def test_merge_facts_is_idempotent(spark, inputs, out):
    merged_df = run_merge_statement_rows(spark, inputs.folder, out)
    changed_df = merged_df.where("action <> 'unchanged'")
    assert collect_sorted_rows(changed_df, "action", "value") == [
        ("inserted", None),
        ("updated", 20),
    ]
    assert merge_facts(Warehouse(spark, out).facts, merged_df.drop("action")).isEmpty()


def test_company_history_adds_version_only_when_attributes_change(spark, inputs, out):
    first_run_rows = collect_sorted_rows(
        run_merge_dim_company(spark, inputs.folder, out)
    )
    assert (
        collect_sorted_rows(run_merge_dim_company(spark, inputs.folder, out))
        == first_run_rows
    )
    history_table = get_company_history_table(spark, out)
    merge_companies(
        history_table, make_dataframe(spark, "dim_company", [company("AAA", "Robots")])
    )
    assert collect_sorted_rows(
        history_table.read().where("ticker = 'AAA'").drop("ticker")
    ) == [
        (1, "AAA Inc.", "Chips", False),
        (2, "Renamed", "Chips", False),
        (3, "AAA Inc.", "Robots", True),
    ]


def test_runs_sharing_output_dir_preserve_earlier_changes(spark, tmp_path, out):
    def write_statement_inputs(dir_name, *statement_rows):
        facts = [
            *statement("AAA", 2022, total_revenue=1),
            *statement("AAA", 2023, total_revenue=2),
        ]
        tables = {
            "dim_company": [company("AAA")],
            "fact_financials": facts,
            "statement_rows": statement_rows,
        }
        return write_inputs(tmp_path / dir_name, tables)

    both_years_dir = write_statement_inputs(
        "years", line(1, "10", fiscal_year="2022"), line(2, "20")
    )
    for year in (2022, 2023):
        run_refresh_fiscal_year(spark, both_years_dir, out, year)
    run_merge_statement_rows(
        spark, write_statement_inputs("net", line(1, "3", line_item="net_income")), out
    )
    merged_df = run_merge_statement_rows(
        spark, write_statement_inputs("back", line(1, "2")), out
    )
    assert sorted(collect_sorted_rows(merged_df, "value", "action")) == [
        (2, "unchanged"),
        (3, "inserted"),
        (10, "updated"),
    ]
    rejected_attempt = run_strict_warehouse_refresh(
        spark, write_statement_inputs("bad", line(1, "n/a")), out
    ).first()
    assert (rejected_attempt.committed, rejected_attempt.value_sum) == (False, 15)


def test_warehouse_replace_is_atomic_across_tables(spark, inputs, out):
    rows_before = collect_sorted_rows(run_load_warehouse(spark, inputs.folder, out))
    warehouse = Warehouse(spark, out)
    failing_df = inputs.facts.withColumn(
        "source_tag", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            inputs.companies, TAG_MAP.dimension(spark).limit(0), failing_df
        )
    assert collect_sorted_rows(warehouse.described_facts()) == rows_before


def test_dim_line_item_has_display_names_validation_errors_and_fact_counts(
    spark, tmp_path, out
):
    line_items = [
        ("sga_expense", "income_statement", None),
        ("net_income", "income_statement", ""),
        ("total_revenue", "Income_statement", None),
        ("x" * 101, "balance_sheet", None),
    ]
    columns = ("line_item", "statement_type", "display_name")
    tables = {
        "tag_map": [{**dict(zip(columns, item)), "tags": []} for item in line_items],
        "fact_financials": statement("AAA", 2020, net_income=None, other=1),
    }
    dimension_df = run_build_dim_line_item(
        spark, write_inputs(tmp_path / "in", tables), out
    )
    assert collect_sorted_rows(
        dimension_df, "display_name", "faulty_columns", "fact_rows"
    ) == [
        ("", [], 1),
        ("Selling, General & Administrative Expense", [], 0),
        ("Total Revenue", ["statement_type"], 0),
        ("x" * 101, ["line_item", "display_name"], 0),
    ]
    assert Warehouse(spark, out).line_items.read().count() == 4
    assert spark.read.parquet(f"{out}/line_item_faults").count() == 2


def test_each_load_is_visible_in_catalog_from_new_session(spark, inputs, out):
    totals_df = run_publish_catalog(spark, inputs.folder, out)
    assert totals_df.count() == 14
    assert collect_sorted_rows(totals_df.where("object_name LIKE '%financials'")) == [
        (1, "company_year_financials", 3, 6),
        (1, "fact_financials", 4, 6),
        (2, "company_year_financials", 1, 10),
        (2, "fact_financials", 2, 10),
    ]


def test_catalog_views_match_reference_sql(spark, hostile_dir, out):
    tables = InputTables(spark, hostile_dir)
    publisher = LastingNames(spark, out)
    publisher.publish_tables(tables.reported_tables)
    publisher.publish_views(VIEWS)
    for view in VIEWS:
        view_df = spark.newSession().table(f"semantic.{view}")
        assert assert_matches_sql(view_df, load_sql(f"reports/{view}"), hostile_dir) > 0
