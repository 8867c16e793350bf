"""Test that each job with a SQL equivalent matches the query in its companion .sql file."""

from __future__ import annotations

from importlib.resources import files

import pytest

from ledgerloom.catalog import discover_jobs, get_job_package
from ledgerloom.plain_sql import load_sql
from tests.comparing import assert_documented_columns, assert_matches_sql

JOBS_WITH_SQL = {
    statement: job
    for name, job in discover_jobs().items()
    if files("ledgerloom")
    .joinpath(f"{(statement := f'{get_job_package(job)}/{name}')}.sql")
    .is_file()
}


@pytest.mark.parametrize("statement", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, small_dir, statement):
    result = JOBS_WITH_SQL[statement](spark, small_dir)
    assert_documented_columns(result, statement.partition("/")[2])
    assert assert_matches_sql(result, load_sql(statement), small_dir) > 0


@pytest.mark.parametrize("statement", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, hostile_dir, statement):
    result = JOBS_WITH_SQL[statement](spark, hostile_dir)
    assert assert_matches_sql(result, load_sql(statement), hostile_dir) > 0


@pytest.mark.parametrize(
    "name",
    [n for n, job in discover_jobs().items() if job not in JOBS_WITH_SQL.values()],
)
def test_jobs_without_sql_have_documented_columns(spark, tiny_dir, name):
    assert_documented_columns(discover_jobs()[name](spark, tiny_dir), name)
