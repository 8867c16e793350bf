"""Assertions that compare Spark results with DuckDB results and the documented output schemas."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names and rows match DuckDB's, in any row order. Return the row count."""
    relation = connect_duckdb(data_dir).sql(query)
    assert df.columns == relation.columns
    inexact_types = ("double", "decimal")
    key_indices = [
        i
        for i, (_, dtype) in enumerate(df.dtypes)
        if not dtype.startswith(inexact_types)
    ]

    def sort_key(row: Sequence) -> list[str]:
        return [repr(row[i]) for i in key_indices]

    actual = sorted(
        (tuple(row.values()) for row in df.toArrow().to_pylist()), key=sort_key
    )
    expected = sorted(relation.fetchall(), key=sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not all(map(same, *pair))]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[:2]}"
    assert len(actual) == len(expected)
    return len(actual)


def assert_documented_columns(df: DataFrame, job_name: str) -> None:
    """Assert the names, order and types that `job_columns.txt` gives for a job's result."""
    lines = Path(__file__).with_name("job_columns.txt").read_text().splitlines()
    documented_schemas = dict(line.split(": ", 1) for line in lines)
    assert ", ".join(map(" ".join, df.dtypes)) == documented_schemas[job_name]
