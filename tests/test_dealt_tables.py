from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.sources.parquet_table import overwrite_tables_by_value

PARITY = "if(id % 2 = 0, 'even', 'odd') AS kind"


@pytest.fixture
def paths(spark, out):
    paths = {kind: f"{out}/{kind}/numbers" for kind in ("even", "odd")}
    overwrite_tables_by_value(spark.range(4).selectExpr("id", PARITY), "kind", paths)
    return paths


def read_ids_per_table(spark, paths):
    return [
        sorted(n for [n] in spark.read.parquet(path).collect())
        for path in paths.values()
    ]


def test_each_row_is_computed_once(spark, paths):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(10, 15).mapInArrow(count_rows, "id long").selectExpr("id", PARITY)
    overwrite_tables_by_value(df, "kind", paths)
    assert read_ids_per_table(spark, paths) == [[10, 12, 14], [11, 13]]
    assert row_counter.value == 5


def test_table_with_no_matching_rows_is_truncated(spark, paths):
    overwrite_tables_by_value(spark.range(7, 8).selectExpr("id", PARITY), "kind", paths)
    assert read_ids_per_table(spark, paths) == [[], [7]]
    overwrite_tables_by_value(spark.range(0).selectExpr("id", PARITY), "kind", paths)
    assert read_ids_per_table(spark, paths) == [[], []]


@pytest.mark.parametrize("kind", ["prime", None])
def test_unmapped_value_raises_and_leaves_tables_unchanged(spark, paths, kind):
    df = spark.range(3).withColumn("kind", F.lit(kind).cast("string"))
    with pytest.raises(ValueError, match="no table is named"):
        overwrite_tables_by_value(df, "kind", paths)
    assert read_ids_per_table(spark, paths) == [[0, 2], [1, 3]]
