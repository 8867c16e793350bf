"""Tables stored as plain Parquet directories, readable with `spark.read.parquet(path)`.

A full load is written to a staging directory and then swapped in. A merge rewrites only the
affected partitions: the merged rows are staged, then committed with Spark's dynamic partition
overwrite. If a job is interrupted during the commit, the next writer retries it from the staged
rows. Both operations stage under `<path>.work`. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ledgerloom.sources.files import Files
from ledgerloom.sources.literals import literal_table
from ledgerloom.workspace import materialize

FILER_GROUPS_SETTING = "spark.ledgerloom.filerGroups"

_FILER_GROUP = "filer_group"
_CORES_PER_FILER_GROUP = 8


def filer_group(spark: SparkSession, path: str) -> Column:
    """Return the filer group (hash bucket of `ticker`) for the table at `path`.

    The bucket count scales with cluster size unless configured, and is persisted with the table on
    first use.
    """
    fs = Files(spark, path)
    metadata_dir = f"{path}.work/filer_groups"
    if not fs.names_in(metadata_dir):
        default = max(
            spark.sparkContext.defaultParallelism // _CORES_PER_FILER_GROUP, 1
        )
        fs.make_folder(
            f"{metadata_dir}/{int(spark.conf.get(FILER_GROUPS_SETTING, str(default)))}"
        )
    return F.pmod(F.xxhash64("ticker"), F.lit(int(fs.names_in(metadata_dir)[0])))


def replace_folder(fs: Files, path: str, write_fn: Callable[[str], object]) -> None:
    """Stage a directory with `write_fn` and swap it in. The old one is kept in `<path>.work`."""
    commit_staged_folder(fs, path)
    staging_dir = f"{path}.work/unfinished-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    fs.move(staging_dir, f"{path}.work/next")
    commit_staged_folder(fs, path)


def commit_staged_folder(fs: Files, path: str) -> None:
    """Move a fully staged version to `path`, if one is pending."""
    if fs.exists(f"{path}.work/next"):
        if fs.exists(path):
            fs.move(path, f"{path}.work/replaced-{uuid.uuid4().hex}")
        fs.move(f"{path}.work/next", path)


def overwrite_tables_by_value(
    df: DataFrame, column: str, paths: Mapping[str, str]
) -> None:
    """Split `df` into several tables in one pass. `paths` maps each `column` value to a table.

    The values must be plain words, and `column` is not stored. A table with no matching rows is
    emptied. No table is replaced until all rows are written.
    """
    spark = df.sparkSession
    first_path = next(iter(paths.values()))
    fs = Files(spark, first_path)
    staging_dir = f"{first_path}.work/dealt-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir, partitionBy=column)
    path_by_partition = {f"{column}={value}": path for value, path in paths.items()}
    staged_partitions = {
        name for name in fs.names_in(staging_dir) if name.startswith(f"{column}=")
    }
    if unmapped_partitions := staged_partitions.difference(path_by_partition):
        raise ValueError(f"no table is named for {sorted(unmapped_partitions)}")
    for partition, path in path_by_partition.items():
        if partition not in staged_partitions:
            df.drop(column).limit(0).write.parquet(f"{staging_dir}/{partition}")
        fs.make_folder(f"{path}.work")
        replace_folder(fs, path, partial(fs.move, f"{staging_dir}/{partition}"))
    fs.delete(staging_dir)


class ParquetTable:
    """A Parquet table at `path` with a unique, non-null `key`.

    The table is partitioned by `year`, which names a year or date column, and by ticker hash bucket
    if `by_filer` is set. A row must never change partitions. A DataFrame returned by `read` is only
    valid until the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        year: str | None = None,
        by_filer: bool = False,
    ) -> None:
        self.path, self.schema = path, schema
        self._spark = spark
        self._files = Files(spark, path)
        self._key = list(key)
        self._pending = f"{path}.work/pending.json"
        fields = StructType.fromDDL(schema)
        self._columns = fields.names
        self._date = year if year and fields[year].dataType == DateType() else None
        levels = ["year" if self._date else year, by_filer and _FILER_GROUP]
        self.partition_columns = list(filter(None, levels))

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        return self._scan().select(*self._columns)

    def read_for_update(self, near: DataFrame | None = None) -> DataFrame:
        """Recover any interrupted write, then read all partitions or only those `near` maps to."""
        self._recover()
        return (
            self.read()
            if near is None
            else self._read_partitions(self._partitions_of(near))
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with `df` unless it already exists."""
        self._recover()
        if not self._files.exists(self.path):
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. A failure leaves the old or new version, never a mix."""
        self._recover()
        replace_folder(
            self._files, self.path, lambda staging_dir: self.write_copy(df, staging_dir)
        )

    def write_copy(self, df: DataFrame, target_dir: str) -> None:
        """Write `df` to a new directory using this table's layout."""
        self._arranged(df).write.parquet(target_dir, partitionBy=self.partition_columns)

    def replace_year(self, year: int, df: DataFrame) -> None:
        """Overwrite only the partition for `year` with the matching rows of `df`."""
        self._recover()
        [column] = self.partition_columns
        year_df = self._with_partition(df).where(F.col(column) == year)
        self._overwrite_partitions(year_df, may_be_empty=[f"{column}={year:d}"])

    def merge(self, df: DataFrame, remove_if: str | None = None) -> DataFrame:
        """Idempotently upsert `df` by key and return its materialized rows.

        `remove_if` names a boolean column of `df`; where it is true, the key is deleted instead.
        """
        self._recover()
        changes_df = materialize(df)
        if partitions := self._partitions_of(changes_df):
            retained_df = self._read_partitions(partitions).join(
                changes_df, self._key, "left_anti"
            )
            upserts_df = (
                changes_df.where(~F.col(remove_if)) if remove_if else changes_df
            )
            merged_df = retained_df.unionByName(upserts_df.select(*self._columns))
            self._overwrite_partitions(
                merged_df, may_be_empty=partitions if remove_if else []
            )
        return changes_df

    def _scan(self) -> DataFrame:
        if not self._files.exists(self.path):
            commit_staged_folder(self._files, self.path)
        derived = [
            f"{name} int"
            for name in self.partition_columns
            if name not in self._columns
        ]
        schema = ", ".join([self.schema, *derived])
        if self._files.exists(self.path):
            return self._spark.read.schema(schema).parquet(self.path)
        return literal_table(self._spark, [], schema)

    def _folder_name(self) -> Column:
        segments = (
            F.concat_ws("=", F.lit(name), name) for name in self.partition_columns
        )
        return F.concat_ws("/", *segments)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self._date:
            df = df.withColumn("year", F.year(self._date))
        if _FILER_GROUP in self.partition_columns:
            df = df.withColumn(_FILER_GROUP, filer_group(self._spark, self.path))
        return df

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition paths of `df`. Their count is bounded by years and filer groups."""
        return (
            self._with_partition(df).agg(F.collect_set(self._folder_name())).first()[0]
        )

    def _read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        return (
            self._scan()
            .where(self._folder_name().isin(*partitions))
            .select(*self._columns)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Lay out `df` for writing: few files per partition, sorted by key for data skipping."""
        df = self._with_partition(df.select(*self._columns))
        if _FILER_GROUP in self.partition_columns:
            df = df.hint("rebalance", *self.partition_columns)
        if self.partition_columns:
            df = df.sortWithinPartitions(*self.partition_columns, *self._key)
        return df

    def _overwrite_partitions(self, df: DataFrame, may_be_empty: Sequence[str]) -> None:
        staging_name = f"staged-{uuid.uuid4().hex}"
        staging_dir = f"{self.path}.work/{staging_name}"
        self._arranged(df).write.parquet(staging_dir)
        self._files.write_text(self._pending, json.dumps([staging_name, may_be_empty]))
        self._recover()
        self._files.delete(staging_dir)

    def _recover(self) -> None:
        commit_staged_folder(self._files, self.path)
        if not (pending := self._files.read_json(self._pending)):
            return
        staging_name, may_be_empty = pending
        df = self._spark.read.schema(self.schema).parquet(
            f"{self.path}.work/{staging_name}"
        )
        writer = self._with_partition(df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", self.partition_columns)
        # Dynamic overwrite skips partitions with no incoming rows, so empty them explicitly.
        for partition in set(may_be_empty).difference(
            may_be_empty and self._partitions_of(df)
        ):
            empty_df = df.drop(*self.partition_columns).limit(0)
            empty_df.write.parquet(f"{self.path}/{partition}", "overwrite")
        self._files.write_text(self._pending, "null")
