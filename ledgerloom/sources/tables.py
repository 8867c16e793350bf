"""Readers for job input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model import FACT_KEY
from ledgerloom.sources.csv_files import LOSSLESS_CSV
from ledgerloom.sources.document_files import read_company_files
from ledgerloom.sources.files import Files
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.star import Warehouse
from ledgerloom.tag_map import STANDARD_TAG_MAP, TagMap


@dataclass(frozen=True)
class InputTables:
    """Input tables under `folder`, each stored as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def roster(self) -> DataFrame:
        """The manually maintained list of companies to process, from `roster.csv` if present."""
        if self._has("roster.csv"):
            reader = self.spark.read.options(
                **LOSSLESS_CSV, mode="FAILFAST", enforceSchema=False
            )
            return reader.csv(f"{self.folder}/roster.csv", SCHEMAS["roster"])
        return self.read("roster")

    @cached_property
    def tag_map(self) -> TagMap:
        """The tag map in the input directory, falling back to the standard tag map."""
        if self._has("tag_map.parquet"):
            return TagMap.from_table(self.read("tag_map"))
        return STANDARD_TAG_MAP

    @property
    def landings(self) -> DataFrame:
        """One row per landed file, from `raw_documents` if present, otherwise from `raw/`."""
        if self._has("raw_documents.parquet"):
            return self.read("raw_documents")
        return read_company_files(self.spark, f"{self.folder}/raw")

    @property
    def datapoints(self) -> DataFrame:
        """The flattened feed of all filed figures."""
        return self.read("datapoints")

    @property
    def statement_rows(self) -> DataFrame:
        """Statement file rows to be loaded, as unparsed strings."""
        return self.read("statement_rows")

    @property
    def companies(self) -> DataFrame:
        return (
            self._warehouse.companies.read()
            if self._warehouse
            else self.read("dim_company")
        )

    @property
    def facts(self) -> DataFrame:
        return (
            self._warehouse.facts.read()
            if self._warehouse
            else self.read("fact_financials")
        )

    @property
    def reported_tables(self) -> dict[str, ParquetTable]:
        """The tables backing the companies and facts, keyed by name for catalog registration."""
        if self._warehouse:
            return self._warehouse.tables
        return {
            name: ParquetTable(
                self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name], key
            )
            for name, key in {
                "dim_company": ["ticker"],
                "fact_financials": FACT_KEY,
            }.items()
        }

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        """The warehouse from a previous load, if any, so its output can feed downstream jobs."""
        has_warehouse = self._has("warehouse") or self._has("warehouse.work/next")
        is_load_output = has_warehouse and not self._has("fact_financials.parquet")
        return Warehouse(self.spark, self.folder) if is_load_output else None

    def _has(self, name: str) -> bool:
        return Files(self.spark, self.folder).exists(f"{self.folder}/{name}")
