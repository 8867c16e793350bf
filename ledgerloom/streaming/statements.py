"""Load statement files as they arrive and incrementally update the subsector medians."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.metrics import MARGINS, get_ratio_inputs, build_ratio_columns
from ledgerloom.model import COMPANY_YEAR_KEY, FACT_KEY, PEER_GROUP_KEY
from ledgerloom.operators.narrowing import filter_by_keys
from ledgerloom.operators.reshape import pivot_all_company_years
from ledgerloom.operators.selection import last_per_group
from ledgerloom.reports.margins import subsector_medians
from ledgerloom.sources.parquet_table import ParquetTable
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sinks import BatchLog, for_each_batch
from ledgerloom.tag_map import TagMap
from ledgerloom.warehouse.admission import cast_to_facts, check_statement_rows
from ledgerloom.warehouse.constraints import blanks_as_null
from ledgerloom.workspace import cached, materialize, new_scratch_path

_PEER_MEMBER_KEY = [*PEER_GROUP_KEY, "ticker"]
_MARGINS_SCHEMA = "subsector string, fiscal_year int, ticker string, gross_margin double, net_margin double"
_MEDIANS_SCHEMA = (
    "subsector string, fiscal_year int, median_gross_margin double, median_net_margin double, "
    "subsector_company_count bigint"
)


class StreamingFactLoader:
    """Upserts statement rows into a fact table, keeping the highest `row_id` for each key.

    Rows may arrive in any order. Each fact stores its source `row_id`, which is null for facts
    from the initial load. Margins are persisted too, so a batch pivots only the affected
    company-years and recomputes medians only for their peer groups. A company's subsector is
    assumed not to change for the lifetime of the tables.
    """

    def __init__(self, companies: DataFrame, tag_map: TagMap, output_dir: str) -> None:
        spark = companies.sparkSession
        fact_schema = f"{SCHEMAS['fact_financials']}, row_id bigint"
        yearly_table = partial(ParquetTable, spark, year="fiscal_year")
        self.facts = yearly_table(
            f"{output_dir}/facts", fact_schema, FACT_KEY, by_filer=True
        )
        self.margins = yearly_table(
            f"{output_dir}/margins", _MARGINS_SCHEMA, _PEER_MEMBER_KEY, by_filer=True
        )
        self.medians = yearly_table(
            f"{output_dir}/medians", _MEDIANS_SCHEMA, PEER_GROUP_KEY
        )
        self.rejected = BatchLog(
            spark,
            f"{output_dir}/quarantine/rows",
            f"{SCHEMAS['statement_rows']}, reason string",
        )
        self._companies = companies
        self._tag_map = tag_map
        self._output_dir = output_dir

    def start_from(self, facts: DataFrame) -> None:
        """Initialize the tables from `facts`, unless an earlier run already did."""
        initial_facts = facts.withColumn("row_id", F.lit(None).cast("bigint"))
        self.facts.start_from(initial_facts)
        self.margins.start_from(self._margins_of(self.facts.read()))
        self.medians.start_from(subsector_medians(self.margins.read()))

    def writer(self, statement_rows: DataFrame) -> DataStreamWriter:
        return for_each_batch(statement_rows, self._store, self._output_dir)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            check_statement_rows(batch_df, self._companies, self._tag_map)
        ) as validated:
            self.rejected.append(validated.where(F.isnotnull("reason")), batch_id)
            valid_facts = cast_to_facts(validated.where(F.isnull("reason")))
            affected_keys = materialize(
                valid_facts.select(*COMPANY_YEAR_KEY).distinct()
            )
            existing = materialize(self._stored_facts(affected_keys))
            changes = self._upsert_facts(valid_facts, existing)
        facts = existing.join(changes, FACT_KEY, "left_anti").unionByName(changes)
        peer_groups = (
            self.margins.merge(self._margins_of(facts))
            .select(*PEER_GROUP_KEY)
            .distinct()
        )
        # Valid years are in 2000..2100, which bounds the size of the collected list.
        year_filter = F.col("fiscal_year").isin(
            affected_keys.agg(F.collect_set("fiscal_year")).first()[0]
        )
        peer_margins = materialize(
            filter_by_keys(self.margins.read().where(year_filter), peer_groups)
        )
        self.medians.merge(subsector_medians(peer_margins))

    def _stored_facts(self, company_years: DataFrame) -> DataFrame:
        """Read the facts for `company_years` that have a `row_id` to compare or feed a margin."""
        is_relevant = F.isnotnull("row_id") | F.col("line_item").isin(
            *get_ratio_inputs(MARGINS)
        )
        facts = self.facts.read_for_update(near=company_years).where(is_relevant)
        return filter_by_keys(facts.drop("source_tag"), company_years)

    def _upsert_facts(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Upsert facts with a new key or higher `row_id`; return them with `existing`'s columns."""
        latest = last_per_group(
            incoming, FACT_KEY, ["row_id"], ["value", "source_tag", "row_id"]
        )
        existing_row_ids = existing.where(F.isnotnull("row_id")).select(
            *FACT_KEY, F.col("row_id").alias("rival")
        )
        is_newer = F.isnull("rival") | (F.col("row_id") > F.col("rival"))
        upserts = latest.join(existing_row_ids, FACT_KEY, "left").where(is_newer)
        return self.facts.merge(upserts).select(*existing.columns)

    def _margins_of(self, facts: DataFrame) -> DataFrame:
        """Compute margins. `facts` must include all margin inputs for its company-years."""
        pivoted = pivot_all_company_years(facts, get_ratio_inputs(MARGINS)).join(
            self._companies, "ticker"
        )
        return pivoted.select(*PEER_GROUP_KEY, "ticker", *build_ratio_columns(MARGINS))


def run_stream_load_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the statement rows as CSV files into a copy of the facts; return the final medians."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stream")
    loader = StreamingFactLoader(tables.companies, tables.tag_map, output_dir)
    loader.start_from(tables.facts)
    replay(
        blanks_as_null(tables.statement_rows),
        loader.writer,
        output_dir,
        file_format="csv",
    )
    return loader.medians.read()
