"""Compare each company with its peer group using exact ranks and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import comparable_ratio, ratio
from ledgerloom.functions.metrics import (
    CORE_RATIOS,
    MARGINS,
    get_ratio_inputs,
    build_ratio_columns,
)
from ledgerloom.model import BALANCE_SHEET, COMPANY_YEAR_KEY, FACT_KEY, PEER_GROUP_KEY
from ledgerloom.operators.order_statistics import (
    group_median,
    percent_rank,
    values_at,
    with_ranks,
)
from ledgerloom.operators.reshape import (
    pivot_matching_company_years,
    pivot_all_company_years,
    unpivot_columns,
    spread,
    with_subsector,
)
from ledgerloom.operators.skew import join_group_values
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import TagMap
from ledgerloom.workspace import materialize

# Prevents floating-point error from flagging a score that is exactly on the threshold.
_TOLERANCE = 1e-10


def peer_ratios(
    facts: DataFrame, companies: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return `ticker, fiscal_year, subsector, metric, ratio` for each non-null requested ratio."""
    id_columns = [*COMPANY_YEAR_KEY, "subsector"]
    return (
        with_subsector(
            pivot_matching_company_years(facts, get_ratio_inputs(metrics)), companies
        )
        .select(*id_columns, *build_ratio_columns(metrics, comparable_ratio))
        .select(*id_columns, unpivot_columns(metrics, "metric", "ratio"))
        .where(F.isnotnull("ratio"))
    )


def peer_ranks_all_ratios(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each core ratio's percentile in the subsector and the market, ignoring nulls."""
    ratios = materialize(peer_ratios(facts, companies, CORE_RATIOS))
    percentiles = ["subsector_percentile", "market_percentile"]
    rank_scopes = F.map_from_arrays(F.lit(percentiles), F.array("subsector", F.lit("")))
    scoped_ratios = ratios.select("*", F.explode(rank_scopes).alias("contest", "field"))
    group_key = ["contest", "field", "fiscal_year", "metric"]
    return (
        with_ranks(scoped_ratios, group_key, "ratio", spread_by="ticker")
        .withColumn("percentile", percent_rank(out_of="value_count"))
        .groupBy(*COMPANY_YEAR_KEY, "metric", "subsector", "ratio")
        .agg(*spread(percentiles, "contest", "percentile"))
    )


def peer_median_excluding_self(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the leave-one-out median gross margin, so no company is benchmarked against itself.

    Excluding one value shifts the median by at most one position, so the group's three middle
    values are enough to compute it for every member.
    """
    years = with_subsector(
        pivot_all_company_years(facts, get_ratio_inputs(["gross_margin"])), companies
    )
    margins = materialize(
        years.select(
            *COMPANY_YEAR_KEY, "subsector", *build_ratio_columns(["gross_margin"])
        )
    )
    value_count = F.col("value_count")
    own_margin = F.col("gross_margin")
    midpoint = "value_count div 2"
    positions = {
        "below": f"{midpoint} - 1",
        "centre": midpoint,
        "above": f"{midpoint} + 1",
    }
    middle_values = values_at(margins, PEER_GROUP_KEY, "gross_margin", positions)
    peer_count = value_count - own_margin.isNotNull().cast("int")

    def get_peer_margin(position: Column) -> Column:
        index = (F.floor(position) - F.expr(positions["below"])).cast("int")
        current = F.get(F.array(*positions), index)
        following = F.get(F.array(*positions), index + 1)
        return F.when(own_margin <= current, following).otherwise(current)

    median = (
        get_peer_margin((peer_count - 1) / 2) + get_peer_margin(peer_count / 2)
    ) / 2
    return _with_group_stats(margins, middle_values, PEER_GROUP_KEY).select(
        *margins.columns,
        peer_count.alias("peer_count"),
        F.when(peer_count > 0, median).alias("peer_median"),
    )


def _with_group_stats(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group `stats`, which must include `row_count`, onto each row."""
    stats = materialize(stats)
    return join_group_values(
        rows, stats, keys, "ticker", size="row_count", shuffle=True
    )


def with_median_and_mad(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the group's `peer_median` and `peer_mad` (median absolute deviation)."""
    rows = materialize(rows)
    with_median = _with_group_stats(
        rows, group_median(rows, keys, value, "peer_median"), keys
    )
    deviations = with_median.withColumn(
        "distance", F.abs(F.col(value) - F.col("peer_median"))
    )
    mad_stats = group_median(deviations, [*keys, "peer_median"], "distance", "peer_mad")
    return _with_group_stats(rows, mad_stats, keys)


def peer_outliers(
    facts: DataFrame, companies: DataFrame, limit: float = 5.0
) -> DataFrame:
    """Return margins more than `limit` median absolute deviations from the peer group median."""
    margins = peer_ratios(facts, companies, MARGINS).withColumnRenamed(
        "ratio", "margin"
    )
    score = F.try_divide(F.col("margin") - F.col("peer_median"), "peer_mad").alias(
        "score"
    )
    return (
        with_median_and_mad(margins, [*PEER_GROUP_KEY, "metric"], "margin")
        .select(
            *COMPANY_YEAR_KEY,
            "metric",
            "subsector",
            "margin",
            "peer_median",
            "peer_mad",
            score,
        )
        .where(F.abs("score") > limit + _TOLERANCE)
    )


def common_size_statements(
    facts: DataFrame, companies: DataFrame, tag_map: TagMap
) -> DataFrame:
    """Divide each amount by revenue (assets for balance sheet items) and add the peer median."""
    line_items = tag_map.where(lambda item: item.name != "diluted_eps").dimension(
        facts.sparkSession
    )
    # Drop unmapped line items first, so the tag map bounds the row count per company-year.
    mapped = facts.where(
        F.col("line_item").isin(*tag_map.names, "total_assets", "total_revenue")
    )
    denominators = {
        name: F.max(F.when(F.col("line_item") == name, F.col("value"))).over(
            Window.partitionBy(*COMPANY_YEAR_KEY)
        )
        for name in ("total_assets", "total_revenue")
    }
    is_balance_sheet = F.col("statement_type") == BALANCE_SHEET
    denominator = F.when(is_balance_sheet, F.col("total_assets")).otherwise(
        F.col("total_revenue")
    )
    shares = materialize(
        mapped.join(companies, "ticker")
        .withColumns(denominators)
        .join(F.broadcast(line_items), "line_item")
        .select(
            *FACT_KEY,
            "statement_type",
            "subsector",
            ratio("value", denominator).alias("share"),
        )
    )
    group_key = [*PEER_GROUP_KEY, "line_item"]
    medians = group_median(shares, group_key, "share", "peer_median_share")
    with_median = join_group_values(shares, medians, group_key, spread_by="ticker")
    return with_median.select(*FACT_KEY, "statement_type", "share", "peer_median_share")


def run_peer_ranks_all_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every company on all eight core ratios."""
    tables = InputTables(spark, data_dir)
    return peer_ranks_all_ratios(tables.facts, tables.companies)


def run_peer_median_excluding_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's gross margin with the median of the others in its subsector."""
    tables = InputTables(spark, data_dir)
    return peer_median_excluding_self(tables.facts, tables.companies)


def run_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier margins in each subsector as likely errors or exceptional companies."""
    tables = InputTables(spark, data_dir)
    return peer_outliers(tables.facts, tables.companies)


def run_common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build common-size statements so that companies of any size can be compared."""
    tables = InputTables(spark, data_dir)
    return common_size_statements(tables.facts, tables.companies, tables.tag_map)
