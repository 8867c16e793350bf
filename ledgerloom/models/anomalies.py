"""Compute statement-level anomaly scores to prioritize manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.model import COMPANY_YEAR_KEY, PEER_GROUP_KEY
from ledgerloom.operators.order_statistics import descending_rank, with_ranks
from ledgerloom.operators.reshape import pivot_matching_company_years, with_subsector
from ledgerloom.operators.skew import join_group_values, estimate_num_partitions
from ledgerloom.sources.tables import InputTables
from ledgerloom.tag_map import STANDARD_ITEMS
from ledgerloom.workspace import materialize

OVERALL_SIZE = "overall_size"

_AMOUNT_ITEMS = [item for item in STANDARD_ITEMS if item != "diluted_eps"]
_MEASURES = [*_AMOUNT_ITEMS, OVERALL_SIZE]

_MIN_OTHER_YEARS = 2
_MIN_PEERS = 4
# Standard deviation floor, so a near-constant history cannot inflate a small change's z-score.
_MIN_STDDEV = 0.1


def statement_anomaly_scores(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Score each company-year that has figures and rank it within its year (1 is most anomalous).

    `history_score` and `peer_score` are the root mean square of the statement's z-scores against
    the company's other years and against its subsector peers; each is null if there are too few
    observations. `anomaly_score` is their mean, and `most_unusual_item` is the measure with the
    largest absolute z-score.
    """
    statements = materialize(
        with_subsector(_aggregate_statements(facts), companies, "left")
    )
    peer_stats = materialize(_peer_moments(statements))
    joined = join_group_values(
        statements, peer_stats, PEER_GROUP_KEY, spread_by="ticker", shuffle=True
    )
    moments = _moment_aggregates()
    history_window = Window.partitionBy("ticker", "measure")
    peer_moments = F.col("moments")[F.col("measure")]
    history_z = _leave_one_out_z_score(
        *[m.over(history_window) for m in moments.values()], _MIN_OTHER_YEARS
    )
    peer_z = _leave_one_out_z_score(
        *[peer_moments[name] for name in moments], _MIN_PEERS
    )
    z_scores = (
        _compute_measures(joined)
        .select(
            *COMPANY_YEAR_KEY, "subsector", "measure", "reading", peer_z.alias("peer_z")
        )
        .repartition(
            estimate_num_partitions(statements, statements.count() * len(_MEASURES)),
            "ticker",
        )
        .withColumn("history_z", history_z)
    )
    scores = materialize(
        z_scores.groupBy(*COMPANY_YEAR_KEY, "subsector").agg(*_scores())
    )
    ranked = with_ranks(scores, ["fiscal_year"], "anomaly_score", spread_by="ticker")
    return ranked.select(*scores.columns, descending_rank().alias("rank_in_year"))


def _aggregate_statements(facts: DataFrame) -> DataFrame:
    """Return each company-year's `amounts` and `size`, the upper median of nonzero magnitudes."""
    amounts = F.array(*_AMOUNT_ITEMS).cast("array<double>").alias("amounts")
    magnitudes = F.sort_array(
        F.filter(F.transform("amounts", F.abs), lambda amount: amount > 0)
    )
    median = F.get(magnitudes, F.shiftright(F.size(magnitudes), 1))
    wide = pivot_matching_company_years(facts, _AMOUNT_ITEMS).select(
        *COMPANY_YEAR_KEY, amounts
    )
    return wide.withColumn("size", median)


def _compute_measures(statements: DataFrame) -> DataFrame:
    """Explode to one `reading` per `measure`: signed log1p of each amount / size, and log size.

    A unit error in one figure shifts its own reading; a statement-wide unit error shifts the size.
    """
    amount, size = F.col("amount"), F.col("size")
    scaled_amount = F.signum(amount) * F.log1p(
        F.abs(amount) / F.coalesce(size, F.lit(1.0))
    )
    value = F.when(F.col("measure") < len(_AMOUNT_ITEMS), scaled_amount).otherwise(
        F.log(size)
    )
    exploded = F.posexplode(F.array_append("amounts", size)).alias("measure", "amount")
    return (
        statements.select("*", exploded)
        .where(amount.isNotNull())
        .withColumn("reading", value)
    )


def _moment_aggregates() -> dict[str, Column]:
    value = F.col("reading")
    return {"n": F.count(value), "total": F.sum(value), "squares": F.sum(value**2)}


def _peer_moments(statements: DataFrame) -> DataFrame:
    """Build one map of `moments` by measure per peer group, so each statement needs one lookup."""
    moments = F.struct(
        *[moment.alias(name) for name, moment in _moment_aggregates().items()]
    )
    by_measure = F.map_from_entries(F.collect_list(F.struct("measure", "moments")))
    return (
        _compute_measures(statements)
        .groupBy(*PEER_GROUP_KEY, "measure")
        .agg(moments.alias("moments"))
        .groupBy(*PEER_GROUP_KEY)
        .agg(by_measure.alias("moments"))
    )


def _leave_one_out_z_score(
    count: Column, total: Column, squares: Column, min_others: int
) -> Column:
    """Compute the leave-one-out z-score of `reading`, so an outlier cannot mask itself."""
    value, num_others = F.col("reading"), count - 1
    mean = (total - value) / num_others
    variance = (squares - value**2 - num_others * mean**2) / (num_others - 1)
    stddev = F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)))
    return F.when(num_others >= min_others, (value - mean) / stddev)


def _scores() -> list[Column]:
    history_score, peer_score = (
        F.sqrt(F.avg(F.col(name) ** 2)) for name in ("history_z", "peer_z")
    )
    max_abs_z = F.nullif(F.greatest(F.abs("history_z"), F.abs("peer_z")), F.lit(0.0))
    return [
        history_score.alias("history_score"),
        peer_score.alias("peer_score"),
        F.coalesce(
            (history_score + peer_score) / 2, history_score, peer_score, F.lit(0.0)
        ).alias("anomaly_score"),
        F.get(F.lit(_MEASURES), F.max_by("measure", max_abs_z)).alias(
            "most_unusual_item"
        ),
    ]


def run_statement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company-year against the company's history and its peers."""
    tables = InputTables(spark, data_dir)
    return statement_anomaly_scores(tables.facts, tables.companies)
