"""Outlier-robust peer averages using iterative sigma clipping."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.model import PEER_GROUP_KEY
from ledgerloom.operators.skew import join_group_values
from ledgerloom.peers.standing import peer_ratios
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize_as_table, new_scratch_path

# Prevents floating-point error from removing a margin that is exactly on the threshold.
_TOLERANCE = 1e-12


def clipped_peer_benchmarks(
    facts: DataFrame, companies: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Summarize each peer group's net margins after sigma clipping to convergence.

    A group's remaining values are always defined by an interval, so each iteration writes only one
    row per group and never rewrites the margins. Converged groups are skipped in later iterations.
    """
    scratch_dir = new_scratch_path(facts.sparkSession, "clipping")
    margins = peer_ratios(facts, companies, ["net_margin"])
    margins = materialize_as_table(margins, f"{scratch_dir}/margins")
    mean = F.avg("ratio")
    low = F.min("ratio")
    high = F.max("ratio")
    max_deviation = F.when(low < high, F.stddev_samp("ratio") * (sigmas + _TOLERANCE))
    aggregates = [
        F.count("*").alias("kept"),
        mean.alias("mean_net_margin"),
        low.alias("min_net_margin"),
        high.alias("max_net_margin"),
        F.greatest(low, mean - max_deviation).alias("floor"),
        F.least(high, mean + max_deviation).alias("ceiling"),
    ]
    remaining, summaries = margins, []
    for step in itertools.count():
        summary = remaining.groupBy(*PEER_GROUP_KEY).agg(
            F.lit(step).alias("rounds"), *aggregates
        )
        summaries.append(materialize_as_table(summary, f"{scratch_dir}/{step}"))
        unconverged = summaries[-1].where(
            "min_net_margin < floor OR max_net_margin > ceiling"
        )
        if unconverged.isEmpty():
            break
        bounds = unconverged.select(*PEER_GROUP_KEY, "floor", "ceiling")
        with_bounds = join_group_values(
            margins, bounds, PEER_GROUP_KEY, "ticker", "inner"
        )
        remaining = with_bounds.where("ratio BETWEEN floor AND ceiling")
    stats = F.struct(
        "kept", "rounds", "mean_net_margin", "min_net_margin", "max_net_margin"
    )
    return (
        reduce(DataFrame.union, summaries)
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            F.max("kept").alias("companies"), F.max_by(stats, "rounds").alias("outcome")
        )
        .select(*PEER_GROUP_KEY, "companies", "outcome.*")
    )


def run_clipped_peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each subsector's net margin after removing outliers until none remain."""
    tables = InputTables(spark, data_dir)
    return clipped_peer_benchmarks(tables.facts, tables.companies)
