"""Decompose gross margins into company and subsector-year fixed effects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import get_ratio_inputs, build_ratio_columns
from ledgerloom.model import COMPANY_YEAR_KEY, PEER_GROUP_KEY
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.operators.skew import join_group_values
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize


def company_and_year_effects(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Fit a two-way fixed effects model by least squares to gross margins in (0, 1].

    Unlike a yearly average, the year effect is not biased by companies entering or leaving. The fit
    is exact and non-iterative: demeaning by company removes the company effects, and leaves one
    small linear system per subsector with an unknown for each year.
    """
    margins = materialize(
        pivot_matching_company_years(facts, get_ratio_inputs(["gross_margin"]))
        .where("gross_profit > 0 AND gross_profit <= total_revenue")
        .join(companies, "ticker")
        .select(*COMPANY_YEAR_KEY, "subsector", *build_ratio_columns(["gross_margin"]))
    )
    year_effect = F.col("swing")
    company_effect = F.avg(F.col("gross_margin") - year_effect).over(
        Window.partitionBy("ticker")
    )
    joined = join_group_values(
        margins, _fit_year_effects(margins), PEER_GROUP_KEY, spread_by="ticker"
    )
    return joined.select(
        *margins.columns, (company_effect + year_effect).alias("fitted_margin")
    )


def _fit_year_effects(margins: DataFrame) -> DataFrame:
    """Estimate the fixed effect of each subsector-year.

    Spark aggregates the normal equations, so `solve_subsector` receives one row per pair of years
    regardless of subsector size. Each company weights its year pairs by 1 / its number of years.
    """
    company_window = Window.partitionBy("ticker")
    demeaned_margin = F.col("gross_margin") - F.avg("gross_margin").over(company_window)
    weight = 1 / F.size("years")
    coefficients = (
        margins.withColumn("surplus", demeaned_margin)
        .withColumn("years", F.collect_list("fiscal_year").over(company_window))
        .withColumn("other_year", F.explode("years"))
        .groupBy(*PEER_GROUP_KEY, "other_year")
        .agg(
            F.sum(weight).alias("tie"),
            F.sum(F.col("surplus") * weight).alias("surplus"),
        )
    )

    # Nested so that it is pickled by value and executors do not need to import this package.
    def solve_subsector(system: pa.Table) -> pa.Table:
        years, first_rows, year_idx = np.unique(system["fiscal_year"], True, True)
        adjacency = np.zeros((len(years), len(years)))
        adjacency[year_idx, np.searchsorted(years, system["other_year"])] = system[
            "tie"
        ]
        np.fill_diagonal(adjacency, 0)
        laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
        # Years that share companies are identified only up to a constant; any solution fits equally.
        effects = np.linalg.lstsq(
            laplacian, np.bincount(year_idx, system["surplus"]), rcond=1e-13
        )[0]
        groups = system.select(["subsector", "fiscal_year"]).take(first_rows)
        return groups.append_column("swing", pa.array(effects))

    schema = "subsector string, fiscal_year int, swing double"
    return coefficients.groupBy("subsector").applyInArrow(solve_subsector, schema)


def run_company_and_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each gross margin as a company effect plus a subsector-year effect."""
    tables = InputTables(spark, data_dir)
    return company_and_year_effects(tables.facts, tables.companies)
