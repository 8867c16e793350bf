"""Compare margins with the peer group: a subsector in one fiscal year, including the company."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.arithmetic import round_sql
from ledgerloom.functions.metrics import MARGINS, STANDARD_METRICS, Metrics
from ledgerloom.model import PEER_GROUP_KEY
from ledgerloom.operators.order_statistics import Ordering

REPORT_ID_COLUMNS = ["ticker", "company_name", "subsector", "fiscal_year"]

# Both margins are unpivoted into (`metric`, `margin`) rows so they can be sorted in one pass.
_MARGIN_ORDERING = Ordering([*PEER_GROUP_KEY, "metric"], "margin", spread_by=["ticker"])
_MEDIAN_POSITIONS = {"low": "(value_count - 1) div 2", "high": "value_count div 2"}


def select_list(columns: dict[str, str]) -> str:
    return ",\n".join(f"{expr} AS {name}" for name, expr in columns.items())


def medians_query(margins: str, metrics: Metrics) -> str:
    """Build SQL for each peer group's exact median margins and its size, counting null margins."""
    # Decimal addition loses the last digit of scale, so a margin could exceed its own median.
    double_median = metrics.sql("median", low="double(low)", high="double(high)")
    median_expr = (
        f"if(low = high, double({double_median}), double({_median_sql(metrics)}))"
    )
    median_columns = ", ".join(f"median_{name}" for name in MARGINS)
    return f"""
        {_with_medians(margins, median_expr)}
        SELECT subsector, fiscal_year, {median_columns}, subsector_company_count
        FROM medians"""


def comparison_query(margins: str, metrics: Metrics, *extra_columns: str) -> str:
    """Build SQL for each company-year's margins, peer medians and gross margin percentile, rounded.

    The margins must be decimals, so that midpoints and ties are exact. A company with a null gross
    margin gets a null percentile, but still counts in its peers' denominator. In a single-company
    group, the median is that company's margin.
    """
    percentile_args = {
        "smaller": _MARGIN_ORDERING.smaller(),
        "members": "subsector_company_count",
    }
    ratios = {
        "gross_margin": "margin",
        "subsector_median_gross_margin": "median_gross_margin",
        "gross_margin_variance_vs_subsector": "margin - median_gross_margin",
        "gross_margin_percentile_in_subsector": metrics.sql(
            "percentile", **percentile_args
        ),
        "net_margin": "net_margin",
        "subsector_median_net_margin": "median_net_margin",
    }
    rounded_columns = select_list(
        {name: round_sql(expr) for name, expr in ratios.items()}
    )
    return f"""
        {_with_medians(margins, _median_sql(metrics), "company_name", "net_margin")}, informed AS (
            SELECT * FROM pieces JOIN medians USING (subsector, fiscal_year)
            WHERE metric = 'gross_margin'
        )
        SELECT {", ".join([*REPORT_ID_COLUMNS, rounded_columns, *extra_columns])}
        FROM {_MARGIN_ORDERING.rows_with("informed")}"""


def subsector_medians(margins: DataFrame) -> DataFrame:
    """Run `medians_query` on a DataFrame with `ticker`, the peer group key and both margins."""
    return margins.sparkSession.sql(
        medians_query("{margins}", STANDARD_METRICS), margins=margins
    )


def _median_sql(metrics: Metrics) -> str:
    return metrics.sql("median", low="low", high="high")


def _with_medians(margins: str, median_expr: str, *passthrough_columns: str) -> str:
    stack_args = ", ".join(f"'{name}', {name}" for name in MARGINS)
    medians = {
        f"median_{n}": f"max({median_expr}) FILTER (WHERE metric = '{n}')"
        for n in MARGINS
    }
    return f"""
        WITH observations AS (
            SELECT {", ".join(["ticker", *PEER_GROUP_KEY, *passthrough_columns])},
                stack({len(MARGINS)}, {stack_args}) AS (metric, margin)
            FROM {margins}
        ), {_MARGIN_ORDERING.subqueries("observations")}, medians AS (
            SELECT subsector, fiscal_year, max(row_count) AS subsector_company_count,
                {select_list(medians)}
            FROM ({_MARGIN_ORDERING.values_at(_MEDIAN_POSITIONS)}
            )
            GROUP BY ALL
        )"""
