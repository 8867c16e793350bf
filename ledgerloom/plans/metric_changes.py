"""Impact analysis: find every published value that new metric definitions would change."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.metrics import STANDARD_METRICS, Metrics
from ledgerloom.reports.statements import REPORTS, VIEWS
from ledgerloom.sources.outputs import write_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.warehouse.lasting_names import LastingNames
from ledgerloom.workspace import new_scratch_path, run_concurrently

TRIAL_NAMESPACE = "metric_trial"
# Derive gross margin from cost of revenue, and treat a narrowing loss as positive growth.
ALTERNATIVE_METRICS = STANDARD_METRICS.changed(
    gross_margin="try_divide(total_revenue - cost_of_revenue, total_revenue)",
    growth="try_divide(value - prior, abs(prior))",
)


def diff_figures(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the values that differ by more than `tolerance` or are null on only one side.

    `entity` holds the ticker, or the subsector if the inputs have no ticker column.
    """
    join_keys = ["ticker" if "ticker" in old_df.columns else "subsector", "fiscal_year"]
    value_columns = [
        name for name, dtype in old_df.drop(*join_keys).dtypes if dtype != "string"
    ]

    def pair_values(name: str) -> Column:
        values = (
            F.expr(f"double({side}.{name}) AS {side}_value") for side in ("old", "new")
        )
        return F.struct(F.lit(name).alias("column_name"), *values)

    unpivoted = (
        old_df.alias("old")
        .join(new_df.alias("new"), join_keys, "full")
        .select(
            F.col(join_keys[0]).alias("entity"),
            "fiscal_year",
            F.inline(F.array(*map(pair_values, value_columns))),
        )
    )
    exceeds_tolerance = F.abs(F.col("new_value") - F.col("old_value")) > tolerance
    return unpivoted.where(
        exceeds_tolerance | (F.isnull("old_value") != F.isnull("new_value"))
    )


def metric_change_impact(publisher: LastingNames, new_metrics: Metrics) -> DataFrame:
    """Compare all views and reports over the publisher's tables before and after `new_metrics`.

    Each version is published, then read by name from a separate session. Returns the changed
    values, labeled with their `object_name`.
    """
    object_names = [*VIEWS, *REPORTS]

    def publish_and_snapshot(
        version_publisher: LastingNames, label: str
    ) -> list[DataFrame]:
        version_publisher.publish_views(object_names)
        reader_session = publisher.spark.newSession()

        def materialize(name: str) -> DataFrame:
            df = reader_session.table(f"{publisher.views}.{name}")
            return write_table(
                df, publisher.output_dir, f"{label}/{name}", read_in=publisher.spark
            )

        return run_concurrently(
            reader_session, *(partial(materialize, name) for name in object_names)
        )

    before = publish_and_snapshot(publisher, "before")
    after = publish_and_snapshot(replace(publisher, metrics=new_metrics), "after")
    diffs = (
        diff_figures(old_df, new_df).select(F.lit(name).alias("object_name"), "*")
        for name, old_df, new_df in zip(object_names, before, after)
    )
    return reduce(DataFrame.union, diffs)


def run_metric_change_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics: Metrics = ALTERNATIVE_METRICS,
) -> DataFrame:
    """List every view and report value that would change under the given metric definitions.

    The comparison runs in a separate namespace, so the warehouse's views are unaffected.
    """
    output_dir = output_dir or new_scratch_path(spark, "metric-trial")
    publisher = LastingNames(
        spark, output_dir, tables=TRIAL_NAMESPACE, views=TRIAL_NAMESPACE
    )
    publisher.publish_tables(InputTables(spark, data_dir).reported_tables)
    return metric_change_impact(publisher, metrics)
