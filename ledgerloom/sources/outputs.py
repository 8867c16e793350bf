"""Writers for job side outputs: quarantined rows and run summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame, output_dir: str, name: str, read_in: SparkSession | None = None
) -> DataFrame:
    """Overwrite the Parquet table `name` with `df` and read it back."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite")
    return (read_in or df.sparkSession).read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write `df` with `write_fn` and return the observed row count, avoiding a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return observation.get["rows"]


def quarantine(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `df` to `quarantine/<name>` for manual review and read it back."""
    return write_table(df, output_dir, f"quarantine/{name}")


def write_summary(summary: DataFrame, output_dir: str, name: str) -> None:
    """Write a run summary as JSON, overwriting the previous one."""
    summary.write.json(f"{output_dir}/{name}", mode="overwrite", ignoreNullFields=False)
