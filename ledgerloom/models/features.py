"""Shared ML helpers for feature vector assembly and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def build_feature_vector(columns: Sequence[str]) -> Column:
    """Assemble `columns` into `features`, imputing nulls with 0 and adding missing indicators.

    This lets a linear model learn the effect of each missing value without dropping rows.
    """
    values = [F.coalesce(name, F.lit(0.0)) for name in columns]
    missing_indicators = [F.isnull(name).cast("double") for name in columns]
    return array_to_vector(F.array(*values, *missing_indicators)).alias("features")


def save_and_reload_model(model: Model, output_dir: str, name: str) -> Model:
    """Save a fitted model and reload it, so that scoring uses exactly the persisted model.

    Reloading also drops the training summary, which cannot always be serialized to executors.
    """
    path = f"{output_dir}/models/{name}"
    model.write().overwrite().save(path)
    return type(model).load(path)
