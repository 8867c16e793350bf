"""Classify a fact's provenance by its `source_tag`: a filing tag, a formula or missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "MISSING"
COMPUTED_PREFIX = "COMPUTED:"


def is_missing() -> Column:
    return F.col("source_tag") == MISSING


def is_computed() -> Column:
    return F.col("source_tag").startswith(COMPUTED_PREFIX)


def is_direct() -> Column:
    return ~(is_missing() | is_computed())


def provenance() -> Column:
    """Classify a fact as `missing`, `computed` or `direct`."""
    return (
        F.when(is_missing(), "missing")
        .when(is_computed(), "computed")
        .otherwise("direct")
    )
