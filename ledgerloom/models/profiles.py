"""Data-driven peer analysis on four financial ratios: nearest neighbours, k-means and PCA."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip
from ledgerloom.functions.metrics import get_ratio_inputs, build_ratio_columns
from ledgerloom.model import COMPANY_YEAR_KEY
from ledgerloom.operators.neighbours import nearest_neighbours
from ledgerloom.operators.reshape import pivot_matching_company_years
from ledgerloom.sources.literals import literal_table
from ledgerloom.sources.tables import InputTables
from ledgerloom.workspace import materialize

PROFILE_RATIOS = ["gross_margin", "net_margin", "cash_flow_margin", "equity_ratio"]

_COMPONENT_SCHEMA = "component int, metric string, loading double, component_variance double, variance_share double"


def ratio_profiles(facts: DataFrame) -> DataFrame:
    """Return company-years with positive revenue and assets and all ratios, clipped to [-1, 1]."""
    items = get_ratio_inputs(PROFILE_RATIOS)
    return (
        pivot_matching_company_years(facts, items)
        .dropna(subset=items)
        .where("total_revenue > 0 AND total_assets > 0")
        .select(*COMPANY_YEAR_KEY, *build_ratio_columns(PROFILE_RATIOS))
        .withColumns({name: clip(F.col(name), -1.0, 1.0) for name in PROFILE_RATIOS})
    )


def nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each profile's `k` nearest neighbours in the same year, regardless of subsector."""
    neighbours = nearest_neighbours(
        materialize(profiles), "fiscal_year", "ticker", PROFILE_RATIOS, k
    )
    peers = neighbours.select(*COMPANY_YEAR_KEY, "rank", "neighbour", "distance")
    return peers.withColumnsRenamed({"rank": "peer_rank", "neighbour": "peer_ticker"})


def cluster_peer_groups(
    profiles: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster profiles across all years with k-means, adding each one's distance to its centroid."""
    points = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*PROFILE_RATIOS))
    )
    if points.isEmpty():
        return points.selectExpr(*COMPANY_YEAR_KEY, "0 AS cluster_id", "0D AS distance")
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=2e-3, predictionCol="cluster_id"
    )
    assigned = k_means.fit(points).transform(points)
    means = [F.avg(name).alias(f"mean_{name}") for name in PROFILE_RATIOS]
    centroids = assigned.groupBy("cluster_id").agg(*means)
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in PROFILE_RATIOS)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    members = assigned.join(F.broadcast(centroids), "cluster_id")
    return members.select(*COMPANY_YEAR_KEY, "cluster_id", distance.alias("distance"))


def compute_principal_components(profiles: DataFrame) -> DataFrame:
    """Compute principal components, each signed so that its largest-magnitude loading is positive.

    Spark aggregates the covariance matrix, which is decomposed on the driver. Returns no rows if
    there are too few distinct profiles to span all four dimensions.
    """
    profiles = materialize(profiles)
    num_features = len(PROFILE_RATIOS)
    rows = []
    if (
        profiles.select(*PROFILE_RATIOS).distinct().limit(num_features + 1).count()
        > num_features
    ):
        covariances = profiles.agg(
            *[F.covar_samp(*pair) for pair in product(PROFILE_RATIOS, repeat=2)]
        )
        variances, vectors = np.linalg.eigh(
            np.reshape(covariances.first(), (num_features, num_features))
        )
        variances = variances.clip(min=0)
        for component, (variance, vector) in enumerate(
            zip(variances[::-1], vectors.T[::-1]), start=1
        ):
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            variance_ratio = variance / variances.sum()
            rows += [
                (component, *loading, variance, variance_ratio)
                for loading in zip(PROFILE_RATIOS, loadings)
            ]
    return literal_table(profiles.sparkSession, rows, _COMPONENT_SCHEMA)


def run_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five most similar companies by ratios."""
    return nearest_peers(ratio_profiles(InputTables(spark, data_dir).facts))


def run_cluster_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into peer groups by their ratios instead of manually assigned subsectors."""
    return cluster_peer_groups(ratio_profiles(InputTables(spark, data_dir).facts))


def run_ratio_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run principal component analysis on the companies' ratios."""
    return compute_principal_components(
        ratio_profiles(InputTables(spark, data_dir).facts)
    )
