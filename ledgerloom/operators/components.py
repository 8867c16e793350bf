"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes takes about log n iterations, and the edges of a high-degree node are only aggregated,
never collected in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import with_group_aggregates
from ledgerloom.workspace import materialize_as_table, new_scratch_path


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each `node` connected to another with `component`, its component's smallest node."""
    scratch_dir = new_scratch_path(input_edges.sparkSession, "components")
    # Orient every edge from its larger endpoint, `node`, to its smaller endpoint, `other`.
    edges = input_edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    for iteration in itertools.count():
        edges = materialize_as_table(edges.distinct(), f"{scratch_dir}/{iteration}")
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    roots = edges.select("other").distinct().select("other", "other")
    return edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], [F.min("other").alias("lowest")], "other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select("other", F.least("node", "lowest")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges).select(source_node, "lowest").toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    is_inner = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .where("inner")
        .isEmpty()
    )
