"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.joins import join_aggregate
from pricelake.storage.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to the smallest id in its connected component, as `root`.

    `pairs_df` holds undirected edges in the same two columns. The root of a component has no output
    row. The large-star and small-star steps of Kiveris et al. (2014) alternate until the graph is a
    star forest. Each step is a per-node minimum and a join, so a high-degree node's edges are never
    collected in one task. Each iteration is materialized to shared storage.
    """
    edges_df = pairs_df.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    joined_df = join_aggregate(
        edges_df, _find_min_neighbours(edges_df, "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_aggregate(edges_df, _find_min_neighbours(edges_df, "node"), "node")
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, hangs)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees_df.filter(F.col("hangs") & (F.col("edges") > 1)).count() == 0


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair, updating `roots` in place to each component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
