"""Local and distributed connected components."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each non-root node to its component's minimum, given edges with ``root < node``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected components in MapReduce
    and beyond", 2014). The edge count never grows, and a chain converges in a logarithmic number
    of steps. A node's neighbours are only aggregated and joined, never collected into a list.
    """

    def get_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        min_df = df.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("least")
        )
        return materialize(min_df)

    edges = materialize(edges.distinct())
    while not _is_forest_of_stars(edges):
        joined_df = edges.join(get_min_neighbours(edges, "root"), "root", "left")
        edges = joined_df.select("node", coalesce("least", "root").alias("root"))
        joined_df = edges.join(get_min_neighbours(edges, "node"), "node")
        node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        edges = materialize(
            joined_df.select(node.alias("node"), col("least").alias("root")).distinct()
        )
    return edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.where("is_leaf = 1 and n > 1").count() == 0
