"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cartilha.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from cartilha.runtime import materialize_as_parquet


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component. Nodes are numbered from 0."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def find_connected_components(
    edges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has the same two columns and is undirected. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in a few passes even on long chains. Each pass is materialized.
    """
    larger = greatest("node", "root").alias("node")
    smaller = least("node", "root").alias("root")
    edges = materialize_as_parquet(
        edges.filter(col("node") != col("root")).select(larger, smaller).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = materialize_as_parquet(_large_star(edges, max_broadcast_rows))
        edges = materialize_as_parquet(_small_star(edges, max_broadcast_rows))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots_df = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges, min_roots_df, ["root"], max_broadcast_rows)
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(
        edges, _min_root_per_node(edges), ["node"], max_broadcast_rows
    )
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints_df = edges.select("node").union(edges.select("root").distinct())
    return endpoints_df.groupBy("node").count().filter(col("count") > 1).count() == 0
