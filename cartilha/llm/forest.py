"""A random forest trained with MLlib and compiled to a SQL expression for scoring."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from cartilha.runtime import new_scratch_path


def fit_forest_as_sql(
    sample_df: DataFrame,
    features: Sequence[str],
    struct_col: str,
    num_trees: int,
    depth: int,
) -> str:
    """Fit a forest and return SQL over the fields of `struct_col` for the probability that `label` is true.

    Each tree predicts the fraction of true labels in a leaf. `sample_df` must be bounded and non-empty.
    """
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample_df)
    regressor = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    path = new_scratch_path(sample_df.sparkSession, "forest")
    regressor.fit(assembled_df.select("features", col("label").cast("double"))).save(
        path
    )
    nodes = (
        sample_df.sparkSession.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )

    def node_to_sql(tree: dict[int, Row], node_id: int) -> str:
        node = tree[node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        condition = f"{struct_col}.{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({condition}, {node_to_sql(tree, node.leftChild)}, {node_to_sql(tree, node.rightChild)})"

    nodes_by_tree = groupby(
        sorted(nodes, key=lambda node: node.treeID), lambda node: node.treeID
    )
    return f"({' + '.join(node_to_sql({node.id: node for node in tree_nodes}, 0) for _, tree_nodes in nodes_by_tree)}) / {num_trees}"
