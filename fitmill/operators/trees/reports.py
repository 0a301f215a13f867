"""DataFrame reports on a fitted tree's nodes, splits and feature importances."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from fitmill.operators.trees.model import RegressionTree
from fitmill.runtime import create_local_dataframe

NODE_COLUMNS = "node_id bigint, node_depth int, feature string, threshold double, n_rows bigint, prediction double"


def node_table(spark: SparkSession, tree: RegressionTree) -> DataFrame:
    """Return one row per node. Feature and threshold are null for leaves."""
    nodes = tree.nodes.values()
    return create_local_dataframe(
        spark,
        (
            (
                node.node_id,
                node.depth,
                node.feature,
                node.threshold,
                node.n_rows,
                node.prediction,
            )
            for node in nodes
        ),
        NODE_COLUMNS,
    )


def importance_table(spark: SparkSession, tree: RegressionTree) -> DataFrame:
    """Return the split count and importance of every feature, including unused ones, along with the tree size."""
    n_splits = Counter(node.feature for node in tree.splits)
    tree_size = (tree.depth, len(tree.nodes), len(tree.leaves))
    return create_local_dataframe(
        spark,
        (
            (feature, n_splits[feature], importance, *tree_size)
            for feature, importance in tree.importances().items()
        ),
        "feature string, n_splits int, importance double, tree_depth int, n_nodes int, n_leaves int",
    )


def split_table(spark: SparkSession, tree: RegressionTree) -> DataFrame:
    """Return the importance, split node ids and thresholds of every feature, including unused ones."""

    def build_row(feature: str, importance: float) -> tuple:
        split_nodes = [node for node in tree.splits if node.feature == feature]
        return (
            feature,
            importance,
            [node.node_id for node in split_nodes],
            [node.threshold for node in split_nodes],
        )

    return create_local_dataframe(
        spark,
        (
            build_row(feature, importance)
            for feature, importance in tree.importances().items()
        ),
        "feature string, importance double, split_nodes array<bigint>, thresholds array<double>",
    )
