"""Score rows with regression trees. Scoring is a chain of projections, with no joins or shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.functions.columns import (
    constant_array,
    constant_array_sql,
    double_array,
    with_column_no_pushdown,
)
from fitmill.functions.numeric import all_finite
from fitmill.operators.trees.model import Node, RegressionTree
from fitmill.runtime import create_local_dataframe


class NodeRef(NamedTuple):
    """A node and the index of the tree it belongs to."""

    tree: int
    node: Node


def all_features(trees: Sequence[RegressionTree]) -> list[str]:
    """Return the distinct features across all trees, in order of first appearance."""
    return list(dict.fromkeys(feature for tree in trees for feature in tree.features))


def route_to_leaves(
    df: DataFrame, trees: Sequence[RegressionTree], min_steps: int = 0
) -> tuple[DataFrame, list[NodeRef]]:
    """Find each row's leaf, given its feature array ``_x`` (in ``all_features`` order) and tree index ``_tree``.

    Returns the DataFrame with a ``_leaf`` column added, and the list of leaves that this column indexes.
    Each level is one step of constant-array lookups, so the generated code stays small regardless of the
    node count; nested conditionals would quickly exceed the JVM's method size limit for compilation.
    All trees with a depth of at most ``min_steps`` share the same generated code.
    """
    features = all_features(trees)
    frontier = [NodeRef(index, tree.root) for index, tree in enumerate(trees)]
    df = df.withColumn("_leaf", F.col("_tree"))
    for _ in range(max([min_steps, *(tree.depth for tree in trees)])):
        left_indices = []
        feature_indices = []
        thresholds = []
        next_frontier = []
        for index, node in frontier:
            tree = trees[index]
            left_indices.append(len(next_frontier))
            feature_indices.append(0 if node.is_leaf else features.index(node.feature))
            thresholds.append(float("inf") if node.is_leaf else node.threshold)
            next_frontier += [
                NodeRef(index, child)
                for child in ([node] if node.is_leaf else tree.children(node))
            ]
        feature_value = f"_x[{constant_array_sql(feature_indices, 'int')}[_leaf]]"
        goes_right = (
            f"{feature_value} > {constant_array_sql(thresholds, 'double')}[_leaf]"
        )
        df = df.withColumn(
            "_leaf",
            F.expr(
                f"{constant_array_sql(left_indices, 'int')}[_leaf] + int({goes_right})"
            ),
        )
        frontier = next_frontier
    return with_column_no_pushdown(df, "_leaf", F.col("_leaf")), frontier


def score_with_trees(df: DataFrame, trees: Mapping[str, RegressionTree]) -> DataFrame:
    """Return one row per input row and named tree, with model_name, leaf_id and prediction added.

    leaf_id and prediction are null unless all features are finite, including those the tree never splits on.
    """
    scored_df = predict_with_each(df, list(trees.values()))
    return scored_df.withColumn(
        "model_name", constant_array(trees, "string")[F.col("tree_index")]
    ).drop("tree_index")


def predict(df: DataFrame, tree: RegressionTree) -> DataFrame:
    """Add a single tree's prediction to each row, preserving input columns such as the key and label."""
    return predict_with_each(df, [tree]).drop("tree_index", "leaf_id")


def predict_with_each(
    df: DataFrame, trees: Sequence[RegressionTree], tree_indices: Column | None = None
) -> DataFrame:
    """Return one row per input row and tree, with tree_index, leaf_id and prediction added.

    ``tree_indices`` is an array column that selects the trees to apply to each row. It defaults to all trees.
    """
    features = all_features(trees)
    tree_indices = (
        constant_array(range(len(trees)), "int")
        if tree_indices is None
        else tree_indices
    )
    features_df = with_column_no_pushdown(
        df, "_x", F.when(all_finite(features), double_array(features))
    )
    routed_df, leaves = route_to_leaves(
        features_df.withColumn("_tree", F.explode(tree_indices)), trees
    )
    leaf_index = F.when(F.col("_x").isNotNull(), F.col("_leaf"))
    return routed_df.withColumns(
        {
            "tree_index": F.col("_tree"),
            "leaf_id": constant_array((node.node_id for _, node in leaves), "bigint")[
                leaf_index
            ],
            "prediction": constant_array(
                (node.prediction for _, node in leaves), "double"
            )[leaf_index],
        }
    ).drop("_x", "_tree", "_leaf")


def node_statistics(
    df: DataFrame, trees: Mapping[str, RegressionTree], label: str
) -> DataFrame:
    """Compute the label count, mean and population variance for every tree node, including empty nodes.

    Rows are aggregated once, by leaf, and the leaf statistics are then rolled up to the internal nodes.
    """
    leaf_stats_df = (
        score_with_trees(df, trees)
        .filter(F.col("leaf_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("model_name", "leaf_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(label).alias("leaf_mean"),
            F.var_pop(label).alias("leaf_variance"),
        )
    )
    path_to_root = "transform(sequence(0, length(bin(leaf_id)) - 1), up -> shiftright(leaf_id, up))"
    node_window = Window.partitionBy("model_name", "node_id")
    node_stats_df = (
        leaf_stats_df.withColumn("node_id", F.explode(F.expr(path_to_root)))
        .withColumn(
            "node_mean",
            F.expr("sum(n * leaf_mean)").over(node_window)
            / F.sum("n").over(node_window),
        )
        .groupBy("model_name", "node_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.first("node_mean").alias("mean"),
            F.expr(
                "sum(n * (leaf_variance + pow(leaf_mean - node_mean, 2))) / sum(n) AS variance"
            ),
        )
    )
    nodes_df = create_local_dataframe(
        df.sparkSession,
        (
            (name, node.node_id, node.is_leaf)
            for name, tree in trees.items()
            for node in tree.nodes.values()
        ),
        "model_name string, node_id bigint, is_leaf boolean",
    )
    return nodes_df.join(node_stats_df, ["model_name", "node_id"], "left").fillna(
        {"n_rows": 0, "mean": 0.0}
    )
