"""Trees that split only at bin edges. Multiple trees can share the same data passes, as cross-validation requires."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitmill.errors import TrainingDataError
from fitmill.functions.columns import constant_array
from fitmill.operators.trees.binning import (
    bin_edges,
    binned_examples,
    cache_training_rows,
)
from fitmill.operators.trees.histograms import (
    count_bins,
    feature_values,
    select_best_splits,
    with_split_after_bin,
)
from fitmill.operators.trees.model import (
    DEFAULT_LIMITS,
    ROOT,
    Node,
    RegressionTree,
    Split,
    TreeLimits,
)
from fitmill.operators.trees.scoring import NodeRef, route_to_leaves
from fitmill.runtime import cached

DEFAULT_MAX_BINS = 32


@dataclass(frozen=True)
class TreeSpec:
    """Training configuration for one tree: its limits and an optional held-out fold."""

    limits: TreeLimits = DEFAULT_LIMITS
    held_out_fold: int | None = None


def fit_binned_tree(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    limits: TreeLimits = DEFAULT_LIMITS,
    max_bins: int = DEFAULT_MAX_BINS,
) -> RegressionTree:
    """Fit a tree in one pass per level. Every split reduces the squared error."""
    with cache_training_rows(rows, features, label) as train_df:
        return fit_binned_trees(
            train_df, features, label, [TreeSpec(limits)], max_bins=max_bins
        )[0]


def fit_binned_trees(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    specs: Sequence[TreeSpec],
    fold_col: str | None = None,
    max_bins: int = DEFAULT_MAX_BINS,
) -> list[RegressionTree]:
    """Fit one tree per spec on ``cache_training_rows`` output in shared passes. ``fold_col`` holds 0-based folds."""
    rows = rows.withColumn("_fold", F.col(fold_col) if fold_col else F.lit(0))
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.sum(F.col(label).cast("double")).alias("label_sum"),
    ]
    fold_stats = rows.groupBy("_fold").agg(*agg_exprs).collect()
    trees = [
        RegressionTree.of(
            features, [_root_excluding_fold(spec.held_out_fold, fold_stats)]
        )
        for spec in specs
    ]
    n_rows = sum(row.n_rows for row in fold_stats)
    n_folds = max(row["_fold"] for row in fold_stats) + 1
    edges = bin_edges(rows, features, max_bins)
    # Train on bin indices instead of raw values, so the cache holds one byte per feature.
    with cached(
        binned_examples(rows, n_rows, features, label, edges, keep=["_fold"]).drop("_x")
    ) as binned_df:
        examples_df = binned_df.withColumn("_x", F.col("_bins"))
        for depth in range(max(spec.limits.max_depth for spec in specs)):
            leaf_refs = [
                NodeRef(tree_index, leaf)
                for tree_index, (tree, spec) in enumerate(zip(trees, specs))
                for leaf in tree.open_leaves(depth, spec.limits)
            ]
            if not leaf_refs:
                break
            splits = [{} for _ in trees]
            for row in _best_splits(
                _node_histograms(examples_df, n_folds, specs, trees, leaf_refs)
            ).collect():
                tree_index, leaf = leaf_refs[row.node]
                splits[tree_index][leaf] = Split.of(row)
            trees = [
                tree.grown(tree_splits) for tree, tree_splits in zip(trees, splits)
            ]
    return [_resolve_bin_thresholds(tree, dict(zip(features, edges))) for tree in trees]


def _resolve_bin_thresholds(
    tree: RegressionTree, edges: Mapping[str, Sequence[float]]
) -> RegressionTree:
    """Convert each threshold from a bin index to that bin's upper edge."""
    splits = [
        replace(node, threshold=edges[node.feature][node.threshold])
        for node in tree.splits
    ]
    return RegressionTree.of(tree.features, [*splits, *tree.leaves])


def _root_excluding_fold(held_out_fold: int | None, fold_stats: Sequence[Row]) -> Node:
    train_folds = [row for row in fold_stats if row["_fold"] != held_out_fold]
    if not train_folds:
        raise TrainingDataError("No training row remains to fit a tree to")
    n_rows = sum(row.n_rows for row in train_folds)
    return Node(ROOT, sum(row.label_sum for row in train_folds) / n_rows, n_rows)


def _best_splits(histograms: DataFrame) -> DataFrame:
    """Return each node's best split with positive gain, if any. The threshold is the index of the last left bin."""
    splits_df = with_split_after_bin(histograms, ["node"]).withColumnRenamed(
        "bin", "threshold"
    )
    return select_best_splits(
        splits_df.filter(
            "least(n_left, n_total - n_left) >= min_rows AND gain > tolerance"
        ),
        ["node"],
    )


def _node_histograms(
    df: DataFrame,
    n_folds: int,
    specs: Sequence[TreeSpec],
    trees: Sequence[RegressionTree],
    leaf_refs: list[NodeRef],
) -> DataFrame:
    """Compute leaf histograms in one pass, with each leaf's min_rows and its index in ``leaf_refs`` as ``node``."""
    parts_by_leaf, nodes_by_part = _partition_overlapping_leaves(
        n_folds, specs, trees, leaf_refs
    )
    tree_indices = constant_array(sorted({ref.tree for ref in parts_by_leaf}), "int")
    n_steps = max(spec.limits.max_depth for spec in specs) - 1
    routed_df, leaves = route_to_leaves(
        df.withColumn("_tree", F.explode(tree_indices)), trees, n_steps
    )
    part = constant_array(map(parts_by_leaf.get, leaves), "array<int>")[F.col("_leaf")][
        F.col("_fold")
    ]
    values_df = feature_values(
        routed_df.withColumn("part", part).dropna(subset="part"), ["part"]
    )
    min_rows = constant_array(
        (specs[ref.tree].limits.min_rows for ref in leaf_refs), "bigint"
    )
    nodes = F.explode(constant_array(nodes_by_part, "array<int>")[F.col("part")])
    histograms = (
        count_bins(values_df, ["part"]).withColumn("node", nodes).repartition("node")
    )
    if sum(map(len, nodes_by_part)) > len(leaf_refs):
        histograms = histograms.groupBy("node", "feature", "bin").agg(
            F.sum("n").alias("n"),
            F.sum("sum").alias("sum"),
            F.min("y_low").alias("y_low"),
            F.max("y_high").alias("y_high"),
        )
    return histograms.withColumn("min_rows", min_rows[F.col("node")])


def _partition_overlapping_leaves(
    n_folds: int,
    specs: Sequence[TreeSpec],
    trees: Sequence[RegressionTree],
    leaf_refs: list[NodeRef],
) -> tuple[dict[NodeRef, list[int | None]], list[tuple[int, ...]]]:
    """Partition the rows of overlapping leaves into numbered parts that are each aggregated only once.

    Trees that differ only by fold or limits share most splits, especially on large tables. The first
    leaf covering a region therefore represents it, and the region's folds are grouped into one part per
    set of leaves that train on them. Returns the part index of each fold for the representative leaves,
    and the indices of the leaves that contain each part.
    """
    nodes_by_region = defaultdict(list)
    for node, ref in enumerate(leaf_refs):
        nodes_by_region[trees[ref.tree].region(ref.node)].append(node)
    part_ids: dict[tuple[int, ...], int] = {}
    parts_by_leaf = defaultdict(list)
    for nodes in nodes_by_region.values():
        for fold in range(n_folds):
            members = tuple(
                node
                for node in nodes
                if specs[leaf_refs[node].tree].held_out_fold != fold
            )
            parts_by_leaf[leaf_refs[nodes[0]]].append(
                part_ids.setdefault(members, len(part_ids)) if members else None
            )
    return parts_by_leaf, list(part_ids)
