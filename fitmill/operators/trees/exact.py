"""Exact greedy trees, which consider every split point of every feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array
from fitmill.operators.trees.binning import (
    SearchBins,
    compute_search_bins,
    bin_examples_for_search,
    cache_training_rows,
)
from fitmill.operators.trees.exact_search import best_exact_splits
from fitmill.operators.trees.model import (
    DEFAULT_LIMITS,
    ROOT,
    Node,
    RegressionTree,
    Split,
    TreeLimits,
)
from fitmill.operators.trees.scoring import route_to_leaves
from fitmill.runtime import cached, create_local_dataframe, row_number_in_partition


def fit_exact_tree(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    limits: TreeLimits = DEFAULT_LIMITS,
) -> RegressionTree:
    """Fit a tree in one pass for the root and two per further level, plus a few for hundreds of millions of rows.

    A node is split, even at zero gain, unless it is at the depth limit, its label is constant or no
    split leaves enough rows on both sides. Empty input produces a single leaf that predicts 0.
    """
    with cache_training_rows(rows, features, label) as train_df:
        n_rows, max_partition_rows, mean = _summarize_training_rows(
            train_df, label, F.avg(label)
        )
        bins = compute_search_bins(train_df, features, label)
        binned_df = bin_examples_for_search(
            train_df,
            n_rows,
            features,
            label,
            edges=bins.edges,
            fullest_partition=max_partition_rows,
        )
        with cached(binned_df) as examples_df:
            return _grow_tree(
                examples_df,
                bins,
                RegressionTree.of(features, [Node(ROOT, mean or 0.0, n_rows)]),
                limits,
            )


def _summarize_training_rows(rows: DataFrame, label: str, label_agg: Column) -> Row:
    """The number of rows, the most of them in one partition, and a statistic of the label."""
    numbered_df = rows.select(label, row_number_in_partition().alias("_place"))
    return numbered_df.agg(F.count("*"), F.max("_place"), label_agg).first()


def _grow_tree(
    examples_df: DataFrame, bins: SearchBins, tree: RegressionTree, limits: TreeLimits
) -> RegressionTree:
    for depth in range(limits.max_depth):
        open_leaves = set(tree.open_leaves(depth, limits))
        if not open_leaves:
            break
        routed_df, leaves = route_to_leaves(
            examples_df.withColumn("_tree", F.lit(0)), [tree], limits.max_depth - 1
        )
        is_open = constant_array(
            (leaf in open_leaves for _, leaf in leaves), "boolean"
        )[F.col("_leaf")]
        max_bin_rows = min(bins.most_rows, max(leaf.n_rows for leaf in open_leaves))
        root_hist_df = (
            bins.histograms.withColumn("_leaf", F.lit(0)) if depth == 0 else None
        )
        splits_df = best_exact_splits(
            routed_df.filter(is_open),
            ["_leaf"],
            limits.min_rows,
            max_bin_rows,
            histograms=root_hist_df,
        )
        tree = tree.grown(
            {leaves[row["_leaf"]].node: Split.of(row) for row in splits_df.collect()}
        )
    return tree


def best_split_by_feature(
    rows: DataFrame, features: Sequence[str], label: str, min_rows: int
) -> DataFrame:
    """Return each feature's best split and its residual variance (score); is_best flags the best split overall."""
    with cache_training_rows(rows, features, label) as train_df:
        n_rows, max_partition_rows, variance = _summarize_training_rows(
            train_df, label, F.var_pop(label)
        )
        bins = compute_search_bins(train_df, features, label)
        examples_df = bin_examples_for_search(
            train_df,
            n_rows,
            features,
            label,
            edges=bins.edges,
            fullest_partition=max_partition_rows,
        )
        best_splits = best_exact_splits(
            examples_df,
            [],
            min_rows,
            bins.most_rows,
            per_feature=True,
            histograms=bins.histograms,
        ).collect()
    max_gain = max((row.gain for row in best_splits), default=0)
    best_feature = min(
        (row.feature for row in best_splits if row.gain + row.tolerance >= max_gain),
        default=None,
    )

    def to_report_row(row: Row) -> tuple:
        score = max(0.0, variance - row.gain / n_rows)
        return (
            features[row.feature],
            row.threshold,
            row.n_left,
            row.n_right,
            score,
            row.feature == best_feature,
        )

    return create_local_dataframe(
        rows.sparkSession,
        map(to_report_row, best_splits),
        "feature string, threshold double, n_left bigint, n_right bigint, score double, is_best boolean",
    )
