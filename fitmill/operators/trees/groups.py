"""Fit one exact tree per group in parallel, for any number and size of groups."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.functions.columns import constant_array
from fitmill.operators.cleaning import filter_finite
from fitmill.operators.group_sizes import split_by_group_size
from fitmill.operators.lookup import join_lookup, join_on_keys
from fitmill.operators.trees.binning import bin_examples_for_search
from fitmill.operators.trees.exact_search import best_exact_splits
from fitmill.operators.trees.histograms import GAIN_RELATIVE_TOLERANCE
from fitmill.operators.trees.model import ROOT, TreeLimits
from fitmill.operators.trees.reports import NODE_COLUMNS
from fitmill.runtime import cached, materialize

# Pickle this module by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_trees_by_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    limits: TreeLimits,
) -> DataFrame:
    """Fit a tree per group by the rules of ``fit_exact_tree`` and return the nodes. Null is a valid group key.

    Group sizes are computed first. Small groups are shuffled once and each fitted in a single task.
    Large groups stay distributed and share the split search, level by level. The trees are returned
    as a DataFrame because their number grows with the table.
    """
    numeric_cols = [*features, label]
    df = filter_finite(df, numeric_cols).select(
        group_col, *(F.col(name).cast("double") for name in numeric_cols)
    )
    groups = split_by_group_size(df, [group_col], F.avg(label).alias("prediction"))
    small_nodes_df = _grow_small_groups(
        groups.small_rows, group_col, features, label, limits
    )
    if not groups.n_large_rows:
        return small_nodes_df
    roots_df = groups.large_summary.withColumn("node_id", F.lit(ROOT).cast("bigint"))
    with (
        cached(groups.large_rows) as large_df,
        cached(
            bin_examples_for_search(
                large_df, groups.n_large_rows, features, label, keep=[group_col]
            )
        ) as binned_df,
    ):
        large_nodes_df = _grow_large_groups(
            binned_df, groups.n_large_rows, roots_df, group_col, features, limits
        )
    return small_nodes_df.unionByName(large_nodes_df, allowMissingColumns=True)


def _grow_large_groups(
    binned_df: DataFrame,
    n_rows: int,
    roots_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    limits: TreeLimits,
) -> DataFrame:
    """Grow trees by materializing each level's splits and joining them to the rows to route those to child nodes."""
    node_key = [group_col, "node_id"]
    routed_df = binned_df.withColumn("node_id", F.lit(ROOT).cast("bigint"))
    level_splits: list[DataFrame] = []
    for _ in range(limits.max_depth):
        if level_splits:
            rules_df = level_splits[-1].select(*node_key, "feature", "threshold")
            child_id = F.expr("2 * node_id + int(_x[feature] > threshold)")
            routed_df = (
                join_lookup(routed_df, rules_df, node_key)
                .withColumn("node_id", child_id)
                .drop("feature", "threshold")
            )
        level_splits.append(
            materialize(
                best_exact_splits(routed_df, node_key, limits.min_rows, n_rows),
                "group-splits",
            )
        )
    if not level_splits:
        return roots_df.withColumn("node_depth", F.lit(0))

    splits_df = reduce(DataFrame.unionByName, level_splits)
    children_sql = (
        "stack(2, 2 * node_id, n_left, mean_left, 2 * node_id + 1, n_right, mean_right)"
    )
    children_df = splits_df.select(
        group_col, F.expr(children_sql).alias("node_id", "n_rows", "prediction")
    )
    rules_df = splits_df.select(
        *node_key,
        constant_array(features, "string")[F.col("feature")].alias("feature"),
        "threshold",
    )
    nodes_df = join_on_keys(
        roots_df.unionByName(children_df), rules_df, node_key, "left"
    )
    return nodes_df.withColumn("node_depth", F.length(F.bin("node_id")) - 1)


def _grow_small_groups(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    limits: TreeLimits,
) -> DataFrame:
    """Shuffle each group to a single task and fit its entire tree in memory."""
    schema = StructType([df.schema[group_col], *StructType.fromDDL(NODE_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)
    max_depth = limits.max_depth
    min_rows = limits.min_rows

    def build_subtree(node_id: int, x: np.ndarray, y: np.ndarray) -> Iterator[dict]:
        depth = node_id.bit_length() - 1
        node = {
            "node_id": node_id,
            "node_depth": depth,
            "n_rows": len(y),
            "prediction": y.mean(),
        }
        split = _best_split(x, y, min_rows) if depth < max_depth else None
        if split is None:
            yield node
            return
        feature, threshold = split
        yield node | {"feature": features[feature], "threshold": threshold}
        left_mask = x[feature] <= threshold
        yield from build_subtree(2 * node_id, x[:, left_mask], y[left_mask])
        yield from build_subtree(2 * node_id + 1, x[:, ~left_mask], y[~left_mask])

    def fit_group(key, table):
        x = np.stack([table[name].to_numpy() for name in features])
        nodes = [
            node | {group_col: key[0].as_py()}
            for node in build_subtree(ROOT, x, table[label].to_numpy())
        ]
        return pa.Table.from_pylist(nodes, arrow_schema)

    return df.groupBy(group_col).applyInArrow(fit_group, schema)


def _best_split(
    x: np.ndarray, y: np.ndarray, min_rows: int
) -> tuple[int, float] | None:
    """Return the split ``best_exact_splits`` would select for a single node. ``x`` has one row per feature."""
    n_total = len(y)
    order = np.argsort(x, axis=1)
    sorted_x = np.take_along_axis(x, order, axis=1)
    n_left = np.arange(1.0, n_total)
    n_right = n_total - n_left
    is_valid = (sorted_x[:, :-1] < sorted_x[:, 1:]) & (
        np.minimum(n_left, n_right) >= min_rows
    )
    if not np.ptp(y) or not is_valid.any():
        return None
    sum_left = np.cumsum(y[order[:, :-1]], axis=1)
    gain = (sum_left * n_right - (y.sum() - sum_left) * n_left) ** 2 / (
        n_left * n_right * n_total
    )
    tolerance = n_total * np.ptp(y) * np.abs(y).max() * GAIN_RELATIVE_TOLERANCE
    feature, split_index = divmod(
        int(np.argmax(is_valid & (gain + tolerance >= gain[is_valid].max()))),
        n_total - 1,
    )
    low, high = sorted_x[feature, split_index : split_index + 2]
    midpoint = (low + high) / 2
    return feature, midpoint if midpoint < high else low
