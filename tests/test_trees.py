import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.domains.trips import DURATION, FEATURES, clean_trips
from fitmill.errors import TrainingDataError
from fitmill.operators import group_sizes, lookup
from fitmill.operators.trees import binning, exact_search
from fitmill.operators.trees.binned import TreeSpec, fit_binned_tree, fit_binned_trees
from fitmill.operators.trees.exact import best_split_by_feature, fit_exact_tree
from fitmill.operators.trees.groups import fit_trees_by_group
from fitmill.operators.trees.histograms import feature_values
from fitmill.operators.trees.model import Node, RegressionTree, TreeLimits
from fitmill.operators.trees.scoring import node_statistics, predict, score_with_trees
from fitmill.operators.trees.tuning import cross_validate_tree
from fitmill.operators.value_cells import compute_value_buckets
from fitmill.plans import shared_sql, tree_training, tree_training_sql
from fitmill.runtime import with_cloned_session, create_local_dataframe
from fitmill.sources.models import load_trees
from fitmill.sources.tables import read_table
from tests.brute_force import (
    predict_with_exact_tree,
    exhaustive_tree,
    is_within_binomial_tolerance,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.folders import run_sql

NAMES = ["a", "b", "c", "d"]
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": 23,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
XOR = [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)]


def table(spark, rows, n_features):
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in [*NAMES[:n_features], "y"])
    )


def fit(spark, rows, max_depth, min_rows, learner=fit_exact_tree):
    n_features = len(rows[0]) - 1
    return learner(
        table(spark, rows, n_features),
        NAMES[:n_features],
        "y",
        TreeLimits(max_depth, min_rows),
    )


def nodes_to_tuples(nodes):
    return [
        (
            n.node_id,
            n.feature and NAMES.index(n.feature),
            n.threshold,
            n.n_rows,
            n.prediction,
        )
        for n in nodes
    ]


def make_edge_case_rows(seed, n_rows):
    """Generate rows with frequent split ties (c negates a, d buckets a) and fractional labels with outliers."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        a = float(rng.randint(0, 40))
        b = rng.choice([0.0, rng.gauss(0, 1)])
        label = round(
            0.3 * (a > 19) + 0.1 * rng.randint(0, 5) + 7.7 * (rng.random() < 0.04), 1
        )
        rows.append((a, b, -a, a // 10, label))
    return rows + rows[:1] * (n_rows // 4)


@pytest.fixture(scope="module")
def cleaned(data_dir):
    trips = run_sql(data_dir, f"WITH {shared_sql.TRIP_CTES} SELECT * FROM cleaned")
    return trips[list(FEATURES)].to_numpy(float), trips[DURATION].to_numpy(float)


def test_small_tree_matches_hand_computed_nodes(spark):
    rows = [
        (1, 10),
        (2, 10),
        (3, 20),
        (4, 20),
        (5, 50),
        (6, 50),
        (None, 9),
        (7, math.nan),
    ]
    tree = fit(spark, rows, 2, 1)
    leaves = [
        (3, None, None, 2, 50.0),
        (4, None, None, 2, 10.0),
        (5, None, None, 2, 20.0),
    ]
    assert_same_rows(
        nodes_to_tuples(tree.nodes.values()),
        [(1, 0, 4.5, 6, 160 / 6), (2, 0, 2.5, 4, 15.0), *leaves],
    )
    assert (tree.depth, tree.importances(), len(tree.cut(1).nodes)) == (
        2,
        {"a": 1.0},
        3,
    )


@pytest.mark.parametrize(
    ("seed", "n_bins", "min_rows"),
    [(1, 256, 1), (2, 2, 5), (3, 5, 2), (4, 9, 1), (5, 16, 7)],
)
def test_exact_tree_matches_exhaustive_search_for_any_bin_count(
    spark, monkeypatch, seed, n_bins, min_rows
):
    monkeypatch.setattr(binning, "SEARCH_BINS", n_bins)
    rows = make_edge_case_rows(seed, 90)
    assert_same_rows(
        nodes_to_tuples(fit(spark, rows, 3, min_rows).nodes.values()),
        exhaustive_tree(rows, 3, min_rows),
    )


@pytest.mark.parametrize(
    ("seed", "max_zoom_bins", "min_rows"), [(1, 1000, 1), (2, 40, 5), (3, 3, 2)]
)
def test_refining_large_bins_matches_exhaustive_search(
    spark, monkeypatch, seed, max_zoom_bins, min_rows
):
    monkeypatch.setattr(binning, "SEARCH_BINS", 2)
    monkeypatch.setattr(exact_search, "MAX_ROWS_TO_SORT", 6)
    monkeypatch.setattr(exact_search, "MAX_ZOOM_BINS", max_zoom_bins)
    rows = make_edge_case_rows(seed, 90)
    assert_same_rows(
        nodes_to_tuples(fit(spark, rows, 2, min_rows).nodes.values()),
        exhaustive_tree(rows, 2, min_rows),
    )


def test_histogram_and_sort_sizes_stay_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(binning, "SEARCH_BINS", 16)
    monkeypatch.setattr(exact_search, "MAX_ROWS_TO_SORT", 200)
    monkeypatch.setattr(exact_search, "MAX_ZOOM_BINS", 64)
    histogram_sizes, sort_sizes = [], []
    histograms = exact_search._histograms
    best_within_bins = exact_search._best_within_bins

    def spy_histograms(*args):
        histogram_sizes.append(histograms(*args).count())
        return histograms(*args)

    def spy_best_within_bins(values_df, candidate_bins_df, *args):
        sort_sizes.append(candidate_bins_df.agg(F.max("n")).first()[0])
        return best_within_bins(values_df, candidate_bins_df, *args)

    monkeypatch.setattr(exact_search, "_histograms", spy_histograms)
    monkeypatch.setattr(exact_search, "_best_within_bins", spy_best_within_bins)
    for n_rows in (2_000, 200_000):
        df = spark.range(n_rows).selectExpr(
            "id AS a", "hash(id) AS b", f"int(id > {n_rows // 3}) AS y"
        )
        assert (
            fit_exact_tree(df, ["a", "b"], "y", TreeLimits(1, 1)).root.threshold
            == n_rows // 3 + 0.5
        )
    assert (
        len(histogram_sizes) > 2
        and max(histogram_sizes) <= 64
        and max(sort_sizes) <= 200
    )


def test_only_exact_tree_splits_at_zero_gain(spark):
    exact_tree = fit(spark, XOR, 2, 1)
    assert (exact_tree.root.feature, exact_tree.root.threshold) == ("a", 0.5)
    assert [leaf.prediction for leaf in exact_tree.leaves] == [0, 1, 1, 0]
    assert exact_tree.importances() == {"a": 0, "b": 1} and exact_tree.cut(
        1
    ).importances() == {"a": 0, "b": 0}
    assert len(fit(spark, XOR, 2, 1, fit_binned_tree).nodes) == 1


@pytest.mark.parametrize("learner", [fit_exact_tree, fit_binned_tree])
@pytest.mark.parametrize(
    "rows",
    [
        [(x, 0.1) for x in range(30)],
        [(1, y) for y in range(30)],
        [(x, x) for x in range(9)],
    ],
    ids=["constant label", "constant feature", "too few rows"],
)
def test_unsplittable_data_produces_single_leaf(spark, learner, rows):
    assert_same_rows(
        nodes_to_tuples(fit(spark, rows, 3, 5, learner).nodes.values()),
        exhaustive_tree(rows, 0, 5),
    )


def test_splits_between_adjacent_doubles(spark):
    low = math.nextafter(1.0, 2)
    rows = [(low, 0.0), (math.nextafter(low, 2), 8.0)]
    scored_df = predict(table(spark, rows, 1), fit(spark, rows, 1, 1))
    assert all(row.prediction == row.y for row in scored_df.collect())


@pytest.mark.parametrize(("n_bins", "few_rows"), [(3, 0), (256, 0), (256, 6000)])
def test_precomputed_histograms_match_row_level_aggregation(
    spark, monkeypatch, n_bins, few_rows
):
    monkeypatch.setattr(binning, "SEARCH_BINS", n_bins)
    monkeypatch.setattr(binning, "MAX_ROWS_IN_ONE_TASK", few_rows)
    features = {
        "neighbours": f"1d + id * {math.ulp(1.0)}d",
        "common": "if(id % 3 = 0, 40.7d, 40.7d + sin(id) / 1e6)",
        "zeros": "array(0d, -0d, 5e-324d, -5e-324d, 1e300d)[int(id % 5)]",
        "y": "7",
    }
    columns = [f"{expr} AS {name}" for name, expr in features.items()]
    df = with_cloned_session(
        spark.range(6000).selectExpr(*columns, "hash(id) % 1000 AS x"), MANY_PARTITIONS
    )
    bins = binning.compute_search_bins(df, list(features), "x")
    examples = binning.bin_examples_for_search(
        df, 6000, list(features), "x", edges=bins.edges
    )
    expected = (
        exact_search._histograms(feature_values(examples, []), [])
        .select(bins.histograms.columns)
        .collect()
    )
    assert sorted(bins.histograms.collect()) == sorted(expected)
    assert bins.most_rows == max(row.n for row in expected if row.x_low < row.x_high)


def test_splits_count_duplicates_and_skip_incomplete_rows(spark):
    incomplete_rows = [
        (None, 9),
        (7, None),
        (math.nan, 1),
        (math.inf, 2),
        (3, -math.inf),
    ]
    rows = [(1, 10), (1, 10), (2, 16), (3, 40), (3, 40), *incomplete_rows]
    best_splits_df = best_split_by_feature(table(spark, rows, 1), ["a"], "y", 2)
    assert_same_rows(best_splits_df.collect(), [("a", 2.5, 3, 2, 4.8, True)])
    expected_nodes = [
        (1, 0, 2.5, 5, 23.2),
        (2, None, None, 3, 12.0),
        (3, None, None, 2, 40.0),
    ]
    assert_same_rows(
        nodes_to_tuples(fit(spark, rows, 2, 2).nodes.values()), expected_nodes
    )
    for unusable_df in (table(spark, incomplete_rows, 1), table(spark, [], 1)):
        assert best_split_by_feature(unusable_df, ["a"], "y", 2).collect() == []
        assert fit_exact_tree(unusable_df, ["a"], "y").leaves == [Node(1, 0.0, 0)]


def test_constant_label_selects_first_valid_split(spark):
    df = table(spark, [(1, x, -x, 0.1) for x in range(8)], 3)
    best_splits_df = best_split_by_feature(df, NAMES[:3], "y", 2)
    assert_same_rows(
        best_splits_df.collect(),
        [("b", 1.5, 2, 6, 0.0, True), ("c", -5.5, 2, 6, 0.0, False)],
    )


@pytest.mark.parametrize(
    ("in_one_task", "broadcast_rows"), [(1000, 1000), (60, 1000), (0, 2)]
)
def test_group_trees_match_for_single_task_and_distributed_training(
    spark, monkeypatch, in_one_task, broadcast_rows
):
    monkeypatch.setattr(group_sizes, "MAX_ROWS_IN_ONE_TASK", in_one_task)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    groups = {
        None: make_edge_case_rows(6, 70),
        7: make_edge_case_rows(7, 90),
        1: make_edge_case_rows(8, 30),
        2: make_edge_case_rows(9, 1),
    }
    groups[3] = [(x, x, x, x, 0.1) for x in map(float, range(70))]
    rows = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    df = create_local_dataframe(
        spark, rows, "key int, a double, b double, c double, d double, y double"
    )
    nodes = fit_trees_by_group(df, "key", NAMES, "y", TreeLimits(2, 3)).collect()
    assert all(node.node_depth == node.node_id.bit_length() - 1 for node in nodes)
    for key, group_rows in groups.items():
        assert_same_rows(
            nodes_to_tuples(node for node in nodes if node.key == key),
            exhaustive_tree(group_rows, 2, 3),
        )


def test_depth_zero_group_trees_predict_group_mean(spark, monkeypatch):
    monkeypatch.setattr(group_sizes, "MAX_ROWS_IN_ONE_TASK", 2)
    df = spark.range(5).selectExpr("id < 2 AS key", "id AS a", "id AS y")
    nodes_df = fit_trees_by_group(df, "key", ["a"], "y", TreeLimits(0, 1))
    assert_same_rows(
        nodes_df.collect(),
        [(True, 1, 0, None, None, 2, 0.5), (False, 1, 0, None, None, 3, 3.0)],
    )


def test_distributed_search_matches_sql_for_skewed_fleet(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(group_sizes, "MAX_ROWS_IN_ONE_TASK", 100)
    result_df = tree_training.tree_fit_by_fleet(spark, awkward_dir)
    assert_matches_sql(result_df, tree_training_sql.TREE_FIT_BY_FLEET, awkward_dir)


def test_binned_tree_satisfies_invariants_and_has_mse_close_to_exact_tree(
    spark, data_dir, cleaned
):
    x, y = cleaned
    nodes = {
        node.node_id: node
        for node in tree_training.tree_fit_binned(spark, data_dir).collect()
    }
    node_masks = {1: np.ones(len(y), bool)}
    predictions = np.zeros(len(y))
    for node_id, node in sorted(nodes.items()):
        mask = node_masks.pop(node_id)
        assert (node.n_rows, node.prediction) == pytest.approx(
            (mask.sum(), y[mask].mean())
        )
        assert node.n_rows >= 5 and node.node_depth == node_id.bit_length() - 1 <= 5
        predictions[mask] = node.prediction
        if node.feature:
            left_mask = x[:, FEATURES.index(node.feature)] <= node.threshold
            node_masks |= {
                2 * node_id: mask & left_mask,
                2 * node_id + 1: mask & ~left_mask,
            }
            assert nodes[2 * node_id].prediction != node.prediction
    assert not node_masks
    assert np.mean((predictions - y) ** 2) <= 1.1 * np.mean(
        (predict_with_exact_tree(x, y, x) - y) ** 2
    )


def test_bin_edges_handle_rare_values_skew_and_constant_features(spark):
    df = spark.range(3000).selectExpr(
        "least(id, 20) AS a", "if(id < 2000, 0, id) AS b", "1 AS c"
    )
    low_cardinality_edges, skewed_edges, constant_edges = binning.bin_edges(
        df, NAMES[:3], 32
    )
    assert low_cardinality_edges == [value + 0.5 for value in range(20)]
    assert 28 <= len(skewed_edges) <= 31 and constant_edges == []


def test_binned_tree_is_independent_of_row_order_and_partitioning(spark, data_dir):
    trips_df = clean_trips(read_table(spark, data_dir, "taxi_trips"))
    reordered_df = trips_df.orderBy(F.monotonically_increasing_id().desc()).repartition(
        5
    )
    assert trips_df.count() > 10_000
    assert fit_binned_tree(reordered_df, FEATURES, DURATION) == fit_binned_tree(
        trips_df, FEATURES, DURATION
    )


def test_value_buckets_count_every_row_and_split_dense_clusters(spark):
    rng = np.random.default_rng(12)
    clusters = [rng.normal(centre, 1e-7, 1500) for centre in (-74, 40.7)]
    values = np.concatenate(
        [*clusters, [40.7] * 1500, rng.normal(0, 1e-30, 500), [0, -1e308, 1e308, 1e200]]
    )
    (buckets,) = compute_value_buckets(
        create_local_dataframe(spark, zip(values), "a double"), ["a"], 100
    )
    assert buckets.counts.tolist() == [
        np.sum((low <= values) & (values <= high)) for low, high, _ in zip(*buckets)
    ]
    assert (
        buckets.counts.sum() == len(values)
        and (buckets.highs[:-1] < buckets.lows[1:]).all()
    )
    assert buckets.counts[buckets.lows < buckets.highs].max() <= len(values) / 100


def test_value_buckets_preserve_row_count_when_most_partitions_have_no_oversized_bucket(
    spark,
):
    df = spark.range(4000).selectExpr(
        "if(id < 1000, id, 2000 * (1 + id % 5) + id / 1e6) AS a"
    )
    (buckets,) = compute_value_buckets(
        with_cloned_session(df, MANY_PARTITIONS), ["a"], 100
    )
    assert buckets.counts.sum() == 4000 and buckets.counts.max() <= 40


@pytest.mark.parametrize(("few_rows", "is_divided_again"), [(500, True), (2000, False)])
def test_frequent_value_gets_own_bucket_only_above_row_threshold(
    spark, few_rows, is_divided_again
):
    df = spark.range(4000).selectExpr("2000 + least(id, 3000) / 1e6 AS a")
    (buckets,) = compute_value_buckets(df, ["a"], 10, few_rows=few_rows)
    assert buckets.counts.sum() == 4000 and buckets.counts[:-1].max() <= 400
    assert (buckets.counts[-1] == 1000) == is_divided_again


def test_batch_trained_trees_match_individually_trained_trees(spark):
    rng = random.Random(10)
    rows = [
        (rng.randint(0, 9), rng.randint(0, 9), rng.randint(0, 2), rng.randint(0, 999))
        for _ in range(400)
    ]
    df = create_local_dataframe(spark, rows, "a int, b int, fold int, y int")
    settings = [(3, 2, 0), (3, 40, 0), (1, 2, 0), (3, 2, 1), (2, 2, None)]
    specs = [
        TreeSpec(TreeLimits(max_depth, min_rows), held_out)
        for max_depth, min_rows, held_out in settings
    ]
    for spec, tree in zip(
        specs, fit_binned_trees(df, NAMES[:2], "y", specs, "fold"), strict=True
    ):
        train_df = df.where(~F.col("fold").eqNullSafe(spec.held_out_fold))
        assert tree == fit_binned_tree(train_df, NAMES[:2], "y", spec.limits)


def test_cross_validation_breaks_ties_by_lowest_limits(spark):
    df = spark.range(200).selectExpr(
        "id DIV 50 AS a", "10 * (id DIV 50) AS y", "int(id % 4) AS fold"
    )
    grid = [TreeLimits(3, 2), TreeLimits(2, 9), TreeLimits(2, 2), TreeLimits(1, 2)]
    cv_result = cross_validate_tree(df, ["a"], "y", grid, "fold", 4)
    assert (
        cv_result.best_limits == TreeLimits(2, 2) and cv_result.fold_sizes == [50] * 4
    )
    assert cv_result.fold_rmse[TreeLimits(1, 2)] == pytest.approx([5] * 4, rel=0.01)
    assert [(leaf.n_rows, leaf.prediction) for leaf in cv_result.best_tree.leaves] == [
        (50, 10 * a) for a in range(4)
    ]


def test_cross_validation_raises_on_empty_folds(spark):
    df = spark.range(40).selectExpr("id AS a", "id AS y", "int(id % 2) * 2 AS fold")
    with pytest.raises(TrainingDataError, match=r"folds \[1, 3\] are empty"):
        cross_validate_tree(df, ["a"], "y", [TreeLimits(1, 1)], "fold", 4)


def test_grid_search_approximates_exact_tree_rmse_and_saves_best_model(
    spark, data_dir, cleaned, tmp_path
):
    x, y = cleaned
    grid = tree_training.cross_validate_grid(
        spark, data_dir, str(tmp_path / "model")
    ).toPandas()
    assert len(grid) == 30 and set(grid.n_rows) == {len(y)}
    folds = np.random.default_rng(11).integers(0, 5, len(y))
    for (max_depth, min_rows), rows in grid.groupby(["max_depth", "min_rows"]):
        assert rows.n_validation.sum() == len(y) and all(
            is_within_binomial_tolerance(n, len(y), 0.2) for n in rows.n_validation
        )
        errors = [
            predict_with_exact_tree(
                x[~val_mask], y[~val_mask], x[val_mask], max_depth, min_rows
            )
            - y[val_mask]
            for val_mask in (folds == fold for fold in range(5))
        ]
        assert list(rows.mean_rmse) == pytest.approx([rows.rmse.mean()] * 5)
        assert rows.rmse.mean() == pytest.approx(
            np.mean([np.sqrt(np.mean(error**2)) for error in errors]), rel=0.05
        )
    best = grid[grid.is_best]
    assert len(best) == 5 and set(best.mean_rmse) == {grid.mean_rmse.min()}
    (tree,) = load_trees(spark.read.parquet(str(tmp_path / "model")), FEATURES).values()
    assert tree.depth == best.max_depth.iloc[0]


def test_duplicate_trips_are_assigned_to_folds_independently(spark, awkward_dir):
    grid = tree_training.cross_validate_grid(spark, awkward_dir).collect()
    assert all(
        is_within_binomial_tolerance(row.n_validation, row.n_rows, 0.2) for row in grid
    )


def test_deep_tree_scores_rows_and_routes_threshold_values_left(spark):
    depth = 62
    splits = [
        Node(2 ** (level + 1) - 1, None, feature="a", threshold=float(level))
        for level in range(depth)
    ]
    leaves = [Node(2 * node.node_id, node.threshold) for node in splits] + [
        Node(2 ** (depth + 1) - 1, 99.0)
    ]
    trees = {"deep": RegressionTree.of(["a", "b"], splits + leaves)}
    df = table(
        spark,
        [
            (0, 0, 0),
            (0.5, 0, 1),
            (61, 0, 61),
            (62, 0, 99),
            (3, math.nan, None),
            (None, 0, None),
        ],
        2,
    )
    assert all(row.prediction == row.y for row in score_with_trees(df, trees).collect())
    row_counts = {
        row.node_id: row.n_rows for row in node_statistics(df, trees, "y").collect()
    }
    assert (
        len(row_counts),
        row_counts[1],
        row_counts[14],
        row_counts[2**63 - 1],
    ) == (2 * depth + 1, 4, 0, 1)
    assert score_with_trees(df, {}).isEmpty()


@pytest.mark.parametrize("limits", [(-1, 5), (63, 5), (5, 0)])
def test_invalid_tree_limits_are_rejected(limits):
    with pytest.raises(ValueError, match="max_depth"):
        TreeLimits(*limits)
