"""Regression tests for Spark physical plans, since a plan can be correct on small tables and still not scale."""

import contextlib
import re
from unittest.mock import Mock

import pytest

from fitmill import runtime
from fitmill.domains.trips import DURATION, FEATURES, clean_trips
from fitmill.operators import running_totals
from fitmill.operators.trees import binned, binning, exact_search
from fitmill.operators.trees.exact import best_split_by_feature, fit_exact_tree
from fitmill.operators.trees.model import TreeLimits
from fitmill.operators.trees.tuning import cross_validate_tree
from fitmill.plans import (
    fraud_scoring,
    payment_preparation,
    tree_scoring,
    tree_training,
    trip_preparation,
)
from fitmill.sources.tables import read_table
from tests.comparison import assert_same_rows


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_scan_detail(df, name):
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.search(rf"{name}: (.*)", formatted_plan)[1]


@pytest.mark.parametrize(
    "query",
    [
        fraud_scoring.logistic_score,
        payment_preparation.labeled_examples,
        payment_preparation.undersample_majority,
        tree_scoring.tree_predict,
        trip_preparation.iqr_filter_chain,
        trip_preparation.train_test_split,
        trip_preparation.trip_features,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, tiny_dir, query):
    assert not re.search(
        r"\bExchange|Python|Arrow|Cartesian|NestedLoop",
        get_final_plan(query(spark, tiny_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    result_df = trip_preparation.trip_hourly_profile(spark, tiny_dir)
    assert "GreaterThan(passenger_count,0)" in get_scan_detail(
        result_df, "PushedFilters"
    )
    assert not re.search(
        r"\bid|fleet_id|dropoff_datetime|meter_flag",
        get_scan_detail(result_df, "ReadSchema"),
    )


def test_running_total_slices_and_offsets_share_one_scan(spark, monkeypatch, tiny_dir):
    monkeypatch.setattr(running_totals, "ROWS_PER_SLICE", 100)
    plan = get_final_plan(fraud_scoring.roc_auc(spark, tiny_dir))
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "SinglePartition" not in plan
    )


def test_exact_search_sorts_only_small_fraction_of_values(spark, monkeypatch, data_dir):
    selectivities = []
    original_join = exact_search.join_lookup

    def spy_join(values_df, candidates, on):
        matched_df = original_join(values_df, candidates, on)
        selectivities.append(matched_df.count() / values_df.count())
        return matched_df

    monkeypatch.setattr(exact_search, "join_lookup", spy_join)
    tree_training.tree_fit_exact(spark, data_dir)
    assert len(selectivities) == 5 and max(selectivities) < 0.05


def test_only_non_root_levels_require_histogram_pass(spark, monkeypatch):
    count_bins_spy = Mock(wraps=exact_search.count_bins)
    monkeypatch.setattr(exact_search, "count_bins", count_bins_spy)
    df = spark.range(4000).selectExpr("id AS a", "id DIV 1000 AS y")
    assert best_split_by_feature(df, ["a"], "y", 5).first().threshold == 1999.5
    assert count_bins_spy.call_count == 0
    tree = fit_exact_tree(df, ["a"], "y", TreeLimits(2, 5))
    assert [node.threshold for node in tree.splits] == [1999.5, 999.5, 2999.5]
    assert count_bins_spy.call_count == 1


def test_large_node_with_only_small_bins_does_not_materialize_candidates(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=exact_search.materialize)
    monkeypatch.setattr(exact_search, "materialize", materialize_spy)
    monkeypatch.setattr(exact_search, "MAX_ROWS_TO_SORT", 100)
    df = spark.range(4000).selectExpr("id AS a", "id % 2 AS b", "id DIV 1000 AS y")
    tree = fit_exact_tree(df, ["a", "b"], "y", TreeLimits(2, 5))
    assert [node.threshold for node in tree.splits] == [1999.5, 999.5, 2999.5]
    assert materialize_spy.call_count == 0


@pytest.mark.parametrize(
    ("n_ids", "n_partitions", "is_shuffled"),
    [
        (4000, 4, False),
        (4000, 6, False),
        (4000, 1, True),
        (16_000, 4, True),
        (4000, 40, True),
    ],
    ids=[
        "even",
        "a few more than tasks",
        "one partition",
        "all in the first",
        "scattered",
    ],
)
def test_split_search_repartitions_only_poorly_partitioned_input(
    spark, monkeypatch, n_ids, n_partitions, is_shuffled
):
    feature_values_spy = Mock(wraps=exact_search.feature_values)
    monkeypatch.setattr(exact_search, "feature_values", feature_values_spy)
    monkeypatch.setattr(runtime, "useful_tasks", lambda spark, n_rows: 4)
    # Every row appears twice, and only the first 4,000 rows have a non-null label.
    df = spark.range(0, n_ids, 1, n_partitions).selectExpr(
        "id DIV 2 AS a", "if(id < 4000, id DIV 1000, null) AS y"
    )
    assert_same_rows(
        best_split_by_feature(df, ["a"], "y", 5).collect(),
        [("a", 999.5, 2000, 2000, 0.25, True)],
    )
    examples_df = feature_values_spy.call_args.args[0]
    assert (
        "Repartition" in examples_df._jdf.queryExecution().analyzed().toString()
    ) == is_shuffled


def test_pass_over_uncached_examples_bins_each_value_once(spark):
    df = spark.range(3).selectExpr("id DIV 2 AS a", "-id AS b", "7 AS y")
    values_df = exact_search.feature_values(
        binning.binned_examples(df, 3, ["a", "b"], "y", [[0.5], []]), []
    )
    expected = [
        (0, 0, 0.0),
        (0, 0, 0.0),
        (0, 1, 1.0),
        (1, 0, 0.0),
        (1, 0, -1.0),
        (1, 0, -2.0),
    ]
    assert_same_rows(values_df.drop("y").collect(), expected)
    assert get_final_plan(values_df).count("bucketizer") == 2


def test_cross_validation_result_is_unchanged_without_caching(
    spark, monkeypatch, awkward_dir
):
    expected = tree_training.cross_validate_grid(spark, awkward_dir).collect()
    for module in (binned, binning):
        monkeypatch.setattr(module, "cached", contextlib.nullcontext)
    assert_same_rows(
        tree_training.cross_validate_grid(spark, awkward_dir).collect(), expected
    )


def cross_validate(trips, features, label, limits):
    return cross_validate_tree(
        trips.selectExpr("*", "pmod(hash(id), 2) AS fold"),
        features,
        label,
        [limits],
        "fold",
        2,
    )


@pytest.mark.parametrize(
    "fit", [fit_exact_tree, binned.fit_binned_tree, cross_validate]
)
def test_cleaning_and_tree_fitting_scan_trips_twice(spark, tiny_dir, fit):
    trips_df = read_table(spark, tiny_dir, "taxi_trips")
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit(
        clean_trips(trips_df.mapInArrow(track_rows_read, trips_df.schema)),
        FEATURES,
        DURATION,
        TreeLimits(2, 5),
    )
    assert rows_read.value == 2 * trips_df.count()


def test_approximate_roc_curve_shuffles_only_counts(spark, tiny_dir):
    plan = get_final_plan(fraud_scoring.roc_curve_approx(spark, tiny_dir))
    assert not re.search(r"partitioning\([^)]*(score|margin)|SortMergeJoin", plan)
