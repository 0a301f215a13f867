"""End-to-end tests for the trip jobs, validated against NumPy calculations on the returned rows."""

import logging

import numpy as np
import pytest

from fitmill.domains.trips import FEATURES
from fitmill.jobs.trips import BINNED, CROSS_VALIDATED, run_cross_validated_job
from fitmill.operators.trees.binned import fit_binned_tree
from fitmill.plans import ingest_sql, shared_sql, whole_jobs
from fitmill.sources.csv_files import export_csv
from fitmill.sources.predictions import PredictionFolder
from fitmill.sources.tables import read_table
from tests.brute_force import (
    predict_with_exact_tree,
    is_within_binomial_tolerance,
    find_leaf,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.folders import run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def remove_outliers(trips):
    for column in ("distance_km", "trip_duration"):
        q1, q3 = trips[column].quantile([0.25, 0.75])
        trips = trips[trips[column].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    return trips


def join_with_inputs(results, inputs):
    joined = results.merge(
        inputs, on=["line_id", "id"], how="outer", validate="1:1", indicator=True
    )
    assert set(joined["_merge"]) == {"both"}
    return joined


def assert_good_binned_fit(train, features):
    """Assert that each prediction equals its leaf mean and the training MSE is close to an exact tree's."""
    x = train[list(features)].to_numpy(float)
    y = train.trip_duration.to_numpy(float)
    leaves = train.groupby("prediction").trip_duration
    assert len(leaves) <= 32 and leaves.size().min() >= 5
    np.testing.assert_allclose(leaves.mean(), leaves.mean().index)
    max_mse_ratio = 1.1 if len(y) >= 2000 else 1.3
    assert np.mean((train.prediction - y) ** 2) <= max_mse_ratio * np.mean(
        (predict_with_exact_tree(x, y, x) - y) ** 2
    )


def errors(rows):
    residuals = rows.prediction - rows.trip_duration
    mse = np.mean(residuals**2)
    r2 = 1 - mse / np.var(rows.trip_duration)
    return {
        "n_rows": len(rows),
        "mse": mse,
        "rmse": np.sqrt(mse),
        "mae": residuals.abs().mean(),
        "r2": r2,
    }


def test_exact_job_fits_train_set_and_reports_test_metrics(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "fitmill"):
        result = whole_jobs.trip_job_exact_tree(spark, folder).toPandas()
    trips = join_with_inputs(
        result, remove_outliers(run_sql(folder, ingest_sql.LOAD_LABELED_TRIPS))
    )
    train = trips[trips.dataset == "train"]
    test = trips[trips.dataset == "test"]
    assert (trips.actual == trips.trip_duration).all() and len(train) + len(
        test
    ) == len(trips)
    assert is_within_binomial_tolerance(len(train), len(trips), 0.8)
    x_train, x_all = (
        subset[list(FEATURES)].to_numpy(float) for subset in (train, trips)
    )
    np.testing.assert_allclose(
        trips.prediction,
        predict_with_exact_tree(x_train, train.actual.to_numpy(), x_all),
    )
    for metric in ("rmse", "mae", "r2"):
        assert list(trips[metric].unique()) == pytest.approx([errors(test)[metric]])
    assert "distance_km <= " in caplog.text and caplog.text.count("Holdout row") == 10


def test_binned_job_fits_train_set_and_scores_all_requests(spark, folder):
    result = whole_jobs.trip_job_binned(spark, folder).toPandas()
    labeled_trips = run_sql(folder, ingest_sql.LOAD_LABELED_TRIPS)
    valid_trips = labeled_trips.query(
        "distance_km > 0 and passenger_count > 0 and trip_duration > 0"
    )
    trips = join_with_inputs(
        result[result.origin == "trip"], remove_outliers(valid_trips)
    )
    requests = join_with_inputs(
        result[result.origin == "request"],
        run_sql(folder, ingest_sql.LOAD_UNLABELED_TRIPS),
    )
    train = trips[trips.dataset == "train"]
    assert set(trips.dataset) == {
        "train",
        "validation",
    } and is_within_binomial_tolerance(len(train), len(trips), 0.8)
    assert_good_binned_fit(train, BINNED.features)
    assert set(requests.dataset) == {"scoring"} and requests.actual.isna().all()
    tree = fit_binned_tree(
        spark.createDataFrame(train[[*BINNED.features, "actual"]]),
        BINNED.features,
        "actual",
    )
    for rows in (trips, requests):
        assert list(rows.prediction) == pytest.approx(
            [find_leaf(tree, row).prediction for _, row in rows.iterrows()]
        )


def test_cross_validated_job_refits_on_all_inliers_and_writes_predictions(
    spark, folder, tmp_path
):
    paths = [
        export_csv(read_table(spark, folder, name))
        for name in ("taxi_trips", "trip_requests")
    ]
    (tmp_path / "stale.csv").write_text("id,trip_duration\nstale,1.0\n")
    output = PredictionFolder(str(tmp_path), supersede=True)
    run = run_cross_validated_job(spark, *paths, output)

    inliers = run.trips.where("dataset != 'outlier'").toPandas()
    assert is_within_binomial_tolerance(
        (inliers.dataset == "train").sum(), len(inliers), 0.8
    )
    assert_good_binned_fit(inliers, CROSS_VALIDATED.features)
    report = run.report()
    for dataset in ("train", "validation"):
        assert report["metrics"][dataset] == pytest.approx(
            errors(inliers[inliers.dataset == dataset])
        )
    assert (
        len(report["fold_rmse"]) == 5
        and np.mean(report["fold_rmse"]) > errors(inliers)["rmse"]
    )
    assert (report["limits"], report["n_features"]) == (
        {"max_depth": 5, "min_rows": 5},
        10,
    )
    assert sum(report["importances"].values()) == pytest.approx(1)
    assert_same_rows(
        output.read(spark).collect(), run.requests.select("id", "prediction").collect()
    )


def test_cross_validated_job_returns_all_valid_trips_and_all_requests(
    spark, awkward_dir
):
    result_df = whole_jobs.trip_job_cross_validated(spark, awkward_dir)
    expected_sql = f"""
        WITH {shared_sql.TRIP_CTES}
        SELECT 'trip' AS origin, id, pickup_datetime, distance_km, trip_duration AS actual, scorable FROM valid
        UNION ALL SELECT 'request', id, pickup_datetime, distance_km, NULL, scorable FROM requests
    """
    deterministic_df = result_df.selectExpr(
        *result_df.columns[:5], "prediction IS NOT NULL AS scorable"
    )
    assert_matches_sql(deterministic_df, expected_sql, awkward_dir)


def test_comparison_recommends_best_job_on_shared_holdout(spark, data_dir):
    jobs = whole_jobs.trip_job_comparison(spark, data_dir).toPandas().set_index("job")
    n_trips = len(run_sql(data_dir, ingest_sql.LOAD_LABELED_TRIPS))
    n_requests = len(run_sql(data_dir, ingest_sql.LOAD_UNLABELED_TRIPS))
    assert (
        jobs.n_holdout.nunique() == 1
        and (jobs.n_fitted + jobs.n_holdout < n_trips).all()
    )
    assert list(jobs.index[jobs.is_recommended]) == [jobs.holdout_rmse.idxmin()]
    assert (jobs.n_requests == n_requests).all() and (
        (jobs.request_max_shift == 0) == jobs.is_recommended
    ).all()
    # Only the binned job excludes the distance feature, which explains most of the variance in duration.
    assert jobs.holdout_r2.drop("binned").min() > max(0.4, jobs.holdout_r2["binned"])


def test_preview_returns_first_test_rows_of_exact_job(spark, tiny_dir):
    test_df = whole_jobs.trip_job_exact_tree(spark, tiny_dir).where("dataset = 'test'")
    preview_df = whole_jobs.preview_predictions(spark, tiny_dir)
    common_columns = ["line_id", "actual", "prediction"]
    assert preview_df.columns == ["line_id", *FEATURES, "actual", "prediction"]
    assert (
        preview_df.select(*common_columns).collect()
        == sorted(test_df.select(*common_columns).collect())[:10]
    )


def test_summary_marks_both_datasets_in_sample_and_reports_cross_validation_rmse(
    spark, tiny_dir
):
    train, validation = sorted(whole_jobs.tree_summary(spark, tiny_dir).collect())
    assert (
        (train.dataset, validation.dataset) == ("train", "validation")
        and train.in_sample
        and validation.in_sample
    )
    assert is_within_binomial_tolerance(
        train.n_rows, train.n_rows + validation.n_rows, 0.8
    )
    assert (
        train.mae < train.rmse == pytest.approx(train.mse**0.5)
        and train.rmse < train.mean_fold_rmse
    )
    assert (train.tree_depth, train.n_features, train.max_depth, train.min_rows) == (
        5,
        10,
        5,
        5,
    )
    importances_df = whole_jobs.cross_validated_tree_importances(
        spark, tiny_dir
    ).select("feature", "importance")
    assert_same_rows(train.importances, importances_df.collect())


def test_importances_match_values_recomputed_from_reported_quartiles_and_splits(
    spark, folder
):
    rows = whole_jobs.cross_validated_tree_importances(spark, folder).collect()
    trips = run_sql(folder, f"WITH {shared_sql.TRIP_CTES} SELECT * FROM valid")
    for column, (q1, q3) in {
        "trip_duration": rows[0][5:7],
        "distance_km": rows[0][7:9],
    }.items():
        for quartile, probability in ((q1, 0.25), (q3, 0.75)):
            low, high = trips[column].quantile([probability - 0.01, probability + 0.01])
            assert low - 1e-12 <= quartile <= high + 1e-12
        trips = trips[
            trips[column].between(
                q1 - 1.5 * (q3 - q1) - 1e-12, q3 + 1.5 * (q3 - q1) + 1e-12
            )
        ]
    assert [(row.feature, row.n_rows) for row in rows] == [
        (name, len(trips)) for name in CROSS_VALIDATED.features
    ]

    def sum_squared_errors(subset):
        return len(subset) * subset.trip_duration.var(ddof=0)

    trips_by_node = {1: trips}
    gains = dict.fromkeys(CROSS_VALIDATED.features, 0)
    splits = sorted(
        (*split, row.feature)
        for row in rows
        for split in zip(row.split_nodes, row.thresholds)
    )
    for node_id, threshold, feature in splits:
        children = [
            subset
            for _, subset in trips_by_node[node_id].groupby(
                trips_by_node[node_id][feature] > threshold
            )
        ]
        trips_by_node[2 * node_id], trips_by_node[2 * node_id + 1] = children
        gains[feature] += sum_squared_errors(trips_by_node[node_id]) - sum(
            map(sum_squared_errors, children)
        )
    assert [row.importance for row in rows] == pytest.approx(
        [gain / sum(gains.values()) for gain in gains.values()]
    )
