import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F

from fitmill.operators import running_totals
from fitmill.operators.metrics.classification import (
    classification_metrics,
    threshold_sweep,
)
from fitmill.operators.metrics.ranking import (
    approximate_roc_curve,
    average_precision,
    area_under_roc,
    roc_curve,
)
from fitmill.operators.metrics.regression import largest_errors, regression_metrics
from fitmill.runtime import create_local_dataframe
from tests.brute_force import compute_pairwise_auc


def scores(spark, label_score_pairs):
    df = create_local_dataframe(spark, label_score_pairs, "label double, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


@pytest.fixture(scope="module")
def scored(spark):
    return scores(
        spark,
        [
            (1, 0.9),
            (1, 0.8),
            (0, 0.7),
            (0, 0.6),
            (1, 0.4),
            (0, 0.4),
            (0, 0.3),
            (0, 0.2),
        ],
    )


def test_classification_metrics_match_spark_ml(scored):
    metrics = classification_metrics(scored, "label").first()
    assert (metrics.tp, metrics.fp, metrics.tn, metrics.fn) == (2, 2, 3, 1)
    spark_ml_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for name, spark_ml_name in spark_ml_names.items():
        assert metrics[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=spark_ml_name).evaluate(scored)
        )
    hard_auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        scored
    )
    assert metrics.hard_auc == pytest.approx(hard_auc)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    )
    assert area_under_roc(scored, "label", "score").first() == pytest.approx(
        (3, 5, auc)
    )


def test_unpredicted_class_contributes_zero_to_weighted_precision(spark):
    metrics = classification_metrics(
        scores(spark, [(1, 0.1), (0, 0.1), (0, 0.1), (0, 0.1)]), "label"
    ).first()
    assert (
        metrics.positive_precision,
        metrics.weighted_precision,
        metrics.hard_auc,
    ) == (None, 0.75 * 0.75, 0.5)


def test_metrics_are_null_when_required_class_is_missing(spark):
    negatives_df = scores(spark, [(0, 0.1), (0, 0.9), (2, 0.5), (None, 0.5), (1, None)])
    assert classification_metrics(negatives_df, "label").first().hard_auc is None
    assert area_under_roc(negatives_df, "label", "score").first() == (0, 2, None)
    assert average_precision(negatives_df, "label", "score").first() == (2, 0, None)
    assert {
        row.true_positive_rate
        for row in roc_curve(negatives_df, "label", "score").collect()
    } == {None}
    assert (
        classification_metrics(negatives_df.limit(0), "label").first().accuracy is None
    )


def test_ranking_metrics_match_brute_force_across_many_slices(spark, monkeypatch):
    monkeypatch.setattr(running_totals, "ROWS_PER_SLICE", 50)
    rng = np.random.default_rng(5)
    labels = (rng.random(1500) < 0.1).astype(float)
    values = np.where(
        rng.random(1500) < 0.35, 0.5, (labels + rng.normal(0, 1, 1500)).round(2)
    )
    df = scores(spark, zip(labels, values))
    assert area_under_roc(df, "label", "score").first().auc == pytest.approx(
        compute_pairwise_auc(values, labels)
    )
    precisions = [labels[values >= value].mean() for value in values[labels == 1]]
    assert average_precision(
        df, "label", "score"
    ).first().average_precision == pytest.approx(np.mean(precisions))

    curve = roc_curve(df, "label", "score", n_points=100).orderBy("point_no").collect()
    assert [row.point_no for row in curve] == list(range(1, 101))
    assert [row.cut for row in curve] == sorted(values, reverse=True)[14::15]
    for row in curve:
        expected_rates = [
            np.mean(values[labels == label] >= row.cut) for label in (1, 0)
        ]
        assert [row.true_positive_rate, row.false_positive_rate] == pytest.approx(
            expected_rates
        )


@pytest.mark.parametrize("n_rows", [1, 30, 20_000])
def test_approximate_roc_curve_has_exact_rates_at_approximate_quantiles(spark, n_rows):
    rng = np.random.default_rng(6)
    labels = np.append(rng.random(n_rows - 1) < 0.3, 1.0)
    values = np.where(rng.random(n_rows) < 0.35, 0.5, labels + rng.normal(0, 1, n_rows))
    df = (
        scores(spark, zip(labels, values))
        .repartition(7)
        .selectExpr("*", "explode(array('a', null)) AS model")
    )
    curve = (
        approximate_roc_curve(df, "label", "score", ["model"], n_points=100)
        .toPandas()
        .sort_values("point_no")
    )
    assert len(curve) == 200 and set(curve.n_rows) == {n_rows}
    for _, points in curve.groupby("model", dropna=False):
        assert list(points.point_no) == list(range(1, 101))
        assert (
            points.cut.is_monotonic_decreasing and points.cut.iloc[-1] == values.min()
        )
        for row in points.itertuples():
            target_rank = n_rows * row.point_no / 100
            tolerance = n_rows / 100 + 1
            assert row.cut in values
            assert (
                np.sum(values > row.cut) + 1 - tolerance
                <= target_rank
                <= np.sum(values >= row.cut) + tolerance
            )
            assert row.true_positive_rate == pytest.approx(
                np.mean(values[labels == 1] >= row.cut)
            )
            assert n_rows == 1 or row.false_positive_rate == pytest.approx(
                np.mean(values[labels == 0] >= row.cut)
            )


def test_probability_equal_to_threshold_is_not_flagged(spark):
    thresholds = np.arange(101) / 100
    probabilities = np.concatenate(
        [thresholds, np.nextafter(thresholds[:-1], 1), np.nextafter(thresholds[1:], 0)]
    )
    df = create_local_dataframe(
        spark,
        [(p, 1, 2.0) for p in probabilities],
        "probability double, label int, amount double",
    )
    sweep = threshold_sweep(df, "label", "amount").collect()
    expected = {
        percent: int(np.sum(probabilities > percent / 100)) for percent in range(1, 100)
    }
    assert {row.threshold_percent: row.n_flagged for row in sweep} == expected
    assert all(row.value_caught == 2 * row.n_flagged for row in sweep)


def test_regression_metrics_match_spark_ml(spark):
    df = create_local_dataframe(
        spark,
        [(1, 2), (2, 2), (3, 2), (6, 4), (None, 1), (1, None)],
        "label double, prediction double",
    )
    metrics = regression_metrics(df, "label").first()
    assert metrics == pytest.approx((4, 1.5, 1.224745, 1, 0.571429), abs=1e-6)
    for name in ("mse", "rmse", "mae", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(df.dropna())
        )


def test_r2_is_null_for_constant_label(spark):
    df = create_local_dataframe(
        spark, [(0.1, 2)] * 999, "label double, prediction double"
    )
    assert regression_metrics(df, "label").first().r2 is None


def test_largest_errors_ranks_duplicates_separately_and_limits_before_shuffle(spark):
    rows = [
        ("m", "b", 0, 9),
        ("m", "b", 0, 9),
        ("m", "a", 9, 0),
        ("m", "c", 0, 1),
        ("n", "d", 0, 0),
    ]
    df = create_local_dataframe(
        spark, rows, "model string, id string, label int, prediction double"
    )
    top_errors_df = largest_errors(df, "label", ["model"], ["id"], 3)
    assert sorted(
        (row.model, row.error_rank, row.id) for row in top_errors_df.collect()
    ) == [
        ("m", 1, "a"),
        ("m", 2, "b"),
        ("m", 3, "b"),
        ("n", 1, "d"),
    ]
    assert "Partial" in top_errors_df._jdf.queryExecution().executedPlan().toString()
