import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.errors import TrainingDataError
from fitmill.operators.logistic import descent
from fitmill.operators.logistic.blocks import dense_blocks
from fitmill.operators.logistic.descent import (
    run_gradient_descent,
    fit_gradient_descent,
)
from fitmill.operators.logistic.fitting import fit_logistic, with_out_of_fold_margin
from fitmill.operators.logistic.model import (
    LogisticModel,
    label_by_probability,
    mean_gradients,
    with_margin,
    with_margins,
)
from fitmill.operators.scaling import Scaler
from fitmill.runtime import create_local_dataframe
from tests.brute_force import (
    compute_gradient_descent_path,
    log_loss,
    compute_min_log_loss,
    sigmoid,
)
from tests.comparison import assert_same_rows

FEATURES = ["a", "b", "c"]


def examples(spark, x, y):
    return create_local_dataframe(
        spark,
        np.column_stack([x, y]).tolist(),
        "a double, b double, c double, label double",
    )


def make_overlapping_classes(n_rows=400):
    """Generate two overlapping classes whose last feature is large and skewed, like an unscaled amount."""
    rng = np.random.default_rng(6)
    x = np.column_stack(
        [
            rng.normal(0, 1, n_rows),
            rng.standard_t(3, n_rows),
            rng.lognormal(3, 1.3, n_rows),
        ]
    )
    return x, (rng.random(n_rows) < sigmoid(x @ [1.5, -0.5, 0.01] - 1)).astype(float)


def make_dataset_variants():
    x, y = make_overlapping_classes()
    x_with_outlier = x.copy()
    x_with_outlier[np.argmax(y), 2] = 1e9
    return {
        "overlapping": (x, y),
        "separable": (x, (x[:, 0] > x[:, 1]).astype(float)),
        "partly_separable": (np.column_stack([x[:, :2], y * (x[:, 2] > 50)]), y),
        "collinear": (np.column_stack([x[:, :2], x[:, 0] - 2 * x[:, 1]]), y),
        "large_offset": (x + [0, 0, 1e6], y),
        "extreme_outlier": (x_with_outlier, y),
    }


@pytest.mark.parametrize("intercept", [True, False])
@pytest.mark.parametrize("variant", make_dataset_variants())
def test_fit_converges_to_minimum_log_loss(spark, variant, intercept):
    x, y = make_dataset_variants()[variant]
    fit = fit_logistic(examples(spark, x, y), FEATURES, "label", intercept=intercept)
    loss = log_loss(x @ fit.model.weight_list(FEATURES) + fit.model.intercept, y)
    assert intercept or fit.model.intercept == 0
    assert loss < compute_min_log_loss(x, y, intercept) + 1e-5
    assert (fit.n_rows, fit.log_loss) == pytest.approx((len(y), loss))


@pytest.mark.parametrize("intercept", [True, False])
def test_constant_feature_has_zero_weight(spark, intercept):
    x, y = make_overlapping_classes()
    x[:, 1] = 0.1
    assert (
        fit_logistic(
            examples(spark, x, y), FEATURES, "label", intercept=intercept
        ).model.weights["b"]
        == 0
    )


def test_fit_requires_both_classes_in_valid_rows(spark):
    df = examples(
        spark, [[1, 2, 3], [2, 3, 4], [math.nan, 1, 1], [1, 1, 1]], [0, 0, 1, 2]
    )
    with pytest.raises(TrainingDataError, match="0 rows with label 1"):
        fit_logistic(df, FEATURES, "label")


def test_raises_when_one_fold_contains_all_positives(spark):
    df = examples(spark, *make_overlapping_classes()).withColumn(
        "fold", F.expr("if(label = 1 OR a > 0, 1, 0)")
    )
    with pytest.raises(TrainingDataError, match="fold 1"):
        with_out_of_fold_margin(df, FEATURES, "label", "fold", 2)


def test_gradient_descent_step_uses_mean_gradient(spark):
    df = examples(spark, [[1, 2, 0], [3, -2, 0]], [1, 0])
    gradients = mean_gradients(
        df, {"zero": LogisticModel({})}, FEATURES, "label"
    ).collect()
    assert_same_rows(
        gradients,
        [("zero", "a", 0.5, 2), ("zero", "b", -1.0, 2), ("zero", "c", 0.0, 2)],
    )
    model = fit_gradient_descent(df, FEATURES, "label", steps=1).model
    assert model.weights == pytest.approx({"a": -5e-5, "b": 1e-4, "c": 0})


@pytest.mark.parametrize(
    ("rates", "steps"), [((1e-5, 1e-4, 1e-3), 100), ((1e-4,), 300), ((0.02, 50.0), 12)]
)
def test_gradient_descent_matches_reference_implementation(spark, rates, steps):
    """The last case uses excessive learning rates, so the weights oscillate and forecasts of later steps fail."""
    x, y = make_overlapping_classes()
    df = examples(spark, np.vstack([x, [math.inf, 0, 0]]), [*y, 1])
    with dense_blocks(df, FEATURES, "label") as blocks:
        paths = run_gradient_descent(blocks, rates, steps)
    assert blocks.n_rows == len(y)
    for rate, path in zip(rates, paths, strict=True):
        np.testing.assert_allclose(
            path,
            compute_gradient_descent_path(x, y, rate, steps),
            rtol=1e-8,
            atol=1e-14,
        )


def test_100_gradient_descent_steps_take_at_most_12_passes(spark, monkeypatch):
    passes, compute_gradients = [], descent._slopes
    monkeypatch.setattr(
        descent, "_slopes", lambda *args: passes.append(1) or compute_gradients(*args)
    )
    fit_gradient_descent(
        examples(spark, *make_overlapping_classes()), FEATURES, "label"
    )
    assert len(passes) <= 12


def test_margin_requires_finite_features_even_with_zero_weight(spark):
    df = create_local_dataframe(
        spark,
        [(1, 2.0, 5.0), (2, 2.0, None), (3, 2.0, math.inf)],
        "id int, a double, b double",
    )
    model = LogisticModel({"a": -3.0, "b": 0.0}, 1.0)
    expected = [(1, -5.0), (2, None), (3, None)]
    assert_same_rows(with_margin(df, model).select("id", "margin").collect(), expected)
    assert_same_rows(
        with_margins(df, {"m": model}, ["a", "b"]).select("id", "margin").collect(),
        expected,
    )
    assert with_margins(df, {}, ["a", "b"]).isEmpty()


def test_inclusive_and_exclusive_thresholds_differ_only_at_boundary(spark):
    p = F.col("p")
    df = create_local_dataframe(spark, [(0.4,), (0.5,), (0.6,), (None,)], "p double")
    labels_df = df.select(
        label_by_probability(p), label_by_probability(p, inclusive=True)
    )
    assert labels_df.collect() == [(0, 0), (0, 1), (1, 1), (None, None)]


def test_without_scaling_absorbs_centering_into_intercept():
    model = LogisticModel({"a": 1.0, "scaled": 6.0}).without_scaling(
        "scaled", Scaler("raw", 10.0, 2.0)
    )
    assert model == LogisticModel({"a": 1.0, "raw": 3.0}, -30.0)
