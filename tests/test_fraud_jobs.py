"""Check fraud queries that involve sampling or model fitting against NumPy, using the rows they return."""

import numpy as np
import pytest

from fitmill.domains.payments import DESCENT_FEATURES, FEATURES, SCALED_FEATURES
from fitmill.errors import InputError, TrainingDataError
from fitmill.jobs.fraud import run_fraud_job
from fitmill.plans import fraud_training, ingest_sql, shared_sql, whole_jobs
from tests.brute_force import (
    compute_gradient_descent_path,
    is_within_binomial_tolerance,
    log_loss,
    compute_min_log_loss,
    compute_pairwise_auc,
    sigmoid,
)
from tests.folders import run_sql, write_folder


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_payments(data_dir, subset):
    return run_sql(data_dir, f"WITH {shared_sql.PAYMENT_CTES} SELECT * FROM {subset}")


def join_with_inputs(result_df, input_pdf, join_key="txn_id"):
    """Join the result to its input rows, asserting a one-to-one match."""
    joined_pdf = result_df.toPandas().merge(
        input_pdf, on=[join_key, "label"], how="outer", validate="1:1", indicator=True
    )
    assert set(joined_pdf["_merge"]) == {"both"}
    return joined_pdf


def matrix(pdf, features):
    return pdf[list(features)].to_numpy(float)


def scaled(amounts):
    return (amounts - amounts.mean()) / amounts.std()


def assert_optimal_log_loss(margins, pdf, features, fit_intercept):
    labels = pdf.label.to_numpy(float)
    assert (
        log_loss(np.asarray(margins), labels)
        < compute_min_log_loss(matrix(pdf, features), labels, fit_intercept) + 1e-5
    )


def assert_balanced(pdf, is_sampled):
    n_fraud = (pdf.label == 1).sum()
    n_normal = (pdf.label == 0).sum()
    assert (
        is_sampled[pdf.label == 1].all()
        and not is_sampled[~pdf.label.isin([0, 1])].any()
    )
    assert is_within_binomial_tolerance(
        is_sampled[pdf.label == 0].sum(), n_normal, n_fraud / n_normal
    )


def assert_metrics(pdf, metric_names):
    test = pdf[pdf.dataset == "test"]
    class_fractions = np.array([np.mean(test.label == label) for label in (0, 1)])
    precisions = np.nan_to_num(
        [np.mean(test.label[test.prediction == label] == label) for label in (0, 1)]
    )
    recalls = np.array(
        [np.mean(test.prediction[test.label == label] == label) for label in (0, 1)]
    )
    expected = {
        "accuracy": np.mean(test.label == test.prediction),
        "weighted_precision": class_fractions @ precisions,
        "weighted_recall": class_fractions @ recalls,
        "weighted_f1": class_fractions
        @ np.nan_to_num(2 * precisions * recalls / (precisions + recalls)),
        "hard_auc": recalls.mean(),
        "fraud_precision": precisions[1],
        "fraud_recall": recalls[1],
        "auc": compute_pairwise_auc(test.margin, test.label),
    }
    assert (pdf.prediction == (pdf.margin > 0)).all()
    for name in metric_names:
        assert list(pdf[name].unique()) == pytest.approx([expected[name]])


@pytest.mark.parametrize(
    ("query", "intercept", "train_share"),
    [
        (whole_jobs.fraud_job_standard, True, 0.8),
        (whole_jobs.fraud_job_no_intercept, False, 0.75),
    ],
)
def test_csv_jobs_scale_balance_split_fit_and_evaluate(
    spark, folder, query, intercept, train_share
):
    result_df = query(spark, folder)
    pdf = join_with_inputs(result_df, load_payments(folder, "complete"))
    np.testing.assert_allclose(pdf.amount_scaled, scaled(pdf.amount), atol=1e-9)
    assert_balanced(pdf, pdf.dataset != "unused")
    train = pdf[pdf.dataset == "train"]
    assert is_within_binomial_tolerance(
        len(train), (pdf.dataset != "unused").sum(), train_share
    )
    assert_optimal_log_loss(train.margin, train, SCALED_FEATURES, intercept)
    assert_metrics(pdf, result_df.columns[6:])


def test_gradient_descent_job_trains_on_exactly_the_sampled_lines(spark, folder):
    input_pdf = run_sql(folder, ingest_sql.LOAD_TRANSACTIONS)
    pdf = join_with_inputs(
        whole_jobs.fraud_job_descent(spark, folder), input_pdf, "line_id"
    )
    assert_balanced(pdf, pdf.chosen)
    train = pdf[pdf.chosen]
    weights = compute_gradient_descent_path(
        matrix(train, DESCENT_FEATURES), train.label.to_numpy()
    )[-1]
    np.testing.assert_allclose(
        pdf.probability, sigmoid(matrix(pdf, DESCENT_FEATURES) @ weights), rtol=1e-9
    )
    assert (pdf.prediction == (pdf.probability >= 0.5)).all()
    assert list(pdf.train_accuracy.unique()) == pytest.approx(
        [np.mean(train.prediction == train.label)]
    )


@pytest.mark.parametrize(
    ("query", "features", "intercept"),
    [
        (fraud_training.logistic_fit, FEATURES, True),
        (fraud_training.logistic_fit_no_intercept, SCALED_FEATURES, False),
    ],
)
def test_reported_log_loss_matches_fitted_weights(
    spark, folder, query, features, intercept
):
    pdf = load_payments(folder, "usable").assign(
        amount_scaled=lambda payments: scaled(payments.amount)
    )
    terms = query(spark, folder).toPandas().set_index("term")
    assert list(terms.index) == ["intercept"] * intercept + list(features)
    margins = matrix(pdf, features) @ terms.weight[
        list(features)
    ].to_numpy() + terms.weight.get("intercept", 0)
    assert_optimal_log_loss(margins, pdf, features, intercept)
    assert set(terms.n_rows) == {len(pdf)}
    assert list(terms.log_loss.unique()) == pytest.approx(
        [log_loss(margins, pdf.label)]
    )


def test_true_rate_holdout_balances_only_training_set(spark, folder):
    pdf = join_with_inputs(
        fraud_training.fraud_holdout_true_rate(spark, folder),
        load_payments(folder, "usable"),
    )
    train_pool = pdf[pdf.dataset != "test"]
    train = pdf[pdf.dataset == "train"]
    assert is_within_binomial_tolerance(len(train_pool), len(pdf), 0.8)
    assert_balanced(train_pool, train_pool.dataset == "train")
    assert_optimal_log_loss(train.margin, train, FEATURES, True)
    assert_metrics(pdf, ["fraud_precision", "fraud_recall", "auc"])


def test_each_fold_is_scored_by_optimal_model_fit_on_other_folds(spark, folder):
    pdf = join_with_inputs(
        fraud_training.fraud_cross_validate(spark, folder),
        load_payments(folder, "usable"),
    ).assign(one=1)
    assert set(pdf.fold) == set(range(5))
    for fold, validation in pdf.groupby("fold"):
        assert is_within_binomial_tolerance(len(validation), len(pdf), 0.2)
        weights = np.linalg.lstsq(
            matrix(validation, [*FEATURES, "one"]), validation.margin, rcond=None
        )[0]
        train = pdf[pdf.fold != fold]
        assert_optimal_log_loss(
            matrix(train, [*FEATURES, "one"]) @ weights, train, FEATURES, True
        )
        assert list(validation.fold_auc.unique()) == pytest.approx(
            [compute_pairwise_auc(validation.margin, validation.label)]
        )


def test_backtest_trains_on_first_day_and_tests_on_later_days(spark, folder):
    pdf = load_payments(folder, "usable")
    train = pdf[pdf.time_sec < 86_400]
    test = pdf[pdf.time_sec >= 86_400]
    learners = {
        row.learner: row
        for row in fraud_training.fraud_learner_backtest(spark, folder).collect()
    }

    def compute_margins(name, split):
        return (
            matrix(split, FEATURES) @ learners[name].weights + learners[name].intercept
        )

    assert_optimal_log_loss(
        compute_margins("with_intercept", train), train, FEATURES, True
    )
    no_intercept_model = learners["no_intercept"]
    scaled_train = train.assign(amount_scaled=scaled(train.amount))
    assert_optimal_log_loss(
        compute_margins("no_intercept", train), scaled_train, SCALED_FEATURES, False
    )
    assert no_intercept_model.intercept == pytest.approx(
        -no_intercept_model.weights[-1] * train.amount.mean()
    )
    expected_weights = compute_gradient_descent_path(
        matrix(train, DESCENT_FEATURES), train.label.to_numpy()
    )[-1]
    assert [
        learners["descent"].intercept,
        *learners["descent"].weights,
    ] == pytest.approx([0, 0, *expected_weights])
    for name, row in learners.items():
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.test_accuracy == pytest.approx(
            np.mean((compute_margins(name, test) > 0) == test.label)
        )
        assert row.test_auc == pytest.approx(
            compute_pairwise_auc(compute_margins(name, test).round(11), test.label)
        )


def test_backtest_with_empty_test_period_returns_null_metrics(
    spark, awkward_dir, tmp_path
):
    first_day_dir = write_folder(
        awkward_dir,
        tmp_path,
        {"card_transactions": "FROM {table} WHERE time_sec < 86400"},
    )
    metrics_df = fraud_training.fraud_learner_backtest(spark, first_day_dir).select(
        "n_test", "test_accuracy", "test_auc"
    )
    assert metrics_df.collect() == [(0, None, None)] * 3


def test_backtest_raises_when_training_period_has_no_fraud(spark, tiny_dir, tmp_path):
    filter_sql = "FROM {table} WHERE label = 0 OR time_sec >= 86400"
    late_fraud_dir = write_folder(tiny_dir, tmp_path, {"card_transactions": filter_sql})
    with pytest.raises(
        TrainingDataError, match="training period has 0 rows with label 1"
    ):
        fraud_training.fraud_learner_backtest(spark, late_fraud_dir)


def test_csv_job_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "cards.csv").write_text(
        ",".join([*FEATURES, "label"]) + "\n" + "1," * 30 + "yes\n"
    )
    with pytest.raises(
        InputError, match="cards.csv.*label must be of type int, but holds: yes"
    ):
        run_fraud_job(spark, str(tmp_path / "cards.csv"))


def test_csv_job_raises_on_inconsistent_column_order(spark, tmp_path):
    for name, columns in (
        ("a.csv", [*FEATURES, "label"]),
        ("b.csv", ["label", *FEATURES]),
    ):
        (tmp_path / name).write_text(",".join(columns) + "\n" + "1," * 30 + "0\n")
    with pytest.raises(InputError, match="header does not conform"):
        run_fraud_job(spark, str(tmp_path))
