import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.errors import TrainingDataError
from fitmill.operators import sampling
from fitmill.operators.sampling import (
    undersampling_condition,
    sample_rows,
    assign_split,
    undersample,
    with_shuffle_position,
)
from fitmill.plans import payment_preparation, shared_sql, trip_preparation
from tests.brute_force import is_within_binomial_tolerance
from tests.comparison import assert_same_rows
from tests.folders import connect, run_sql, write_folder

RANDOM_QUERIES = [
    payment_preparation.seeded_shuffle,
    payment_preparation.bernoulli_sample,
    payment_preparation.undersample_majority,
    trip_preparation.train_test_split,
    trip_preparation.kfold_assign,
]


@pytest.fixture(scope="module")
def reordered_dir(data_dir, tmp_path_factory):
    sql_by_table = dict.fromkeys(
        ["card_transactions", "taxi_trips"], "SELECT * FROM {table} ORDER BY 3 DESC"
    )
    return write_folder(data_dir, tmp_path_factory.mktemp("reordered"), sql_by_table)


@pytest.mark.parametrize("query", RANDOM_QUERIES)
def test_random_queries_depend_on_seed_not_row_order(
    spark, data_dir, reordered_dir, query
):
    result_df = query(spark, data_dir)
    assert_same_rows(query(spark, reordered_dir).collect(), result_df.collect())
    assert not query(spark, data_dir, seed=1).exceptAll(result_df).isEmpty()


def test_bernoulli_sample_is_uniform_across_labels_and_id_deciles(spark, data_dir):
    payments = run_sql(
        data_dir,
        "SELECT *, ntile(10) OVER (ORDER BY txn_id) AS tenth FROM card_transactions",
    )
    sampled_ids = (
        payment_preparation.bernoulli_sample(spark, data_dir).toPandas().txn_id
    )
    assert sampled_ids.is_unique
    for group_col in ("label", "tenth"):
        for _, group in payments.groupby(group_col):
            assert len(group) < 20 or is_within_binomial_tolerance(
                group.txn_id.isin(sampled_ids).sum(), len(group), 0.1
            )


def test_sample_rows_handles_boundary_and_invalid_fractions(spark):
    assert [
        sample_rows(spark.range(500), "id", fraction, 1).count() for fraction in (0, 1)
    ] == [0, 500]
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(5), "id", 1.5, 1)


def test_undersampling_keeps_all_fraud_rows_and_approximately_balances_classes(
    spark, data_dir
):
    valid_payments = run_sql(
        data_dir, f"WITH {shared_sql.PAYMENT_CTES} SELECT txn_id, label FROM usable"
    )
    sample = payment_preparation.undersample_majority(spark, data_dir).toPandas()
    n_fraud = (valid_payments.label == 1).sum()
    n_normal = (valid_payments.label == 0).sum()
    assert sample.txn_id.is_unique and sample.txn_id.isin(valid_payments.txn_id).all()
    assert (sample.label == 1).sum() == n_fraud
    assert is_within_binomial_tolerance(
        (sample.label == 0).sum(), n_normal, n_fraud / n_normal
    )


def test_undersampling_keeps_negative_minority_and_drops_invalid_labels(spark):
    label = F.expr(
        "CASE WHEN id < 10 THEN 0 WHEN id < 90 THEN 1 WHEN id < 95 THEN 2 END"
    )
    df = spark.range(100).withColumn("label", label)
    assert undersample(df, "label", "id", 1).count() == 90


@pytest.mark.parametrize("label", [0, 1])
def test_undersampling_requires_both_classes(spark, label):
    with pytest.raises(TrainingDataError, match="Both classes"):
        undersample(spark.range(10).withColumn("label", F.lit(label)), "label", "id", 1)


def test_undersampling_and_splitting_are_independent_with_same_seed(spark):
    df = spark.range(20_000).withColumn("label", (F.col("id") < 1000).cast("int"))
    sampled_df = df.where(
        undersampling_condition(df, "label", "id", 7) & (F.col("label") == 0)
    )
    assert is_within_binomial_tolerance(
        sampled_df.where(assign_split("id", 0.75, 7) == "test").count(),
        sampled_df.count(),
        0.25,
    )


@pytest.mark.parametrize(
    ("query", "chances"),
    [
        (trip_preparation.train_test_split, {"train": 0.8, "test": 0.2}),
        (trip_preparation.kfold_assign, dict.fromkeys(range(5), 0.2)),
    ],
)
def test_each_trip_is_assigned_to_one_split_without_bias(
    spark, data_dir, query, chances
):
    result_df = query(spark, data_dir)
    source_rows = (
        connect(data_dir)
        .sql("SELECT id, pickup_datetime, trip_duration FROM taxi_trips")
        .fetchall()
    )
    assert_same_rows((row[:3] for row in result_df.collect()), source_rows)
    trips = result_df.toDF("id", "time", "duration", "side").toPandas()
    assert (
        set(trips.side) == set(chances)
        and trips.groupby("id").side.nunique().max() == 1
    )
    unique_trips = trips.drop_duplicates("id", keep=False)
    monthly_groups = [
        group for _, group in unique_trips.groupby(unique_trips.time.dt.month)
    ]
    for group in (
        unique_trips,
        unique_trips[unique_trips.duration > unique_trips.duration.median()],
        *monthly_groups,
    ):
        assert all(
            is_within_binomial_tolerance(
                (group.side == split).sum(), len(group), probability
            )
            for split, probability in chances.items()
        )


def test_shuffle_positions_form_deterministic_uncorrelated_permutation(
    spark, monkeypatch
):
    n_rows = 5000
    single_bucket_rows = (
        with_shuffle_position(spark.range(n_rows), "id", 3).orderBy("id").collect()
    )
    monkeypatch.setattr(sampling, "ROWS_PER_PILE", 3)
    assert (
        with_shuffle_position(spark.range(n_rows).repartition(5), "id", 3)
        .orderBy("id")
        .collect()
        == single_bucket_rows
    )
    positions = np.array([row.shuffle_position for row in single_bucket_rows])
    assert sorted(positions) == list(range(1, n_rows + 1))
    for x, y in ((positions, np.arange(n_rows)), (positions[1:], positions[:-1])):
        assert abs(np.corrcoef(x, y)[0, 1]) < 5 / np.sqrt(n_rows)
