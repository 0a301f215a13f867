import math
import random

import pytest
from pyspark.sql import functions as F

from fitmill.operators import running_totals as module
from fitmill.operators.running_totals import running_totals
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows


def compute_expected_totals(rows):
    rows = [row for row in rows if row[1] is not None]
    for key, value in {row[:2] for row in rows}:
        group = [(x, weight) for row_key, x, weight in rows if row_key == key]
        yield (
            key,
            value,
            min((x for x, _ in group if x > value), default=None),
            sum(weight for x, weight in group if x == value),
            sum(weight for x, weight in group if x <= value),
            sum(weight for _, weight in group),
        )


@pytest.fixture(scope="module")
def uneven_rows():
    """Return skewed rows with a hot key, one very frequent value, and some null keys and values."""
    rng = random.Random(1)
    values = [
        None,
        -math.inf,
        math.inf,
        -0.0,
        0.0,
        *[2.5] * 60,
        *(rng.gauss(0, 100) for _ in range(120)),
    ]
    keys = ["hot"] * 8 + [None, "", "a", "b"]
    return [
        (rng.choice(keys), rng.choice(values), rng.randint(-5, 9)) for _ in range(600)
    ]


@pytest.mark.parametrize(
    ("rows_per_slice", "max_cuts"), [(10**9, 100), (100, 100), (4, 1000), (4, 5)]
)
def test_totals_are_independent_of_slice_boundaries(
    spark, monkeypatch, uneven_rows, rows_per_slice, max_cuts
):
    monkeypatch.setattr(module, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(module, "MAX_CUTS", max_cuts)
    df = create_local_dataframe(spark, uneven_rows, "key string, x double, weight int")
    totals_df = running_totals(df, ["key"], "x", {"w": F.col("weight")})
    actual = totals_df.select(
        "key", "x", "next_value", "w", "w_upto", "w_total"
    ).collect()
    assert_same_rows(actual, compute_expected_totals(uneven_rows))


def test_integers_beyond_double_precision_remain_distinct(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 16)
    totals_df = running_totals(
        spark.range(2**60, 2**60 + 1000), [], "id", {"n": F.lit(1)}
    )
    assert sorted(totals_df.select("id", "n_upto").collect()) == [
        (2**60 + i, i + 1) for i in range(1000)
    ]


def test_plan_executes_with_max_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 1)
    n_rows = module.MAX_CUTS * (module.SAMPLES_PER_SLICE + 1)
    df = spark.range(n_rows).selectExpr("id % 3 AS key", "id DIV 3 AS x")
    totals_df = running_totals(df, ["key"], "x", {"n": F.lit(1)})
    assert totals_df.agg(F.count_if(F.expr("n_upto = x + 1"))).first()[0] == n_rows


def test_single_group_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = running_totals(
        session.range(40_000).withColumn("key", F.lit(1)),
        ["key"],
        "id",
        {"n": F.lit(1)},
    )
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id()).agg(F.count("n_upto")).collect()
    )
    assert max(count for _, count in partition_counts) < 40_000 / 3


def test_collected_sample_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 16)
    monkeypatch.setattr(module, "MAX_CUTS", 100)
    sample_budget = 100 * module.SAMPLES_PER_SLICE
    dataframe_cls = type(spark.range(0))
    collected_counts = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        # A limit would hide how many rows the tasks send before it is applied.
        assert "Limit" not in df._jdf.queryExecution().optimizedPlan().toString()
        collected_counts.append(df.count())
        return original_collect(df)

    for n_rows in (20_000, 200_000):
        with monkeypatch.context() as patch:
            patch.setattr(dataframe_cls, "collect", spy_collect)
            totals_df = running_totals(spark.range(n_rows), [], "id", {"n": F.lit(1)})
        assert totals_df.agg(F.count_if(F.expr("n_upto = id + 1"))).first()[0] == n_rows
    assert collected_counts == pytest.approx(
        [sample_budget] * 2, abs=5 * math.sqrt(sample_budget)
    )


def test_empty_input_returns_no_totals(spark):
    assert running_totals(spark.range(0), [], "id", {"n": F.lit(1)}).collect() == []
