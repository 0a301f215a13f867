import pytest
from pyspark.sql import functions as F

from fitmill.operators import lookup
from fitmill.operators.lookup import join_lookup, join_on_keys
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", limit)
    df = create_local_dataframe(
        spark, [(1,), (None,)] * 30 + [(2,), (3,)], "key bigint"
    )
    lookup_df = create_local_dataframe(
        spark,
        [(1, "hot"), (None, "null"), (2, "two"), (4, "unused")],
        "key int, fact string",
    )
    joined_df = join_lookup(df, lookup_df, ["key"], "left")
    assert_same_rows(
        joined_df.collect(), [(1, "hot"), (None, "null")] * 30 + [(2, "two"), (3, None)]
    )
    assert (
        strategy
        in joined_df._jdf.queryExecution().sparkPlan().toString().split("\n")[1]
    )
    assert_same_rows(join_lookup(df, lookup_df, ["key"], "left_anti").collect(), [(3,)])


def test_shuffle_join_splits_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 100)
    session = spark.newSession()
    for conf_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 20_000, numPartitions=40).selectExpr(
        "id * (id % 2) AS key", "md5(string(id)) AS load"
    )
    joined_df = join_lookup(skewed_df, session.range(20_000).toDF("key"), ["key"])
    rows_per_partition = [
        n
        for _, n in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("load"))
        .collect()
    ]
    assert sum(rows_per_partition) == 20_000 and max(rows_per_partition) < 20_000 / 4


def test_join_keys_with_hash_collision_do_not_match(spark):
    """Spark's hash skips nulls, so these two keys collide."""
    left_df = create_local_dataframe(spark, [(1, None), (None, 1)], "a int, b int")
    right_df = create_local_dataframe(
        spark, [(1, None, "first")], "a int, b int, fact string"
    )
    assert_same_rows(
        join_on_keys(left_df, right_df, ["a", "b"], "left").collect(),
        [(1, None, "first"), (None, 1, None)],
    )
