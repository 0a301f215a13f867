import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fitmill import runtime
from fitmill.errors import ConfigurationError
from fitmill.runtime import cached, map_concurrently, materialize, create_scratch_folder
from tests.comparison import assert_same_rows


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    spark, monkeypatch
):
    session = spark.newSession()
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    (file_uri,) = materialize(session.range(3).coalesce(1), "test").inputFiles()
    assert file_uri.startswith(Path(tempfile.gettempdir(), "fitmill-test-").as_uri())


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://cluster:7077", "k8s://cluster", "local-cluster[2,1,1024]"],
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_materialize_prevents_recomputation_of_nondeterministic_values(spark):
    df = materialize(
        spark.range(20).select(
            F.expr("java_method('java.lang.System', 'nanoTime') AS t")
        ),
        "test",
    )
    assert_same_rows(df.collect(), df.select("t").collect())


def test_cached_unpersists_on_exception(spark):
    df = spark.range(11)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_cached_preserves_existing_cache(spark):
    with cached(spark.range(12)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory


def test_rebalancing_to_single_partition_avoids_group_by_shuffle(spark):
    df = runtime.rebalance_partitions(
        spark.range(0, 200, 1, 2).filter("id < 100"), 100, fullest_partition=100
    )
    counts_df = df.groupBy(F.col("id") % 2).count()
    assert_same_rows(counts_df.collect(), [(0, 50), (1, 50)])
    assert (
        "hashpartitioning"
        not in counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [30, 2, 10]) == [
        30,
        2,
        10,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
