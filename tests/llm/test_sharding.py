import random
import re
import zlib

import pytest

from fitmill.errors import OutputError
from fitmill.llm.sharding import kd_tree, shards
from fitmill.llm.sharding.kd_tree import build_kd_tree
from fitmill.llm.sharding.shards import assign_shards, write_shards
from fitmill.llm.tables import SCHEMAS
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_final_plan,
    generate_text,
    with_conflicting_columns,
)


def assert_contiguous_slots(assignment_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment_pdf.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents where one source and one text each cover a third of the rows; other texts appear twice."""
    rng = random.Random(1)
    texts = [
        generate_text(0, 8) if i % 3 == 0 else generate_text(i // 3 + 1, 4 + i // 3 % 9)
        for i in range(3000)
    ]
    rows = [
        (
            i,
            text,
            rng.choice(["en", "en", "de", None]),
            rng.choice(["hot", f"a{i % 7}", f"b{i % 5}"]),
            len(text),
        )
        for i, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"])


def test_kd_tree_splits_widest_dimension_at_weighted_median(spark, monkeypatch):
    monkeypatch.setattr(kd_tree, "HISTOGRAM_BINS", 2)
    rows = [
        (3, [0, 50]),
        (1, [10, 0]),
        (2, [20, 1]),
        (3, [900, 5]),
        (1, [990, 0]),
        (2, [1000, 9]),
    ]
    points_df = create_local_dataframe(spark, rows, "size bigint, keys array<bigint>")
    tree = build_kd_tree(points_df, 2, 12, 4)
    assert [
        (tree.nodes[node_id].dimension, tree.nodes[node_id].cut)
        for node_id in (1, 2, 3)
    ] == [(0, 20), (1, 1), (0, 900)]
    assert [partition for (partition,) in points_df.select(tree.part()).collect()] == [
        1,
        0,
        0,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize("n_shards", [1, 7])
def test_shards_are_balanced_under_skew_and_small_groups_are_colocated(
    skewed, monkeypatch, n_shards
):
    monkeypatch.setattr(shards, "ROWS_PER_RUN", 50)
    assignment_pdf = assign_shards(skewed, n_shards).toPandas()
    shard_sizes = assignment_pdf.groupby("shard")["size"].sum()
    assert sorted(assignment_pdf.doc_id) == list(range(3000)) and list(
        shard_sizes.index
    ) == list(range(n_shards))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= 2 * assignment_pdf[
        "size"
    ].max()
    shards_per_text = (
        assignment_pdf[assignment_pdf.doc_id % 3 > 0]
        .groupby("text_key")
        .shard.nunique()
    )
    assert set(shards_per_text) == {1}
    assert_contiguous_slots(assignment_pdf)


def test_target_size_sets_shard_count_and_assignment_ignores_input_partitioning(skewed):
    assignment_df = assign_shards(skewed, target_bytes=60_000)
    shard_sizes = assignment_df.toPandas().groupby("shard")["size"].sum()
    assert len(shard_sizes) == -(-shard_sizes.sum() // 60_000) > 1
    repartitioned_df = skewed.orderBy("text").repartition(5)
    assert_same_rows(
        assign_shards(repartitioned_df, target_bytes=60_000).collect(),
        assignment_df.collect(),
    )
    assert not re.search("Python|Arrow|SinglePartition", get_final_plan(assignment_df))


def test_shards_are_partitioned_by_metadata_dimensions(spark):
    docs = spark.range(100, 500).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 = 1 AS odd", "id % 4 AS kind"
    )
    assignment_df = assign_shards(docs, 4, dimensions=["odd", "kind"]).join(
        docs, "doc_id"
    )
    assert assignment_df.select("shard", "odd", "kind").distinct().count() == 4


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (3, "one"),
        (3, "other"),
        (99, "long " * 50_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assignment_df = assign_shards(docs, 5)
    expected = [
        (doc_id, len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(
        assignment_df.select("doc_id", "size", "text_crc32").collect(), expected
    )
    assert_contiguous_slots(assignment_df.toPandas())

    write_shards(docs, assignment_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("shard").collect(), docs.drop("shard").collect())
    assert_same_rows(
        written_df.select("doc_id", "shard").collect(),
        assignment_df.select("doc_id", "shard").collect(),
    )
    with pytest.raises(OutputError, match="already exists"):
        write_shards(docs, assignment_df, f"{tmp_path}/shards")


def test_handles_empty_table_and_rejects_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
    with pytest.raises(ValueError, match="between 1 and"):
        assign_shards(documents(spark, []), 0)
