import pytest
from pyspark.sql import functions as F

from fitmill.errors import OutputError
from fitmill.llm.stages import run_resumably
from fitmill.sources.tables import table_path
from tests.llm.corpora import documents


def with_text(spark, docs, data_dir):
    return docs.filter("text IS NOT NULL")


def shouted(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def broken(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("cut off").cast("string"))


@pytest.fixture
def run(spark, tmp_path):
    documents(spark, [(1, "a"), (2, None), (3, "b")]).write.parquet(
        table_path(tmp_path, "documents")
    )
    return lambda **stages: list(
        run_resumably(spark, list(stages.items()), str(tmp_path), f"{tmp_path}/run")
    )


def test_failed_run_resumes_after_last_completed_stage(spark, run):
    with pytest.raises(OutputError):
        run(first=with_text, second=broken)
    results = run(first=broken, second=shouted)
    assert [(stage.rows_in, stage.rows_out, stage.reused) for stage in results] == [
        (3, 2, True),
        (2, 2, False),
    ]
    assert sorted(
        row.text for row in spark.read.parquet(results[-1].path).collect()
    ) == ["A", "B"]


def test_output_is_not_reused_when_upstream_stages_or_input_change(
    spark, tmp_path, run
):
    run(first=with_text, second=shouted)
    assert [
        (stage.rows_out, stage.reused) for stage in run(other=shouted, second=shouted)
    ] == [(3, False)] * 2
    documents(spark, [(4, "c")]).write.mode("append").parquet(
        table_path(tmp_path, "documents")
    )
    assert [
        (stage.rows_out, stage.reused) for stage in run(first=with_text, second=shouted)
    ] == [(3, False)] * 2


def test_handles_empty_stage_output(run):
    results = run(first=lambda spark, docs, data_dir: docs.limit(0), second=shouted)
    assert [stage.rows_out for stage in results] == [0, 0]
