"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitmill.runtime import with_cloned_session, path_exists, write_parquet_atomically
from fitmill.streaming.keyed_table import KeyedTable

# Keyword arguments for DataStreamWriter.trigger. availableNow processes all available data and then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

# Rows are partially aggregated before they reach the state store, which holds one row per model and hour or day.
# Each state partition costs a file commit per batch, so a low count is best regardless of input size.
STATE_PARTITIONS = 2


@dataclass(frozen=True)
class Sink:
    """A running query and a reader for its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries, with readers for its result and its quarantined rows."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]
    set_aside: Callable[[], DataFrame] | None = None

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, the others are stopped."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_append_sink(
    df: DataFrame, folder: str, trigger: Trigger, folder_per: Sequence[str] = ()
) -> Sink:
    """Append to a Parquet table partitioned by ``folder_per``. Spark's metadata log hides uncommitted files."""
    output_path = f"{folder}/table"
    query = (
        _create_stream_writer(df, folder, trigger)
        .format("parquet")
        .partitionBy(*folder_per)
        .start(output_path)
    )
    return Sink(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(output_path)
    )


def start_upsert_sink(
    df: DataFrame,
    folder: str,
    trigger: Trigger,
    key_cols: Sequence[str],
    precedence_cols: Sequence[str],
    retain_batches: int | None = None,
) -> Sink:
    """Upsert each batch into a ``KeyedTable``."""
    table = KeyedTable(
        f"{folder}/table", df.schema, key_cols, precedence_cols, retain_batches
    )
    query = (
        _create_stream_writer(df, folder, trigger).foreachBatch(table.upsert).start()
    )
    return Sink(query, lambda: table.read(df.sparkSession))


def start_snapshot_sink(agg_df: DataFrame, folder: str, trigger: Trigger) -> Sink:
    """Write a small streaming aggregation to a single Parquet file that is overwritten on every batch.

    There is no watermark, so late rows are always counted in their group. The query runs in a cloned session,
    leaving the caller's configuration unchanged.
    """
    spark = agg_df.sparkSession
    snapshot_path = f"{folder}/current.parquet"
    writer = _create_stream_writer(
        with_cloned_session(agg_df, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}),
        folder,
        trigger,
    )
    query = (
        writer.outputMode("complete")
        .foreachBatch(
            lambda batch_df, _: write_parquet_atomically(batch_df, snapshot_path)
        )
        .start()
    )

    def read_snapshot() -> DataFrame:
        return spark.read.schema(agg_df.schema).parquet(
            *([snapshot_path] if path_exists(spark, snapshot_path) else [])
        )

    return Sink(query, read_snapshot)


def _create_stream_writer(
    df: DataFrame, folder: str, trigger: Trigger
) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
