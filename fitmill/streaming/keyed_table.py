"""Upserts into plain Parquet for streams that maintain one current row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.runtime import (
    RunScopedFolder,
    create_local_dataframe,
    path_exists,
    write_parquet_atomically,
)

_MANIFEST_SCHEMA = "first bigint, last bigint, name string"


class Segment(NamedTuple):
    """A subdirectory holding the highest-precedence row per key for batches ``first`` through ``last``."""

    first: int
    last: int
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest ``precedence`` for each key across all upserts.

    Rewriting the whole table on every batch would take quadratic time, so compaction is LSM-style: a batch is
    repeatedly merged with the newest segment while that segment spans no more batches than the merged result.
    A small manifest lists the few live segments and is replaced last, so no directory listing is needed and
    readers and replayed batches always see a consistent table.

    If ``retain_batches`` is set, segments written by this instance are deleted that many batches after being
    compacted, so readers must finish within that window. By default nothing is deleted.
    """

    folder: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str]
    retain_batches: int | None = None
    _last_live: dict[RunScopedFolder, int] = field(default_factory=dict, init=False)

    def segments(self, spark: SparkSession) -> list[Segment]:
        """Return the live segments, oldest first."""
        if not path_exists(spark, self._manifest):
            return []
        return sorted(
            Segment(*row)
            for row in spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(self._manifest)
            .collect()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        segments = self.segments(spark)
        df = self._open(spark, segments)
        return self._winners(df) if len(segments) > 1 else df

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. This is idempotent, so a batch can be replayed after a failure."""
        spark = batch_df.sparkSession
        live_segments = self.segments(spark)
        first_batch_id = batch_id
        segments_to_merge = []
        if live_segments and live_segments[-1].last >= batch_id:
            return
        while (
            live_segments
            and live_segments[-1].last - live_segments[-1].first
            <= batch_id - first_batch_id
        ):
            segments_to_merge.append(live_segments.pop())
            first_batch_id = segments_to_merge[-1].first
        new_folder = RunScopedFolder(spark, self.folder, f"{first_batch_id}-{batch_id}")
        self._winners(
            batch_df.unionByName(self._open(spark, segments_to_merge))
        ).write.parquet(new_folder.path)
        live_segments.append(Segment(first_batch_id, batch_id, new_folder.name))
        write_parquet_atomically(
            create_local_dataframe(spark, live_segments, _MANIFEST_SCHEMA),
            self._manifest,
        )
        if self.retain_batches is not None:
            self._expire(
                new_folder, {segment.name for segment in live_segments}, batch_id
            )

    @property
    def _manifest(self) -> str:
        return f"{self.folder}/manifest.parquet"

    def _expire(
        self, new_folder: RunScopedFolder, live_names: set[str], batch_id: int
    ) -> None:
        for folder in [*self._last_live, new_folder]:
            if folder.name in live_names:
                self._last_live[folder] = batch_id
            elif batch_id - self._last_live[folder] > self.retain_batches:
                folder.remove()
                del self._last_live[folder]

    def _winners(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in self.schema.names
            if name not in (*self.keys, *self.precedence)
        ]
        deduplicated_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.precedence, *value_cols)).alias("best")
        )
        return deduplicated_df.select(*self.keys, "best.*").select(*self.schema.names)

    def _open(self, spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{segment.name}" for segment in segments)
        )
