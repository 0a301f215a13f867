"""Pack rows into dense matrix blocks for aggregations that need one matrix product per block.

Executor-side functions are closures that depend only on NumPy, so executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import double_array
from fitmill.operators.cleaning import filter_finite
from fitmill.runtime import cached

# Process blocks in chunks small enough for intermediate results to stay in the CPU cache.
ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class ExampleBlocks:
    """Training examples stored as one matrix per DataFrame row, with the label in the last matrix column."""

    packed: DataFrame
    n_features: int
    n_rows: int

    def mean(
        self,
        sum_chunk: Callable[[np.ndarray, np.ndarray], np.ndarray],
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Compute a mean over all rows in one pass, where ``sum_chunk(x, y)`` returns the sum for one chunk."""
        n_columns = self.n_features + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for block in (block for batch in batches for block in batch["block"]):
                matrix = np.frombuffer(block.as_buffer()).reshape(-1, n_columns)
                for chunk in np.split(
                    matrix, range(ROWS_PER_CHUNK, len(matrix), ROWS_PER_CHUNK)
                ):
                    total += sum_chunk(chunk[:, :-1], chunk[:, -1])
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel()}
            )

        partial_sums = self.packed.mapInArrow(
            sum_partition, "cell bigint, total double"
        )
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        return sums["total"].to_numpy().reshape(shape) / self.n_rows


@contextmanager
def dense_blocks(
    rows: DataFrame, features: Sequence[str], label: str
) -> Iterator[ExampleBlocks]:
    """Pack rows whose values are all finite into blocks, cached to avoid repeating the conversion on each pass."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["example"].flatten().to_numpy()
            yield pa.record_batch(
                {
                    "n_rows": [len(batch)],
                    "block": pa.array([matrix.tobytes()], pa.binary()),
                }
            )

    columns = [*features, label]
    examples = filter_finite(rows, columns).select(
        double_array(columns).alias("example")
    )
    with cached(
        examples.mapInArrow(pack_batches, "n_rows bigint, block binary")
    ) as packed:
        yield ExampleBlocks(
            packed, len(features), packed.agg(F.sum("n_rows")).first()[0] or 0
        )
