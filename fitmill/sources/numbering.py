"""Number text file rows by their position in the files, independent of split size and core count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitmill.runtime import materialize

# Each file block takes two longs. At 128 MB per block, this limit covers about 500 TB of input.
MAX_BROADCAST_BLOCKS = 4_000_000


def with_row_numbers(df: DataFrame, column: str) -> DataFrame:
    """Materialize a file scan in scratch storage and number its rows consecutively from 1 in file name order.

    Each task numbers its own rows. Only one row per file block is then sorted to compute the block offsets,
    which are broadcast. If there are too many to broadcast, the join runs once and its result is materialized.
    """
    position_cols = {"_file": F.input_file_name(), "_start": F.input_file_block_start()}
    id_cols = {
        "_block": F.xxhash64(*position_cols),
        column: F.monotonically_increasing_id(),
    }
    materialized_df = materialize(
        df.withColumns(position_cols).withColumns(id_cols), "numbered"
    )
    blocks = materialized_df.groupBy(*position_cols, "_block").agg(
        F.count("*").alias("n"), F.max(column).alias("last")
    )
    offsets = blocks.select(
        "_block",
        (F.sum("n").over(Window.orderBy(*position_cols)) - F.col("last")).alias(
            "_shift"
        ),
    )

    def apply_offsets(block_offsets: DataFrame) -> DataFrame:
        joined_df = materialized_df.drop(*position_cols).join(block_offsets, "_block")
        return joined_df.withColumn(column, F.col(column) + F.col("_shift")).drop(
            "_block", "_shift"
        )

    arrow_offsets = offsets.limit(MAX_BROADCAST_BLOCKS + 1).toArrow()
    if arrow_offsets.num_rows > MAX_BROADCAST_BLOCKS:
        return materialize(apply_offsets(offsets), "numbered")
    return apply_offsets(
        F.broadcast(df.sparkSession.createDataFrame(arrow_offsets, offsets.schema))
    )
