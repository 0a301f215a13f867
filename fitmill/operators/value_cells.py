"""Adaptive histograms of numeric columns, with exact counts over narrow value buckets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import double_array

# The initial grid has BUCKETS_PER_OCTAVE buckets per power of two from 2**-N_OCTAVES to 2**N_OCTAVES, for each sign.
BUCKETS_PER_OCTAVE = 1024
N_OCTAVES = 48
# Each refinement pass budgets this many sub-buckets per target bucket and distributes them over the oversized buckets.
SUBDIVISIONS_PER_TARGET_BUCKET = 8

_BUCKETS_PER_COLUMN = 4 * BUCKETS_PER_OCTAVE * (N_OCTAVES + 1)


class ValueBuckets(NamedTuple):
    """Disjoint buckets in ascending order, with the observed minimum, maximum and row count of each."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray


class LabeledValueBuckets(NamedTuple):
    """``ValueBuckets`` plus the sum, sum of squares, minimum and maximum of a label in each bucket."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray
    label_sums: np.ndarray
    label_squares: np.ndarray
    label_lows: np.ndarray
    label_highs: np.ndarray


def log_grid_sql(value: str) -> str:
    """Return SQL that maps a finite double to its bucket on a logarithmic grid. The mapping is non-decreasing."""
    magnitude = (
        f"log2(least(greatest(abs({value}), {2.0**-N_OCTAVES}d), {2.0**N_OCTAVES}d))"
    )
    return f"signum({value}) * rint(({magnitude} + {N_OCTAVES + 1}) * {BUCKETS_PER_OCTAVE})"


def compute_value_buckets(
    df: DataFrame,
    columns: Sequence[str],
    resolution: int,
    label: str | None = None,
    few_rows: int = 0,
) -> list[ValueBuckets] | list[LabeledValueBuckets]:
    """Bucket finite-valued columns so each bucket has one distinct value or at most ``1 / resolution`` of the rows.

    The first pass counts all columns on a logarithmic grid, and later passes subdivide oversized buckets.
    The bucket count per pass is bounded regardless of the row count. Any ``label`` is aggregated in the same passes.
    A sub-bucket that is still oversized but has at most ``few_rows`` rows is not subdivided further.
    """
    label_cols = [F.col(label).cast("double").alias("y")] if label else []
    values_df = df.select(
        *label_cols, F.posexplode(double_array(columns)).alias("column", "x")
    )
    values_df = values_df.withColumn(
        "cell", F.expr(f"bigint(column * {_BUCKETS_PER_COLUMN}d + {log_grid_sql('x')})")
    )
    buckets = _aggregate_buckets(values_df)
    finalized = []
    max_bucket_rows = (pc.sum(buckets["n"]).as_py() or 0) / len(columns) / resolution
    is_oversized = (pc.field("n") > max_bucket_rows) & (
        pc.field("low") < pc.field("high")
    )
    while oversized := buckets.filter(is_oversized):
        finalized.append(buckets.filter(~is_oversized))
        values_df = _subdivide_buckets(
            values_df,
            oversized,
            SUBDIVISIONS_PER_TARGET_BUCKET * resolution * len(columns),
        )
        buckets = _aggregate_buckets(values_df)
        is_oversized &= pc.field("n") > few_rows
    all_buckets = pa.concat_tables([*finalized, buckets]).sort_by("low")
    column_indices, *stats = (
        array.to_numpy() for array in all_buckets.drop_columns("cell").columns
    )
    result_cls = LabeledValueBuckets if label else ValueBuckets
    return [
        result_cls(*(stat[column_indices == index] for stat in stats))
        for index in range(len(columns))
    ]


def _aggregate_buckets(values_df: DataFrame) -> pa.Table:
    """Collect statistics per column and bucket, in the field order of ``ValueBuckets`` or ``LabeledValueBuckets``."""
    aggregates = [
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.count("*").alias("n"),
    ]
    if "y" in values_df.columns:
        aggregates += [F.sum("y"), F.expr("sum(y * y)"), F.min("y"), F.max("y")]
    return values_df.groupBy("column", "cell").agg(*aggregates).toArrow()


def _subdivide_buckets(
    values_df: DataFrame, buckets: pa.Table, total_subdivisions: int
) -> DataFrame:
    """Filter to the given buckets (fewer than ``resolution`` per column) and reassign their values to finer ones."""
    n_subdivisions = np.ceil(
        buckets["n"].to_numpy() / pc.sum(buckets["n"]).as_py() * total_subdivisions
    )
    bounds = {name: buckets[name] for name in ("cell", "low", "high")}
    subdivisions = {
        "n_parts": n_subdivisions,
        "last_part": np.cumsum(n_subdivisions + 1),
    }
    # Filtering can leave empty chunks in an Arrow table, and Spark drops any rows after an empty chunk.
    lookup_df = values_df.sparkSession.createDataFrame(
        pa.table(bounds | subdivisions).combine_chunks()
    )
    sub_bucket_id = F.expr(
        "bigint(last_part - rint((high - x) / (high - low) * n_parts))"
    )
    filtered_df = values_df.filter(
        F.col("column").isin(buckets["column"].unique().sort().to_pylist())
    )
    return (
        filtered_df.join(F.broadcast(lookup_df), "cell")
        .withColumn("cell", sub_bucket_id)
        .select(*values_df.columns)
    )
