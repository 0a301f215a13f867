"""Exact and approximate quantiles over an entire DataFrame.

Unlike Spark's ``percentile``, neither method collects every distinct value into a single buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import quoted
from fitmill.operators.value_cells import log_grid_sql

# The first histogram uses log-scale buckets. Each refinement splits one bucket into this many sub-buckets.
BUCKETS_PER_REFINEMENT = 32_768

DEFAULT_RANK_ERROR = 0.005


@dataclass(frozen=True)
class Quantiles:
    """A column's count of finite values and its quantiles, which are None if the count is 0."""

    n_values: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class _ValueRange:
    """A column's range from ``low`` to ``high``, with ``n_inside`` values in it and ``n_below`` values below it."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    n_below: int = 0
    n_inside: int | None = None

    def cell_sql(self) -> str:
        """Return SQL for the histogram bucket, which is non-decreasing in the value and null outside the range."""
        value = f"double({quoted(self.column)})"
        if self.n_inside is None:
            return f"if(abs({value}) < double('inf'), {log_grid_sql(value)}, null)"
        bucket = value
        if self.n_inside > BUCKETS_PER_REFINEMENT:
            bucket = f"rint(({value} - {self.low!r}d) / {self.high - self.low!r}d * {BUCKETS_PER_REFINEMENT})"
        return f"if({value} >= {self.low!r}d AND {value} <= {self.high!r}d, {bucket}, null)"


@dataclass(frozen=True)
class _Histogram:
    """The non-empty buckets of a value range, in ascending order."""

    span: _ValueRange
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def cell_at(self, position: int) -> _ValueRange:
        """Return the bucket containing the given zero-based position in the sorted column."""
        cum_counts = self.span.n_below + np.cumsum(self.counts)
        i = np.searchsorted(cum_counts, position, side="right")
        count = int(self.counts[i])
        return _ValueRange(
            self.span.column,
            float(self.lows[i]),
            float(self.highs[i]),
            int(cum_counts[i]) - count,
            count,
        )


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute quantiles of each column's finite values, interpolated linearly at position ``p * (n - 1)``.

    Only bounded-size histograms are sorted or shuffled. The first pass counts values in log-scale
    buckets, and later passes refine the buckets containing a target position until each holds a
    single distinct value. This takes one or two passes for millions of rows and about three for a
    trillion. All columns and probabilities share the same passes.
    """
    return _quantiles_by_refinement(rows, columns, probabilities, rank_error=None)


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> dict[str, Quantiles]:
    """Return finite values from each column whose ranks are within ``rank_error * n`` of ``p * n``.

    This stops the refinement used by ``exact_quantiles`` as soon as a bucket is small enough, usually after the
    first pass. Unlike a sketch, the result does not depend on row order or partitioning.
    """
    return _quantiles_by_refinement(rows, columns, probabilities, rank_error)


def _quantiles_by_refinement(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float | None,
) -> dict[str, Quantiles]:
    initial_histograms = _histograms(rows, [_ValueRange(column) for column in columns])
    counts = {
        span.column: int(histogram.counts.sum())
        for span, histogram in initial_histograms.items()
    }
    target_buckets = {
        (column, position): initial_histograms[_ValueRange(column)].cell_at(position)
        for column, count in counts.items()
        if count
        for probability in probabilities
        for position in (
            math.floor(probability * (count - 1)),
            math.ceil(probability * (count - 1)),
        )
    }

    def needs_refinement(span: _ValueRange) -> bool:
        return (
            span.low < span.high
            and span.n_inside > (rank_error or 0) * counts[span.column]
        )

    while unresolved := list(
        dict.fromkeys(filter(needs_refinement, target_buckets.values()))
    ):
        refined_histograms = _histograms(rows, unresolved)
        for (column, position), span in target_buckets.items():
            if span in refined_histograms:
                target_buckets[column, position] = refined_histograms[span].cell_at(
                    position
                )

    def interpolate(column: str, probability: float) -> float | None:
        if not counts[column]:
            return None
        position = probability * (counts[column] - 1)
        lower = target_buckets[column, math.floor(position)].low
        upper = target_buckets[column, math.ceil(position)].low
        return lower + (upper - lower) * (position % 1) if rank_error is None else lower

    return {
        column: Quantiles(
            counts[column],
            tuple(interpolate(column, probability) for probability in probabilities),
        )
        for column in columns
    }


def _histograms(
    rows: DataFrame, spans: Sequence[_ValueRange]
) -> dict[_ValueRange, _Histogram]:
    """Build histograms for several value ranges in one pass."""
    buckets_sql = ", ".join(span.cell_sql() for span in spans)
    values_sql = ", ".join(f"double({quoted(span.column)})" for span in spans)
    bucket_stats = (
        rows.selectExpr(
            f"array({values_sql}) AS values",
            f"posexplode(array({buckets_sql})) AS (span, cell)",
        )
        .filter("cell IS NOT NULL")
        .groupBy("span", "cell")
        .agg(
            F.expr("min(values[span]) AS low"),
            F.expr("max(values[span]) AS high"),
            F.expr("count(*) AS n"),
        )
        .toArrow()
        .sort_by("low")
    )
    span_ids, *stats = (
        bucket_stats[name].to_numpy() for name in ("span", "low", "high", "n")
    )
    return {
        span: _Histogram(span, *(stat[span_ids == index] for stat in stats))
        for index, span in enumerate(spans)
    }
