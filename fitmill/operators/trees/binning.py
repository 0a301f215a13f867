"""Prepare training data for the split search: a feature array, each feature's bin index and the label."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitmill.functions.columns import double_array
from fitmill.operators.cleaning import filter_finite
from fitmill.operators.group_sizes import MAX_ROWS_IN_ONE_TASK
from fitmill.operators.value_cells import (
    ValueBuckets,
    LabeledValueBuckets,
    compute_value_buckets,
)
from fitmill.runtime import cached, rebalance_partitions, create_local_dataframe

# The exact search uses bins only to partition its work. The bin count is the same for every table.
SEARCH_BINS = 256
# Edges fall between value buckets, each holding at most 1 / EDGE_RESOLUTION of the rows or one distinct value.
EDGE_RESOLUTION = 256

_BIN_COLUMNS = (
    "feature int, bin int, x_low double, x_high double, n bigint, "
    "sum double, sum_sq double, y_low double, y_high double"
)


class SearchBins(NamedTuple):
    """Bin edges for the exact search, their histograms over all rows, and the size of the largest multi-value bin."""

    edges: list[list[float]]
    histograms: DataFrame
    most_rows: int


def cache_training_rows(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Cache the required columns of rows with finite values, so that training scans the source only once."""
    return cached(
        filter_finite(df, [*features, label]).select(
            *dict.fromkeys([*keep, *features, label])
        )
    )


def bin_edges(
    df: DataFrame,
    features: Sequence[str],
    max_bins: int,
    cells: Sequence[LabeledValueBuckets] | None = None,
) -> list[list[float]]:
    """Return up to ``max_bins - 1`` ascending edges per feature, forming approximately equal-frequency bins.

    Edges come from exact counts over all rows, so they are independent of row order and partitioning.
    Pass precomputed value buckets as ``cells`` to skip the counting.
    """
    feature_buckets = cells or compute_value_buckets(
        df, features, max(EDGE_RESOLUTION, max_bins)
    )
    return [_equal_frequency_edges(buckets, max_bins) for buckets in feature_buckets]


def _equal_frequency_edges(
    cells: ValueBuckets | LabeledValueBuckets, max_bins: int
) -> list[float]:
    edge_indices = np.arange(len(cells.counts) - 1)
    if len(cells.counts) > max_bins:
        # Cap the counts: a very frequent value can fill only one bin, so it must not consume several edges.
        cum_n = np.cumsum(np.minimum(cells.counts, cells.counts.sum() / max_bins))
        edge_indices = np.intersect1d(
            edge_indices,
            np.searchsorted(cum_n, cum_n[-1] * np.arange(1, max_bins) / max_bins),
        )
    return np.unique(
        cells.highs[edge_indices] / 2 + cells.lows[edge_indices + 1] / 2
    ).tolist()


def binned_examples(
    df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    label: str,
    edges: list[list[float]],
    keep: Sequence[str] = (),
    fullest_partition: int | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, the feature array ``_x``, its bin indices ``_bins`` and the label ``_y``.

    A value falls in bin ``b`` or lower if and only if it is at most edge ``b`` of its feature.
    """
    bin_cols = [f"_bin_{index}" for index in range(len(features))]
    # Bucketizer uses left-closed intervals and requires at least two buckets.
    splits = [
        [
            -np.inf,
            *(np.nextafter(e, np.inf).tolist() or [np.finfo(float).max.item()]),
            np.inf,
        ]
        for e in edges
    ]
    max_edges = max(map(len, edges))
    bin_type = (
        "tinyint" if max_edges < 2**7 else "smallint" if max_edges < 2**15 else "int"
    )
    input_df = rebalance_partitions(
        df.select(*dict.fromkeys([*keep, *features, label])), n_rows, fullest_partition
    )
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=bin_cols
    ).transform(input_df)
    return binned_df.select(
        *keep,
        double_array(features).alias("_x"),
        F.expr(
            "array(" + ", ".join(f"{bin_type}({name})" for name in bin_cols) + ")"
        ).alias("_bins"),
        F.col(label).cast("double").alias("_y"),
    )


def bin_examples_for_search(
    df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    label: str,
    keep: Sequence[str] = (),
    edges: list[list[float]] | None = None,
    fullest_partition: int | None = None,
) -> DataFrame:
    """Apply ``binned_examples`` for the exact search, optionally reusing ``edges`` from ``compute_search_bins``."""
    edges = edges or bin_edges(df, features, SEARCH_BINS)
    return binned_examples(df, n_rows, features, label, edges, keep, fullest_partition)


def compute_search_bins(
    df: DataFrame, features: Sequence[str], label: str
) -> SearchBins:
    """Compute bin edges for the exact search, and derive their histograms from the same counts without another pass.

    These bins only partition the work, so the third pass is skipped for buckets small enough to sort in one task.
    """
    buckets = compute_value_buckets(
        df,
        features,
        max(EDGE_RESOLUTION, SEARCH_BINS),
        label,
        few_rows=MAX_ROWS_IN_ONE_TASK,
    )
    edges = list(
        map(
            _snap_edges_to_buckets,
            buckets,
            bin_edges(df, features, SEARCH_BINS, buckets),
        )
    )
    bins = [
        row
        for i, stats in enumerate(buckets)
        for row in _merge_buckets_into_bins(i, stats, edges[i])
    ]
    max_bin_rows = max((row.n for row in bins if row.x_low < row.x_high), default=0)
    return SearchBins(
        edges, create_local_dataframe(df.sparkSession, bins, _BIN_COLUMNS), max_bin_rows
    )


def _snap_edges_to_buckets(
    cells: LabeledValueBuckets, edges: Sequence[float]
) -> list[float]:
    """Snap edges down to bucket upper bounds, since a midpoint of adjacent doubles may round into the next bucket."""
    return np.unique(
        cells.highs[np.searchsorted(cells.highs, edges, side="right") - 1]
    ).tolist()


def _merge_buckets_into_bins(
    feature: int, cells: LabeledValueBuckets, edges: Sequence[float]
) -> Iterator[Row]:
    bin_indices = np.searchsorted(edges, cells.highs)
    for bin_index in np.unique(bin_indices):
        mask = bin_indices == bin_index
        yield Row(
            feature=feature,
            bin=bin_index,
            x_low=cells.lows[mask].min(),
            x_high=cells.highs[mask].max(),
            n=int(cells.counts[mask].sum()),
            sum=cells.label_sums[mask].sum(),
            sum_sq=cells.label_squares[mask].sum(),
            y_low=cells.label_lows[mask].min(),
            y_high=cells.label_highs[mask].max(),
        )
