"""Connected components: in memory for graphs that fit in one task, and distributed for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.runtime import materialize


def find_local_roots(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node in each node's component. Edge batches are streamed and not retained."""
    roots = np.arange(n_nodes)
    for left, right in edge_batches:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``node > root``.

    The smallest node has no row of its own. Alternates the large-star and small-star steps of Kiveris
    et al. (2014), which halve long paths and never increase the edge count. Neighbour lists are never collected:
    their minimum is computed with partial aggregation. Each iteration is materialized to truncate the lineage.
    """
    edges = materialize(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum neighbour, as AQE only splits skewed joins that read directly from shuffles."""
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    root_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    new_edges = edges.join(root_minimums, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    return materialize(new_edges, "links")


def _small_star(edges: DataFrame) -> DataFrame:
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )
