"""A k-d tree that splits weighted points into equal-weight partitions, using only built-in Spark functions.

Each point has a ``size`` and ``keys``, an array with one non-negative bigint per dimension. All nodes on a
level are split together. Their weighted medians are exact: histograms narrow each search range down to a
single key. Points are never shuffled, and only one row per node is collected.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, with_column_no_pushdown

HISTOGRAM_BINS = 1024
# The tree is serialized with every task, at a few tens of bytes per partition.
MAX_PARTS = 2**18

_NODE = "struct<first_part: int, dimension: int, cut: bigint>"
_BRACKET = "struct<dimension: int, low: bigint, high: bigint, wanted: bigint>"


@dataclass
class Node:
    """Partitions ``[first_part, end_part)``, at cumulative weight ``weight_before``. Keys <= ``cut`` go left."""

    first_part: int
    end_part: int
    weight_before: int
    dimension: int | None = None
    cut: int | None = None

    @property
    def middle(self) -> int:
        """The first partition of the right child."""
        return (self.first_part + self.end_part) // 2


@dataclass
class KdTree:
    """Nodes keyed by id: the root is 1, and the children of node ``i`` are ``2i`` and ``2i + 1``."""

    nodes: dict[int, Node] = field(default_factory=dict)

    def node_number(self) -> Column:
        """Return the id of the leaf that contains each point."""
        lookup = _build_lookup_array(self.nodes, _NODE)

        def descend(node_id: Column, _: Column) -> Column:
            goes_right = F.col("keys")[lookup[node_id].dimension] > lookup[node_id].cut
            return F.coalesce(2 * node_id + goes_right.cast("int"), node_id)

        return F.aggregate(
            F.array_repeat(F.lit(0), max(self.nodes).bit_length() - 1),
            F.lit(1),
            descend,
        )

    def part(self) -> Column:
        """Return the partition that each point belongs to."""
        return _build_lookup_array(self.nodes, _NODE)[self.node_number()].first_part


@dataclass
class _Bracket:
    """A node's median search range ``[low, high]``. The left child still needs ``wanted`` of its total ``weight``."""

    dimension: int
    low: int
    high: int
    weight: int
    wanted: int
    weight_below: int = 0


def build_kd_tree(
    points: DataFrame, n_dimensions: int, total_weight: int, n_parts: int
) -> KdTree:
    """Split each node along its widest dimension until every leaf is a single partition.

    A node with an odd number of partitions is split proportionally. Every split targets a multiple of
    ``total_weight / n_parts`` measured from the first partition, so errors do not accumulate: a partition
    deviates from that weight by at most the largest total weight of points that share a key.
    """
    if not 1 <= n_parts <= MAX_PARTS:
        raise ValueError(
            f"The number of parts must be between 1 and {MAX_PARTS}, not {n_parts}"
        )
    tree = KdTree({1: Node(0, n_parts, 0)})
    for _ in range((n_parts - 1).bit_length() if total_weight else 0):
        node_points = with_column_no_pushdown(
            points.select("size", "keys"), "node", tree.node_number()
        )
        brackets = {}
        for node_id, weight, lows, highs in _collect_node_extents(
            node_points, n_dimensions
        ):
            node = tree.nodes[node_id]
            if node.end_part - node.first_part > 1:
                widest_dimension = max(
                    range(n_dimensions),
                    key=lambda dimension: highs[dimension] - lows[dimension],
                )
                target = min(
                    max(total_weight * node.middle // n_parts - node.weight_before, 1),
                    weight,
                )
                brackets[node_id] = _Bracket(
                    widest_dimension,
                    lows[widest_dimension],
                    highs[widest_dimension],
                    weight,
                    target,
                )
        while unresolved := {
            node_id: bracket
            for node_id, bracket in brackets.items()
            if bracket.low < bracket.high
        }:
            _narrow_brackets(node_points, unresolved)
        for node_id, median in brackets.items():
            _split_node(tree, node_id, median)
    return tree


def _collect_node_extents(points: DataFrame, n_dimensions: int) -> list:
    keys = [F.col("keys")[dimension] for dimension in range(n_dimensions)]
    return (
        points.groupBy("node")
        .agg(F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys)))
        .collect()
    )


def _narrow_brackets(points: DataFrame, brackets: dict[int, _Bracket]) -> None:
    """Narrow each bracket in place to the histogram bin where the cumulative weight reaches the target."""
    bracket = F.get(_build_lookup_array(brackets, _BRACKET), "node")
    key = F.col("keys")[bracket.dimension]
    width = (
        F.call_function("div", bracket.high - bracket.low, F.lit(HISTOGRAM_BINS)) + 1
    )
    bins = (
        points.filter(key.between(bracket.low, bracket.high))
        .groupBy("node", F.call_function("div", key - bracket.low, width).alias("bin"))
        .agg(
            F.sum("size").alias("weight"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
    )
    weight_below = F.sum("weight").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("weight")
    median_bins = bins.withColumn("below", weight_below).filter(
        (bracket.wanted - F.col("below")).between(1, F.col("weight"))
    )
    for row in median_bins.collect():
        narrowed = brackets[row.node]
        narrowed.low, narrowed.high, narrowed.weight = row.low, row.high, row.weight
        narrowed.wanted -= row.below
        narrowed.weight_below += row.below


def _split_node(tree: KdTree, node_id: int, median: _Bracket) -> None:
    """Split a node just above or just below its median key, whichever is closer to the target weight."""
    node = tree.nodes[node_id]
    goes_left = 2 * median.wanted >= median.weight
    node.dimension, node.cut = median.dimension, (
        median.low if goes_left else median.low - 1
    )
    left_weight = median.weight_below + (median.weight if goes_left else 0)
    tree.nodes[2 * node_id] = Node(node.first_part, node.middle, node.weight_before)
    tree.nodes[2 * node_id + 1] = Node(
        node.middle, node.end_part, node.weight_before + left_weight
    )


def _build_lookup_array(
    records: dict[int, Node] | dict[int, _Bracket], element_type: str
) -> Column:
    entries = (
        asdict(records[node_id]) if node_id in records else None
        for node_id in range(max(records) + 1)
    )
    return constant_array(entries, element_type)
