"""The regression tree model and the properties that can be computed from it without reading data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Row

ROOT = 1
# Node ids double with each level and must fit in a bigint.
MAX_DEPTH = 62


@dataclass(frozen=True, order=True)
class TreeLimits:
    """Stopping criteria for tree growth: the maximum depth and the minimum number of rows per child."""

    max_depth: int = 5
    min_rows: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH or self.min_rows < 1:
            raise ValueError(
                f"max_depth must be 0 to {MAX_DEPTH} and min_rows at least 1, not {self}"
            )


DEFAULT_LIMITS = TreeLimits()


@dataclass(frozen=True)
class Node:
    """A tree node. Node ``i`` routes rows with feature <= threshold to ``2i`` and all others to ``2i + 1``.

    In a fitted tree, ``n_rows`` and ``prediction`` are the count and mean label of the training rows
    that reach the node. In a stored tree, only the leaf predictions are populated.
    """

    node_id: int
    prediction: float | None
    n_rows: int | None = None
    feature: str | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


class Split(NamedTuple):
    """A split of a leaf: the feature index, the threshold, and each child's row count and mean label."""

    feature: int
    threshold: float
    n_left: int
    mean_left: float
    n_right: int
    mean_right: float

    @classmethod
    def of(cls, row: Row) -> Split:
        return cls(*(row[name] for name in cls._fields))


@dataclass(frozen=True)
class RegressionTree:
    """A binary tree over named numeric features, with its nodes keyed by id."""

    features: tuple[str, ...]
    nodes: Mapping[int, Node]

    @classmethod
    def of(cls, features: Sequence[str], nodes: Iterable[Node]) -> RegressionTree:
        """Build a tree from its nodes, keeping the last node for each duplicate id."""
        return cls(
            tuple(features),
            dict(sorted({node.node_id: node for node in nodes}.items())),
        )

    @property
    def root(self) -> Node:
        return self.nodes[ROOT]

    @property
    def depth(self) -> int:
        return max(node.depth for node in self.nodes.values())

    @property
    def leaves(self) -> list[Node]:
        return [node for node in self.nodes.values() if node.is_leaf]

    @property
    def splits(self) -> list[Node]:
        return [node for node in self.nodes.values() if not node.is_leaf]

    def children(self, node: Node) -> tuple[Node, Node]:
        return self.nodes[2 * node.node_id], self.nodes[2 * node.node_id + 1]

    def open_leaves(self, depth: int, limits: TreeLimits) -> list[Node]:
        """Return the leaves at ``depth`` that are eligible for splitting under ``limits``."""
        leaves_at_depth = (
            leaf for leaf in self.leaves if leaf.depth == depth < limits.max_depth
        )
        return [leaf for leaf in leaves_at_depth if leaf.n_rows >= 2 * limits.min_rows]

    def grown(self, splits: Mapping[Node, Split]) -> RegressionTree:
        """Return a new tree with the given leaves split."""
        nodes = list(self.nodes.values())
        for leaf, split in splits.items():
            nodes += [
                replace(
                    leaf,
                    feature=self.features[split.feature],
                    threshold=split.threshold,
                ),
                Node(2 * leaf.node_id, split.mean_left, split.n_left),
                Node(2 * leaf.node_id + 1, split.mean_right, split.n_right),
            ]
        return RegressionTree.of(self.features, nodes)

    def region(self, node: Node) -> tuple:
        """Return a node's decision path. Nodes with equal paths receive the same rows, even in different trees."""
        ancestors = (
            self.nodes[node.node_id >> levels_up]
            for levels_up in range(1, node.depth + 1)
        )
        return node.node_id, *(
            (ancestor.feature, ancestor.threshold) for ancestor in ancestors
        )

    def cut(self, max_depth: int) -> RegressionTree:
        """Return the tree truncated at ``max_depth``, which is equivalent to fitting with that depth limit."""
        upper_nodes = [node for node in self.nodes.values() if node.depth < max_depth]
        leaves = [
            replace(node, feature=None, threshold=None)
            for node in self.nodes.values()
            if node.depth == max_depth
        ]
        return RegressionTree.of(self.features, upper_nodes + leaves)

    def gain(self, node: Node) -> float:
        """Return the reduction in the sum of squared training errors from a node's split."""
        left, right = self.children(node)
        return (
            left.n_rows
            * right.n_rows
            / node.n_rows
            * (left.prediction - right.prediction) ** 2
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain, or all zeros if the total gain is zero."""
        gains = dict.fromkeys(self.features, 0.0)
        for node in self.splits:
            gains[node.feature] += self.gain(node)
        total = sum(gains.values())
        return {
            feature: gain / total if total else 0.0 for feature, gain in gains.items()
        }
