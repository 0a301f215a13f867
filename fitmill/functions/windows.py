"""Window specs for cumulative sums."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Window, WindowSpec


class WindowSpecs(NamedTuple):
    """Frames over one partitioning and order, which Spark evaluates together after a single sort."""

    ordered: WindowSpec
    earlier: WindowSpec
    so_far: WindowSpec
    whole: WindowSpec


def build_window_specs(partition_cols: Sequence[str], order_col: str) -> WindowSpecs:
    """Build an ordered window for ``lead``, plus frames for preceding rows, preceding and current rows, and all rows."""
    ordered = Window.partitionBy(*partition_cols).orderBy(order_col)
    return WindowSpecs(
        ordered,
        earlier=ordered.rowsBetween(Window.unboundedPreceding, -1),
        so_far=ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        whole=ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
