"""Numeric predicates and the sigmoid function."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitmill.functions.columns import quoted

# Log-odds are clipped to this magnitude before exp, which would overflow near 710.
MARGIN_LIMIT = 500.0


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where none of the numeric columns is null, NaN or infinite; otherwise false or null.

    Multiplying by zero gives zero for finite values and NaN for non-finite ones. On wide tables, a single
    product compiles and runs faster than one comparison per column.
    """
    return F.expr(" * ".join(["0d", *map(quoted, columns)]) + " = 0")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Nulls are propagated explicitly because ``least`` skips them."""
    clipped = F.greatest(F.lit(-MARGIN_LIMIT), F.least(F.lit(MARGIN_LIMIT), margin))
    return F.when(margin.isNotNull(), 1.0 / (1.0 + F.exp(-clipped)))
