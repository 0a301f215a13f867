"""Helpers for building multi-column expressions and array literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length. Pass struct elements as dicts.

    The values are sent to the JVM as one JSON string, which the optimizer constant-folds into a single literal.
    Generated code only references that literal, so changing the values does not trigger recompilation.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_array_sql(values: Iterable[float], element_type: str) -> str:
    """Return the equivalent of ``constant_array`` as a SQL expression string."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an ``array<double>`` in the given order."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of how many filters reference it.

    Spark pushes a filter through a projection by inlining the column's expression. It cannot do this for a
    generator's output, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
