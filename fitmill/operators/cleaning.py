"""Profile and drop missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import constant_array, quoted
from fitmill.functions.numeric import all_finite
from fitmill.runtime import create_local_dataframe

# Value state codes; states >= _NAN count as missing.
_PRESENT, _INFINITE, _NAN, _NULL = range(4)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=columns and list(columns))


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows usable for model training: no null, NaN or infinity in the given numeric columns."""
    return df.filter(all_finite(columns))


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, NaN and infinity counts, even for an empty DataFrame.

    ``n_only_missing`` counts the rows that ``drop_incomplete`` would drop because of this column alone. Rows
    are first aggregated by missingness pattern, so only the distinct patterns are exploded.
    """
    placeholder = create_local_dataframe(
        df.sparkSession,
        [([_PRESENT] * len(df.columns), 0)],
        "states array<int>, n bigint",
    )
    patterns = (
        df.groupBy(_states(df).alias("states"))
        .agg(F.count("*").alias("n"))
        .union(placeholder)
    )
    exploded = patterns.selectExpr(
        "*", f"size(filter(states, state -> state >= {_NAN})) AS n_gaps"
    ).selectExpr("n", "n_gaps", "posexplode(states) AS (position, state)")
    conditions = {
        "n_rows": "true",
        "n_null": f"state = {_NULL}",
        "n_nan": f"state = {_NAN}",
        "n_infinite": f"state = {_INFINITE}",
        "n_only_missing": f"state >= {_NAN} AND n_gaps = 1",
    }
    column_name = constant_array(df.columns, "string")[F.col("position")].alias(
        "column_name"
    )
    return exploded.groupBy(column_name).agg(
        *(
            F.expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def _states(df: DataFrame) -> Column:
    """Build the array of state codes for each row. Most rows are complete and finite, so they take a fast path."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    values = [
        (
            quoted(name)
            if name in float_columns
            else f"if({quoted(name)} IS NULL, null, 0d)"
        )
        for name in df.columns
    ]
    state_expr = (
        f"CASE WHEN x IS NULL THEN {_NULL} WHEN isnan(x) THEN {_NAN} "
        f"WHEN abs(x) = double('inf') THEN {_INFINITE} ELSE {_PRESENT} END"
    )
    is_finite = f"abs({' + '.join(values)}) < double('inf')"
    per_column_states = f"transform(array({', '.join(values)}), x -> {state_expr})"
    return F.expr(
        f"if({is_finite}, array_repeat({_PRESENT}, {len(values)}), {per_column_states})"
    )
