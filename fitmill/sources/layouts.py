"""Layouts that parse raw ``line_text`` into typed columns by field position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import quoted, with_column_no_pushdown
from fitmill.functions.parsing import (
    QUOTABLE_FIELD,
    QUOTABLE_SIMPLE_FIELD,
    are_numbers,
    matches,
    parse_clock_time,
    parse_numbers,
)

BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"


class LineLayout(Protocol):
    def __call__(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and ``reject_reason``: the line's first validation error, or null if it is valid."""


@dataclass(frozen=True)
class PlainLayout:
    """Parse lines by splitting on every comma. Each mapping is from column name to zero-based field index.

    Unmapped fields are not validated, and extra trailing fields are allowed.
    """

    texts: Mapping[str, int]
    times: Mapping[str, int]
    numbers: Mapping[str, int]

    def __call__(self, lines: DataFrame) -> DataFrame:
        n_fields = max({**self.texts, **self.times, **self.numbers}.values()) + 1
        split_df = with_column_no_pushdown(
            lines, "_fields", F.split("line_text", ",", n_fields + 1)
        )
        numeric_text = F.concat_ws(
            ",", *(F.get("_fields", index) for index in self.numbers.values())
        )
        parsed_df = with_column_no_pushdown(
            split_df, "_numbers", parse_numbers(numeric_text)
        ).withColumns(
            {name: F.get("_fields", index) for name, index in self.texts.items()}
            | {
                name: parse_clock_time(F.get("_fields", index))
                for name, index in self.times.items()
            }
        )
        reason = F.when(F.size("_fields") < n_fields, BAD_SHAPE)
        for name in self.times:
            reason = reason.when(F.col(name).isNull(), BAD_TIME)
        reason = reason.when(~are_numbers(F.col("_numbers")), BAD_NUMBER)
        return _with_numeric_columns(parsed_df, list(self.numbers), reason).drop(
            "_fields"
        )


@dataclass(frozen=True)
class QuotedLayout:
    """Skip ``n_skipped`` fields, then parse exactly one field per numeric column. Any field may be double-quoted."""

    n_skipped: int
    numbers: Sequence[str]

    def __call__(self, lines: DataFrame) -> DataFrame:
        count = len(self.numbers)
        line = F.concat(F.lit(","), "line_text")
        # Valid numbers contain no commas or quotes. If no numeric field does, it is safe to extract them by comma.
        is_simple = matches(
            line,
            f"(?:,{QUOTABLE_FIELD}){{{self.n_skipped}}}+(?:,{QUOTABLE_SIMPLE_FIELD}){{{count}}}+",
        )
        unquoted = F.replace(F.substring_index("line_text", ",", -count), F.lit('"'))
        parsed_df = with_column_no_pushdown(
            lines, "_numbers", F.when(is_simple, parse_numbers(unquoted))
        )
        is_well_formed = matches(
            line, f"(?:,{QUOTABLE_FIELD}){{{self.n_skipped + count}}}+"
        )
        reason = F.when(
            ~are_numbers(F.col("_numbers")),
            F.when(is_well_formed, BAD_NUMBER).otherwise(BAD_SHAPE),
        )
        return _with_numeric_columns(parsed_df, self.numbers, reason)


def _with_numeric_columns(
    parsed_df: DataFrame, names: Sequence[str], reason: Column
) -> DataFrame:
    columns = [
        f"get(_numbers, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    ]
    return (
        with_column_no_pushdown(parsed_df, "reject_reason", reason)
        .selectExpr("*", *columns)
        .drop("_numbers")
    )
