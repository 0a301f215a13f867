"""Strict parsers for CSV fields.

Spark's casts are lenient: they accept ``1.5d`` and ``NaN`` as numbers, and a date-only string as a timestamp.
These parsers validate the format first and return null for invalid input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in comma-separated ASCII decimals with optional sign, fraction, exponent and surrounding
# spaces. Java's regex engine matches an explicit character list several times faster than ranges.
NUMBER_CHARACTERS = r"[0123456789+\-.eE ,]*"
# Year-month-day hour:minute:second; only the year must be zero-padded.
CLOCK_TIME = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

# A CSV field with an optional quoted prefix. An unclosed quote extends to the end of the line.
QUOTABLE_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
# Like QUOTABLE_FIELD, but for values that contain no commas or quotes.
QUOTABLE_SIMPLE_FIELD = r'(?:"[^",]*+(?:"|\z))?+[^",]*+'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_clock_time(text: Column) -> Column:
    """Parse a string such as ``2024-3-9 17:05:00`` as ``timestamp_ntz``, returning null if it is invalid."""
    return F.when(matches(text, CLOCK_TIME), text.try_cast("timestamp_ntz"))


def parse_numbers(text: Column) -> Column:
    """Parse comma-separated decimals into an ``array<double>``. Validate the result with ``are_numbers``.

    Restricting the input to ``NUMBER_CHARACTERS`` ensures that the cast accepts only plain decimals.
    """
    return F.when(
        matches(text, NUMBER_CHARACTERS), F.split(text, ",").try_cast("array<double>")
    )


def are_numbers(parsed: Column) -> Column:
    """Check whether every field parsed as a finite decimal.

    Null elements fail the check because ``array_contains`` returns null for an array with a null and no match.
    """
    return (
        F.array_contains(parsed, math.inf) | F.array_contains(parsed, -math.inf)
    ).eqNullSafe(False)


def first_field_number(line: Column) -> Column:
    """Parse the optionally quoted first field of a multi-field line as a finite decimal, or return null."""
    parsed = parse_numbers(
        F.replace(
            F.regexp_extract(line, rf"\A({QUOTABLE_SIMPLE_FIELD}),", 1), F.lit('"')
        )
    )
    return F.when(are_numbers(parsed), parsed[0])
