"""Compare tables regardless of row order, with a floating-point tolerance."""

import math

from tests.folders import connect

TOLERANCE = 1e-9


def assert_same_rows(actual, expected):
    """Assert that two iterables of tuples contain the same rows, including duplicates, in any order."""
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"{got} instead of {wanted}"


def assert_matches_sql(actual_df, sql, data_dir):
    expected = connect(data_dir).sql(sql)
    assert actual_df.columns == list(expected.columns)
    assert_same_rows(actual_df.collect(), expected.fetchall())


def _order(row):
    """Build a sort key with exact values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(wanted, (tuple, list)):
        return (
            got is not None
            and len(got) == len(wanted)
            and all(map(_values_match, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE / 1000
        )
    return got == wanted
