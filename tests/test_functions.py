import itertools
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fitmill.functions.calendar import calendar_parts
from fitmill.functions.columns import constant_array, with_column_no_pushdown
from fitmill.functions.geo import haversine_km
from fitmill.functions.numeric import all_finite, sigmoid
from fitmill.functions.parsing import are_numbers, parse_clock_time, parse_numbers
from fitmill.runtime import create_local_dataframe


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_haversine_takes_longitude_first_and_is_never_nan(spark):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (0.0, 60.0, 1.0, 60.0): 55.596934,
        (0.0, 0.0, 180.0, 0.0): 20015.086796,
        (-33.44417, 46.16832, 146.55583, -46.16832): 20015.086796,
        (0.0, 0.0, 0.0, 361.0): 111.194927,
        (-33.4, 46.2, -33.4, 46.2): 0.0,
        (None, 0.0, 0.0, 1.0): None,
        (0.0, math.nan, 0.0, 1.0): None,
        (0.0, 0.0, -math.inf, 1.0): None,
    }
    distances = evaluate(
        spark, "a double, b double, c double, d double", cases, haversine_km(*"abcd")
    )
    assert distances == [
        distance and pytest.approx(distance, rel=1e-7) for distance in cases.values()
    ]


def test_calendar_parts_use_wall_clock_time_in_dst_gap(spark):
    df = create_local_dataframe(
        spark, [(datetime(2016, 3, 13, 2, 30),), (None,)], "t timestamp_ntz"
    )
    dst_gap_row, null_row = df.withColumns(calendar_parts("t")).drop("t").collect()
    assert dst_gap_row.asDict() == {
        "hour": 2,
        "weekday": 6,
        "month": 3,
        "day_of_year": 73,
        "day_of_week": 1,
    }
    assert set(null_row) == {None}


def test_parse_clock_time_accepts_only_valid_timestamps(spark):
    valid = {
        "2024-3-9 7:5:0": datetime(2024, 3, 9, 7, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        *(
            "",
            "2024-03-09",
            "2024-03-09T07:05:00",
            "2024-03-09 07:05:00.5",
            "2024-03-09 07:05:00Z",
            "24-3-9 7:5:0",
        ),
        *(
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "0000-01-01 00:00:00",
        ),
        *(
            " 2024-01-01 00:00:00",
            "2024-01-01 00:00:00\u2028",
            "２０２４-01-01 00:00:00",
        ),
    ]
    parsed = evaluate(
        spark,
        "t string",
        [(text,) for text in [*valid, *invalid]],
        parse_clock_time(F.col("t")),
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def build_validated_numbers_column():
    numbers = parse_numbers(F.col("t"))
    return F.when(are_numbers(numbers), numbers)


def test_parse_numbers_matches_python_for_all_short_strings_of_numeric_characters(
    spark,
):
    def reference_parse(text):
        try:
            numbers = [float(field) for field in text.split(",")]
        except ValueError:
            return None
        return numbers if all(map(math.isfinite, numbers)) else None

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("9+-.eE ,", repeat=length)
    ]
    assert evaluate(
        spark, "t string", [(text,) for text in texts], build_validated_numbers_column()
    ) == list(map(reference_parse, texts))


def test_only_plain_decimals_are_parsed(spark):
    valid = {
        "1": 1.0,
        " +2.5 ": 2.5,
        "-3.": -3.0,
        ".5": 0.5,
        "1E+2": 100.0,
        "0." + "1" * 40: 1 / 9,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1.5d",
        "0x10",
        "1e999",
        "1 2",
        "\t1",
        "1_0",
        "١",
        "1\u0085",
    ]
    parsed = evaluate(
        spark,
        "t string",
        [(text,) for text in [*valid, *invalid]],
        build_validated_numbers_column(),
    )
    assert parsed == [*([value] for value in valid.values()), *[None] * len(invalid)]


def test_sigmoid_clips_extremes_and_preserves_null(spark):
    margins = [(0.0,), (1e6,), (-1e6,), (None,)]
    min_probability = pytest.approx(math.exp(-500), rel=1e-12, abs=0)
    assert evaluate(spark, "z double", margins, sigmoid(F.col("z"))) == [
        0.5,
        1.0,
        min_probability,
        None,
    ]


def test_all_finite_handles_special_characters_in_column_names(spark):
    rows = [(-1.7e308, 2**30), (math.nan, 1), (-math.inf, 1), (1.0, None)]
    assert (
        create_local_dataframe(spark, rows, "`a b` double, `c.d` int")
        .filter(all_finite(["a b", "c.d"]))
        .count()
        == 1
    )


def test_constant_array_preserves_full_precision(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    assert spark.range(1).select(constant_array(values, "double")).first()[0] == values


def test_with_column_no_pushdown_prevents_inlining_into_filters(spark):
    df = with_column_no_pushdown(spark.range(100), "costly", F.cbrt("id")).filter(
        "costly > 1 AND costly < 2"
    )
    assert df.count() == 6
    assert df._jdf.queryExecution().optimizedPlan().toString().count("CBRT") == 1
