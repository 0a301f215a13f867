"""All input lines in this module, including the malformed ones, are synthetic test data."""

import csv
import math
import random
import re
from datetime import datetime

import pytest

from fitmill.domains.trips import TRIP_HEADER, request_layout, trip_layout
from fitmill.errors import InputError, OutputError, RejectedLineError
from fitmill.runtime import create_local_dataframe
from fitmill.sources.layouts import QuotedLayout
from fitmill.sources.lines import drop_header, load_lines, read_lines, validate_files
from fitmill.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows

TRIP = "a,7,2024-03-10 02:30:00,?,2,0,0,0,1,N,60"


def make_lines_df(spark, texts):
    """Build a DataFrame of lines in reverse order, with non-contiguous line IDs."""
    rows = [(10 * i, "f.csv", text) for i, text in enumerate(texts, 1)]
    return create_local_dataframe(spark, reversed(rows), SCHEMAS["trip_lines"])


def test_drop_header_removes_only_exact_matches_of_first_line(spark):
    result_df = drop_header(
        make_lines_df(spark, ["id,x", "1,2", "id,x", "ID,X", "id,x ", "", "1,2"])
    )
    assert sorted(row.line_id for row in result_df.collect()) == [20, 40, 50, 60, 70]


def test_empty_first_line_is_treated_as_header(spark):
    assert [
        row.line_text
        for row in drop_header(make_lines_df(spark, ["", "x", ""])).collect()
    ] == ["x"]


def test_trip_lines_are_accepted_or_rejected_with_first_error(spark):
    valid_lines = [
        TRIP,
        ',"junk,2024-3-10 2:30:0,, 2e0 ,+0,0.,.0,1,,60,extra,' + "x" * 30_000,
    ]
    expected_rejections = {
        "": "bad_shape",
        TRIP.removesuffix(",60"): "bad_shape",
        TRIP_HEADER.upper(): "bad_time",
        TRIP.replace("03-10", "02-30").replace("60", "n/a"): "bad_time",
        '"a,b"' + TRIP[1:]: "bad_time",
        TRIP.replace("60", '"60"'): "bad_number",
        TRIP.replace("60", "-1e999"): "bad_number",
        TRIP.removesuffix("60"): "bad_number",
    }
    loaded = load_lines(
        make_lines_df(
            spark, [TRIP_HEADER, *valid_lines, TRIP_HEADER, *expected_rejections]
        ),
        trip_layout,
    )
    columns = [
        "id",
        "pickup_datetime",
        "pickup_hour",
        "passenger_count",
        "distance_km",
        "trip_duration",
    ]
    values = (datetime(2024, 3, 10, 2, 30), 2, 2.0, 6371 * math.pi / 180, 60.0)
    assert_same_rows(
        loaded.accepted.select(*columns).collect(), [("a", *values), ("", *values)]
    )
    assert (
        dict(loaded.rejected.select("line_text", "reject_reason").collect())
        == expected_rejections
    )


def test_request_requires_only_eight_fields(spark):
    request = "r,,2024-01-01 00:00:00,1,2,3,4,5"
    loaded = load_lines(
        make_lines_df(spark, [request, request + ",N", request[:-2]]), request_layout
    )
    assert [row.dropoff_latitude for row in loaded.accepted.collect()] == [5.0, 5.0]
    assert loaded.rejected.count() == 1


def test_quoted_line_parsing_matches_csv_module(spark):
    rng = random.Random(12)
    tokens = ["1", "2.5", "-3", '"4"', '"', '""', " ", "x", "e9", '"5,6"', ""]
    fields = [
        "".join(rng.choices(tokens, k=rng.choice([1, 1, 1, 2, 3]))) for _ in range(500)
    ] + ["7"] * 300
    texts = [
        ",".join(rng.choices(fields, k=rng.choice([2, 3, 3, 3, 4])))
        for _ in range(4000)
    ]
    texts.append('"' + '""x' * 20_000 + '",1,2')

    def reference_parse(text):
        parsed_fields = next(csv.reader([text]))
        if len(parsed_fields) != 3:
            return "bad_shape"
        numbers = [
            float(field)
            for field in parsed_fields[1:]
            if re.fullmatch(r" *-?\d+(\.\d*)?(e\d+)? *", field)
        ]
        return (
            numbers
            if len(numbers) == 2 and all(map(math.isfinite, numbers))
            else "bad_number"
        )

    for row in QuotedLayout(1, ["a", "b"])(make_lines_df(spark, texts)).collect():
        assert (row.reject_reason or [row.a, row.b]) == reference_parse(
            row.line_text
        ), row.line_text


def test_strict_load_allows_headers_and_reports_first_malformed_line(spark):
    assert (
        load_lines(
            make_lines_df(spark, [TRIP_HEADER, TRIP, TRIP_HEADER]),
            trip_layout,
            strict=True,
        ).accepted.count()
        == 1
    )
    with pytest.raises(RejectedLineError, match="line 30, in f.csv: bad_shape"):
        load_lines(
            make_lines_df(spark, [TRIP_HEADER, TRIP, "cut", "cut too"]),
            trip_layout,
            strict=True,
        )


def test_load_partitions_output_by_outcome_and_never_overwrites(spark, tmp_path):
    lines_df = make_lines_df(spark, [TRIP_HEADER, TRIP, "cut"])
    output_dir = tmp_path / "load"
    load_lines(lines_df, trip_layout, str(output_dir))
    assert [
        row.line_text
        for row in spark.read.parquet(str(output_dir / "outcome=rejected")).collect()
    ] == ["cut"]
    with pytest.raises(OutputError, match="already exists"):
        load_lines(lines_df, trip_layout, str(output_dir))


def test_file_without_header_retains_all_lines(spark):
    (report,) = validate_files(
        make_lines_df(spark, [TRIP, TRIP]), trip_layout
    ).collect()
    assert report == ("f.csv", 2, 2, 0, 0, 0, 0, None)


def test_line_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    files = {
        "b.csv": [f"b{i}" for i in range(400)],
        "a.csv": ["", "a1", ""],
        "c.csv": ["c" * 900, "c1"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("".join(f"{text}\r\n" for text in texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines_df = read_lines(session, str(tmp_path)).select("line_id", "line_text")
    assert sorted(lines_df.collect()) == list(
        enumerate((text for name in sorted(files) for text in files[name]), 1)
    )


def test_missing_text_files_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="absent"):
        read_lines(spark, str(tmp_path / "absent"))
