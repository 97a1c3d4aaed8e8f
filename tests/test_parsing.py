"""Test the column parsers against plain Python. The malformed values are synthetic."""

import math
import re
from datetime import date, datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rampwise.functions import parsing
from rampwise.functions.measures import clipped_ratio, minutes_between
from rampwise.functions.text import contains_word, strip_whitespace


def parse_cells(spark, parser, values) -> list:
    df = spark.createDataFrame(list(enumerate(values)), "number int, cell string")
    return [row[0] for row in df.orderBy("number").select(parser("cell")).collect()]


def assert_parses(spark, parser, expected: dict):
    assert dict(zip(expected, parse_cells(spark, parser, expected))) == expected


def test_parses_numbers(spark):
    valid = {
        "7": 7,
        " 12 ": 12,
        "-1.5": -1.5,
        ".5": 0.5,
        "5.": 5,
        "+1.44e3": 1440,
        "0": 0,
    }
    invalid = [None, "", " ", "-", ".", "x", "1d", "1F"]
    invalid += ["NaN", "Infinity", "1e999", "12,5", "٣", "4\n"]
    assert_parses(spark, parsing.number_or_null, valid | dict.fromkeys(invalid))
    assert_parses(spark, parsing.number, valid | dict.fromkeys(invalid, 0))


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789+-.eEdx \t", max_size=6), min_size=100, max_size=100)
)
def test_number_parsing_matches_python(spark, values):
    def parse_float(text: str) -> float | None:
        match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if match and math.isfinite(float(text)) else None

    assert parse_cells(spark, parsing.number_or_null, values) == [
        parse_float(v) for v in values
    ]


def test_timestamp_parsing_preserves_local_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30Z ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 23:59:59.000001-05:00": datetime(2024, 3, 10, 23, 59, 59, 1),
        "0001-01-01 00:00": datetime.min,
    }
    invalid = [
        None,
        "",
        "TBD",
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T",
    ]
    invalid += [
        "2024-01-01 24:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.1234567",
    ]
    assert_parses(spark, parsing.local_time, valid | dict.fromkeys(invalid))
    dates = {text: timestamp.date() for text, timestamp in valid.items()}
    assert_parses(spark, parsing.local_date, dates | dict.fromkeys(invalid))


def test_date_fast_path_rejects_malformed_dates(spark):
    suffixes = ["".join(chars) for chars in product("1- T\t", repeat=5)]
    values = [
        prefix + suffix
        for prefix in ("2024-", "+2024", "20241", " 024-")
        for suffix in suffixes
    ]
    parsed = dict(zip(values, parse_cells(spark, parsing.local_date, values)))
    assert {text: day for text, day in parsed.items() if day} == {
        "2024-11-11": date(2024, 11, 11)
    }


def test_normalizes_custom_timestamp_formats_to_iso(spark):
    normalized = {
        "10/03/2024 02:30": "2024-03-10 02:30:00",
        "1/2/2024": "2024-02-01 00:00:00",
    }
    unchanged = {text: text for text in ("2024-01-05", "31/02/2024", "TBD", None)}
    formats = ["d/M/yyyy HH:mm", "d/M/yyyy"]
    assert_parses(
        spark,
        lambda name: parsing.normalize_to_iso(name, formats),
        normalized | unchanged,
    )


def test_parses_flags(spark):
    truthy = ["Y", "y", "t", "1", " Yes\t", "\u00a0TRUE\u3000", " 1"]
    falsy = [None, "", "N", "0", "2", "1.0", "YY", "y es", "é"]
    assert_parses(
        spark, parsing.flag, dict.fromkeys(truthy, 1) | dict.fromkeys(falsy, 0)
    )


def test_normalizes_flight_numbers(spark):
    normalized = {
        "0012": "12",
        "12.0": "12",
        "000": "0",
        "0.00": "0",
        "0100.000": "100",
    }
    unchanged = {
        text: text for text in ("12", "012D", "12.", "12.5", " 012", "", None, "9" * 30)
    }
    assert_parses(spark, parsing.flight_number, normalized | unchanged)


def test_contains_word_respects_word_boundaries(spark):
    matches = ["DEAF", "A DEAF/B", "🐕DEAF", "XDEAF DEAF", "\nDEAF\n"]
    non_matches = [None, "", "DEAF_1", "ÉDEAF", "𝒜DEAF", "DEAF𝒜", "DEAF2", "確DEAF"]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert_parses(spark, lambda name: contains_word(name, ["BLND", "DEAF"]), expected)


def test_strips_leading_and_trailing_whitespace(spark):
    expected = {"\t a  b\u2003\n": "a  b", "   ": "", None: None}
    assert_parses(spark, lambda name: strip_whitespace(col(name)), expected)


def test_ratios_are_clipped_and_never_null(spark):
    cases = [
        (1, 4, 0.25),
        (5, 4, 1),
        (-1, 4, 0),
        (1, 0, 0),
        (1, -2, 0),
        (None, 4, 0),
        (1, None, 0),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "top int, bottom int")
    assert df.select("*", clipped_ratio("top", "bottom")).collect() == cases


def test_minutes_between_ignores_daylight_saving(spark):
    timestamps = [(datetime(2024, 3, 10, 1, 59, 30), datetime(2024, 3, 10, 2, 30))]
    df = spark.createDataFrame(timestamps, "a timestamp_ntz, b timestamp_ntz")
    durations_df = df.select(minutes_between("a", "b"), minutes_between("b", "a"))
    assert durations_df.first() == (30.5, -30.5)
