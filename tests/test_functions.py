"""Test the column functions on synthetic and deliberately malformed input."""

import csv
import datetime as dt
import re

import pytest
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from feedmill.functions import delimited, targeting, text, times, values
from feedmill.session import settings
from tests.support import generate_all_strings, time_at, evaluate

SHORT_LINES = generate_all_strings('é,"', 7)


def parse_strictly(line):
    field_pattern = '("([^"]|"")*"|[^,"]*)'
    if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
        return next(csv.reader([line])) or [""]
    return None


def test_split_quoted_matches_strict_csv_parser(spark):
    expected = [parse_strictly(line) for line in SHORT_LINES]
    assert evaluate(spark, delimited.split_quoted, SHORT_LINES) == expected


def test_split_quoted_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 50_000 + '"', '"a",' * 50_000]
    assert evaluate(spark, delimited.split_quoted, lines) == [
        ['a"' * 50_000],
        ["a"] * 50_000 + [""],
    ]


def test_field_helpers_match_plain_comma_split(spark):
    def apply_field_helpers(line):
        return struct(
            delimited.split_fields(line),
            delimited.count_fields(line),
            array(*(delimited.has_fields(line, count) for count in range(5))),
            array(*(delimited.extract_field(line, position) for position in range(4))),
        )

    for line, actual in zip(
        SHORT_LINES, evaluate(spark, apply_field_helpers, SHORT_LINES)
    ):
        fields = line.split(",")
        has_fields = [len(fields) >= count for count in range(5)]
        assert tuple(actual) == (
            fields,
            len(fields),
            has_fields,
            [*fields, None, None, None][:4],
        )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            delimited.extract_fields,
            {"a,,b": ["a", "b"], "R&D #1,O'k": ["R", "D #1", "O'k"]},
        ),
        (
            lambda line: delimited.extract_fields(line, delimited.WORD_FIELD),
            {"9,New Land,a_b|c": ["9", "New", "Land", "a_b", "c"]},
        ),
        (
            delimited.quote_field,
            {"": "", " a": " a", "a,b": '"a,b"', '"': '""""', "\r": '"\r"'},
        ),
        (delimited.redelimit, {',a,"b,c",': '|a|"b|c"|', "": ""}),
        (
            lambda col: delimited.join_fields([col, lit(1)]),
            {None: ",1", "": ",1", "a": "a,1"},
        ),
        (text.strip_non_ascii, {"Åland 😀!": "land !", "\t~": "\t~"}),
        (
            text.normalize_name,
            {" ÉcLAIR ": "Éclair", "  ": None, "\tA": "\ta", None: None},
        ),
        (lambda word: text.format_pair(word, lit(2)), {"It's": "It's: 2"}),
        (
            lambda name: text.matches_glob(name, "data_*_[0-9]?.csv"),
            {"data__1a.csv": True, "data_x_1a.csv.tmp": False, "Data_x_1a.csv": False},
        ),
        (
            targeting.targeting_pairs,
            {"a=1;a=2;a=1;=x;y;b=;c=d=e": ["a=1", "a=2", "b=", "c=d=e"]},
        ),
        (
            targeting.audience_segments,
            {"aud=1;aud=;fraud=2;AUD=3;aud=1;aud= 4": ["1", " 4"]},
        ),
        (values.parse_digits, {"007": 7, "-7": None, "7 ": None, "9" * 19: None}),
        (
            lambda price: values.parse_price(price).cast("string"),
            {"1.5": "1.5000", "1.": None, "1.00001": None, "-1": None, "1e2": None},
        ),
    ],
)
def test_text_function(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, text.zero_pad, [0, 7, 1234], "bigint") == [
        "000",
        "007",
        "1234",
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (LongType(), {"007": 7, "-1": -1}, [" 7", "+7", "7.0", "", "٧", str(2**63)]),
        (DoubleType(), {"1.5": 1.5, "-2e3": -2000.0}, ["NaN", ".5", "1d", " 1"]),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1", "t"]),
        (
            DateType(),
            {"2024-02-29": dt.date(2024, 2, 29)},
            ["2025-02-29", "2025", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {"2025-03-09T02:30:00.000001": dt.datetime(2025, 3, 9, 2, 30, 0, 1)},
            [
                "2025-02-03T24:00:00.000000",
                "2025-02-03 00:00:00.000000",
                "2025-02-03T00:00:00",
            ],
        ),
    ],
)
def test_values_parse_strictly_and_round_trip(spark, data_type, good, bad):
    def round_trip(col):
        formatted = values.format_value(values.parse_value(col, data_type), data_type)
        return values.parse_value(formatted, data_type)

    assert evaluate(spark, round_trip, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    epoch = dt.datetime(1970, 1, 1)
    hour = dt.timedelta(hours=1)
    timestamps = [
        time_at(microseconds=-1),
        dt.datetime(2025, 3, 9, 2, 30),
        dt.datetime(1901, 1, 1, 0, 7),
    ]

    def apply_time_helpers(ts):
        round_tripped = times.from_instant(times.to_instant(ts))
        return struct(
            times.epoch_micros(ts), times.floor_time(ts, times.HOUR), round_tripped
        )

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        results = evaluate(spark, apply_time_helpers, timestamps, "timestamp_ntz")
    assert [tuple(result) for result in results] == [
        ((ts - epoch) // dt.timedelta(microseconds=1), ts - (ts - epoch) % hour, ts)
        for ts in timestamps
    ]
