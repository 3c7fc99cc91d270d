"""Tests for parsing synthetic and deliberately malformed lines into records."""

import pytest
from pyspark.sql.functions import col

from feedmill.functions.delimited import split_fields, split_quoted
from feedmill.operators import records
from feedmill.operators.json_records import parse_json_lines
from feedmill.operators.windows import with_window
from feedmill.sources.schemas import parse_schema
from tests.support import time_at, create_df, create_lines_df, rows_of


def collect_in_line_order(parsed_df, *columns):
    return [row[1:] for row in rows_of(parsed_df, "line_id", *columns)]


def test_parse_lines_sets_rejection_reason_for_invalid_lines(spark):
    reasons = {"a": "too_short", "a,b": None, "a,b,c,d": "too_long", '"a': "malformed"}
    parsed_df = records.parse_lines(create_lines_df(spark, reasons), split_quoted, 2, 3)
    assert collect_in_line_order(parsed_df, "line", "reason") == list(reasons.items())


def test_split_lines_fast_path_matches_parse_lines(spark):
    lines_df = create_lines_df(spark, ["", ",", "a,b", "a,,", ",,,", '"a,b",c,d'])
    assert rows_of(records.split_lines(lines_df, 2, 3)) == rows_of(
        records.parse_lines(lines_df, split_fields, 2, 3)
    )


def test_name_fields_distinguishes_empty_from_missing(spark):
    parsed_df = records.split_lines(create_lines_df(spark, ["a,"]), 0, 3)
    named_df = parsed_df.select(
        *records.name_fields(["id", "na`me", "year"], prefix="dept.")
    )
    assert named_df.first().asDict() == {
        "dept.id": "a",
        "dept.na`me": "",
        "dept.year": None,
    }


def test_name_fields_rejects_empty_name_list():
    with pytest.raises(ValueError, match="at least one"):
        records.name_fields([])


def test_type_fields_reports_first_schema_violation(spark):
    schema = parse_schema(
        '[{"name": "id", "type": "INTEGER", "mode": "REQUIRED"},'
        ' {"name": "name", "type": "STRING"}, {"name": "rate", "type": "FLOAT"}]'
    )
    lines_df = create_lines_df(spark, ["007,a,1.5,extra", "1,", "x,a,y", ",a", "1,a,y"])
    typed_df = records.type_fields(records.parse_lines(lines_df, split_fields), schema)
    assert rows_of(records.accepted(typed_df), "record.*") == [
        (1, None, None),
        (7, "a", 1.5),
    ]
    reasons = collect_in_line_order(records.rejected(typed_df), "reason")
    assert reasons == [("bad_id",), ("missing_id",), ("bad_rate",)]


def test_conform_columns_matches_by_name_and_fills_missing_with_null(spark):
    df = create_df(spark, [(1, "x", "dropped")], "P_B int, p_a string, other string")
    conformed_df = records.conform_columns(
        df, records.string_schema(["A", "B", "C"], "p_")
    )
    assert conformed_df.first().asDict() == {"p_a": "x", "p_b": "1", "p_c": None}


def test_key_by_replaces_existing_key(spark):
    df = create_df(spark, [("x", "y")], "a string, b string")
    assert rows_of(records.key_by(records.key_by(df, "a"), "b")) == [("y", "x", "y")]


def test_parse_json_lines_requires_single_object_with_string_arrays(spark):
    reasons = {
        ' {"tags": ["a"], "other": 1} ': None,
        '{"tags": []} trailing': "not_a_json_object",
        '{"tags": []}, {"tags": []}': "not_a_json_object",
        '[{"tags": []}]': "not_a_json_object",
        "{'tags': []}": "not_a_json_object",
        "": "not_a_json_object",
        '{"Tags": []}': "bad_tags",
        '{"tags": "a"}': "bad_tags",
        '{"tags": ["a", 1]}': "bad_tags",
        '{"tags": [null]}': "bad_tags",
    }
    parsed_df = parse_json_lines(create_lines_df(spark, reasons), ["name"], ["tags"])
    assert collect_in_line_order(parsed_df, "line", "reason") == list(reasons.items())


def test_non_string_json_values_are_serialized_as_compact_json(spark):
    names = {
        r'"Å\""': 'Å"',
        "null": None,
        "12": "12",
        '{"a": [1, true]}': '{"a":[1,true]}',
    }
    lines_df = create_lines_df(spark, [f'{{"name": {value}}}' for value in names])
    parsed_df = parse_json_lines(lines_df, ["name"], [])
    assert collect_in_line_order(parsed_df, "record.name") == [
        (name,) for name in names.values()
    ]


def test_windows_are_half_open_and_keep_null_timestamps(spark):
    times = [(time_at(seconds=20, microseconds=-1),), (time_at(seconds=20),), (None,)]
    df = create_df(spark, times, "time timestamp_ntz")
    windowed_df = with_window(df, col("time"), 15, offset_seconds=5)
    assert rows_of(windowed_df, "window_start", "window_end") == [
        (None, None),
        (time_at(seconds=5), time_at(seconds=20)),
        (time_at(seconds=20), time_at(seconds=35)),
    ]
