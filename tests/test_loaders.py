"""Tests for the text file ingestion, enrichment and conversion jobs. All data is synthetic."""

import json
import os

import pytest

from feedmill.jobs import archive, catalogue, enrich, ingest, staff, words
from feedmill.layouts import IMPRESSION_FIELDS
from feedmill.sources.quarantine import Quarantine, RejectedLineError
from feedmill.sources.sinks import read_jsonl
from tests.support import (
    time_at,
    make_csv_line,
    make_outputs,
    get_executed_plan,
    read_gzipped,
    read_text,
    rows_of,
    write_lines,
)


@pytest.fixture
def quarantine(tmp_path):
    return Quarantine(str(tmp_path / "quarantine"))


@pytest.fixture
def catalogue_file(tmp_path):
    arrays = {"countryCallingCodes": ["+1"], "currencies": [], "languages": ["", "xa"]}
    entries = [
        {"name": "First"},
        {"name": "Åland", "emoji": "😀"},
        {"name": "Last", "ioc": ""},
    ]
    first, *rest = (json.dumps({**entry, **arrays}) for entry in entries)
    return write_lines(tmp_path / "catalogue.jsonl", [first, "{cut", *rest])


def test_ingest_writes_same_windowed_records_to_table_and_file(
    spark, tmp_path, quarantine
):
    lines = ["2025-02-03T00:00:14.999999,u1", "yesterday,", "," * 53]
    write_lines(tmp_path / "in" / "impressions_data_1.csv", lines)
    write_lines(tmp_path / "in" / "impressions_data_2.csv.tmp", lines)
    outputs = make_outputs(tmp_path, "both")
    ingest.ingest_impressions(spark, str(tmp_path / "in"), outputs, quarantine)

    table_df = spark.table(outputs.table)
    assert rows_of(
        table_df, "userid", "advertiserid", "window_start", "window_end"
    ) == [
        ("", None, None, None),
        ("u1", None, time_at(), time_at(seconds=15)),
    ]
    assert rows_of(read_jsonl(spark, outputs.folder, table_df.schema)) == rows_of(
        table_df
    )
    assert rows_of(quarantine.read(spark), "file_name", "line", "reason") == [
        ("impressions_data_1.csv", "," * 53, "too_long")
    ]


def test_strict_load_fails_before_writing_records(spark, tmp_path):
    source = write_lines(
        tmp_path / "countries.csv", ["1,AA,Oz,xx,OZD", "x,BB,Ix,yy,IXD"]
    )
    outputs = make_outputs(tmp_path)
    strict_quarantine = Quarantine(str(tmp_path / "bad"), strict=True)
    with pytest.raises(RejectedLineError, match="bad_countryid in countries.csv"):
        ingest.load_countries(spark, source, outputs, strict_quarantine)
    assert not spark.catalog.tableExists(outputs.table)
    assert strict_quarantine.read(spark).count() == 1


def test_unknown_source_raises_before_writing_output(spark, tmp_path, quarantine):
    with pytest.raises(ValueError, match="unknown source 'click'"):
        ingest.ingest_by_source(
            spark, "click", "nowhere", make_outputs(tmp_path), quarantine
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("quoted", "expected"),
    [
        (False, (9, "AB", "New", "Land", "xx")),
        (True, (9, "AB", "New Land", "xx|yy", "ABC")),
    ],
)
def test_two_word_country_shifts_columns_unless_quoted(
    spark, tmp_path, quarantine, quoted, expected
):
    source = write_lines(tmp_path / "countries.csv", ["009,AB,New Land,xx|yy,ABC"])
    outputs = make_outputs(tmp_path)
    ingest.load_countries(spark, source, outputs, quarantine, quoted)
    assert rows_of(spark.table(outputs.table)) == [expected]


def test_load_advertisers_reads_columns_from_schema_file(spark, tmp_path, quarantine):
    fields = [{"name": "id", "type": "INTEGER"}, {"name": "label", "type": "STRING"}]
    schema_path = write_lines(
        tmp_path / "schema.json", [json.dumps({"schema": {"fields": fields}})]
    )
    source = write_lines(
        tmp_path / "advertisers.csv", [" 22,Shop #1", "23", "24,Fish & Chips"]
    )
    outputs = make_outputs(tmp_path, "file")
    ingest.load_advertisers(spark, source, outputs, quarantine, schema_path)
    assert read_text(outputs.folder) == ['{"id":22,"label":"Shop #1"}', '{"id":23}']
    assert rows_of(quarantine.read(spark), "reason") == [("too_long",)]


def test_quarantine_replay_appends_to_original_table(spark, tmp_path, quarantine):
    user_agents = ["plain", '"a, b"', '"a, b', "a,b"]
    lines = [make_csv_line(IMPRESSION_FIELDS, browser=agent) for agent in user_agents]
    source = write_lines(tmp_path / "feed.csv", lines)
    outputs = make_outputs(tmp_path)
    ingest.ingest_by_source(spark, "impression", source, outputs, quarantine)
    retry_quarantine = Quarantine(str(tmp_path / "still_bad"))
    ingest.replay_quarantine(spark, quarantine.folder, outputs, retry_quarantine)
    assert rows_of(spark.table(outputs.table), "browser") == [("a, b",), ("plain",)]
    assert rows_of(retry_quarantine.read(spark), "reason") == [
        ("malformed",),
        ("too_long",),
    ]


def test_enrichment_applies_on_miss_policy_per_dimension(spark, tmp_path, quarantine):
    lines = [
        make_csv_line(IMPRESSION_FIELDS, advertiserid=key, countryid=key)
        for key in ("5", "05")
    ]
    write_lines(
        tmp_path / "advertisers" / "1.csv", ["5,Older,Brand,AA", "5,Old,Brand,AA"]
    )
    write_lines(tmp_path / "advertisers" / "2.csv", ["5,New"])
    outputs = make_outputs(tmp_path)
    enrich.enrich_impressions(
        spark,
        write_lines(tmp_path / "impressions.csv", [*lines, ""]),
        write_lines(tmp_path / "countries.csv", ["5,AA,Oz,xx,OZD"]),
        str(tmp_path / "advertisers" / "*.csv"),
        outputs,
        quarantine,
        stage_folder=str(tmp_path / "stages"),
    )
    table_df = spark.table(outputs.table)
    columns = (
        "country_countryname",
        "advertiser_advertisername",
        "advertiser_advertisertype",
    )
    assert len(table_df.columns) == 62
    assert rows_of(table_df, *columns) == [(None, "", ""), ("Oz", "New", None)]
    assert rows_of(quarantine.read(spark), "line", "reason") == [("", "too_short")]
    row_counts = [
        len(read_gzipped(tmp_path / "stages" / stage)) for stage in enrich.STAGES
    ]
    assert row_counts == [2, 1, 3, 2, 2]


@pytest.mark.parametrize("job", [staff.enrich_employees, staff.lookup_positional])
def test_employee_with_unknown_department_is_quarantined(
    spark, tmp_path, quarantine, job
):
    sources = (
        write_lines(tmp_path / "employees.csv", ["1,Ann,12", "2,Bo,012"]),
        write_lines(tmp_path / "departments.csv", ["12,Sales,1999"]),
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(RejectedLineError, match="unknown_department"):
        job(
            spark,
            *sources,
            output_dir,
            Quarantine(str(tmp_path / "strict"), strict=True),
        )
    assert job(spark, *sources, output_dir, quarantine).count() == 1
    assert rows_of(quarantine.read(spark), "line", "reason") == [
        ("2,Bo,012", "unknown_department")
    ]


def test_flatten_to_jsonl_omits_missing_keys(
    spark, tmp_path, catalogue_file, quarantine
):
    catalogue.flatten_to_jsonl(
        spark, catalogue_file, str(tmp_path / "out"), quarantine, limit=3
    )
    flattened_arrays = {
        "countryCallingCodes": "+1",
        "currencies": "",
        "languages": ",xa",
    }
    assert [json.loads(line) for line in read_text(tmp_path / "out")] == [
        {"id": "000", "name": "First", **flattened_arrays},
        {"id": "002", "name": "Åland", "emoji": "😀", **flattened_arrays},
    ]


def test_flatten_to_csv_writes_ascii_and_preserves_ids(
    spark, tmp_path, catalogue_file, quarantine
):
    catalogue.flatten_to_csv(
        spark, catalogue_file, str(tmp_path / "out"), quarantine, skip=1
    )
    assert read_text(tmp_path / "out") == [
        ',,,Last,",xa",,+1,,003',
        ',,,land,",xa",,+1,,002',
    ]
    assert rows_of(quarantine.read(spark), "line", "reason") == [
        ("{cut", "not_a_json_object")
    ]


def test_word_count_writes_text_and_appends_to_table(spark, tmp_path):
    source = write_lines(tmp_path / "play.txt", ["It's it, It's café 42", ""])
    words.word_count_text(spark, source, str(tmp_path / "out"))
    assert read_text(tmp_path / "out") == ["It's: 2", "caf: 1", "it: 1"]

    table_name = make_outputs(tmp_path).table
    for _ in range(2):
        words.word_count_table(spark, source, table_name)
    assert rows_of(spark.table(table_name)) == sorted(
        [("It's", 2), ("caf", 1), ("it", 1)] * 2
    )


def test_archive_keeps_both_batches_with_same_timestamp(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    for name in ("a.data", "b.data"):
        source = write_lines(tmp_path / name, [name, ""])
        os.utime(source, (0, 3661.5))
        archive.archive_batch(spark, source, archive_dir)
        assert os.path.exists(source)
    partition_filter = "archive_name = 'impression.data.1970-01-01T01-01-01'"
    batch_df = archive.read_archive(spark, archive_dir).filter(partition_filter)
    assert rows_of(batch_df, "line") == [("",), ("",), ("a.data",), ("b.data",)]
    assert "PartitionFilters: [isnotnull(archive_name" in get_executed_plan(batch_df)


def test_enrich_employees_supports_dotted_column_names(spark, tmp_path, quarantine):
    employees_path = write_lines(tmp_path / "employees.csv", ["1,Ann,10"])
    departments_path = write_lines(tmp_path / "departments.csv", ["10,Sales"])
    output_dir = str(tmp_path / "out")
    joined_df = staff.enrich_employees(
        spark, employees_path, departments_path, output_dir, quarantine, "."
    )
    assert rows_of(joined_df, "`emp.emp_name`", "`dept.dept_name`") == [
        ("Ann", "Sales")
    ]


def test_enrich_employees_writes_plain_text_output_and_gzipped_stages(
    spark, tmp_path, quarantine
):
    employees_path = write_lines(tmp_path / "employees.csv", ["1,Ann,10"])
    departments_path = write_lines(tmp_path / "departments.csv", ["10,Sales"])
    output_dir = tmp_path / "out"
    staff.enrich_employees(
        spark, employees_path, departments_path, str(output_dir), quarantine
    )
    employee_json = '"emp_emp_id":"1","emp_emp_name":"Ann","emp_emp_dept":"10"'
    department_json = '"dept_dept_id":"10","dept_dept_name":"Sales"'
    assert read_gzipped(output_dir / "employees") == [f'{{"key":"10",{employee_json}}}']
    assert read_gzipped(output_dir / "departments") == [
        f'{{"key":"10",{department_json}}}'
    ]
    assert read_text(output_dir / "joined") == [
        f"{{{employee_json},{department_json}}}"
    ]


def test_enrichment_rejects_field_list_without_lookup_keys(spark, tmp_path, quarantine):
    sources = [write_lines(tmp_path / "lines.csv", ["a,b"])] * 3
    outputs = make_outputs(tmp_path)
    with pytest.raises(ValueError, match="lacks advertiserid"):
        enrich.enrich_impressions(
            spark, *sources, outputs, quarantine, fields=["time", "userid"]
        )
