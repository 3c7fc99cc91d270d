"""Tests for line and schema readers and for file and table writers."""

import datetime as dt
import gzip
import json
import os
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmill.jobs.export import export_csv, read_export
from feedmill.layouts import IMPRESSION_FIELDS
from feedmill.session import settings
from feedmill.sources import lines, schemas, sinks
from feedmill.sources.appended import AppendTable
from feedmill.sources.files import create_file, read_file
from feedmill.sources.versioned import VersionedTable, open_table
from feedmill.sources.warehouse import read_impressions
from feedmill.workspace import materialize, materialize_table, shared_folder
from tests.support import (
    generate_all_strings,
    create_df,
    make_outputs,
    read_gzipped,
    read_text,
    rows_of,
    stopping_at_commit,
    write_lines,
)


def test_read_lines_preserves_order_and_assigns_unique_ids_across_splits(
    spark, tmp_path
):
    lines_by_file = {
        name: [f"{name} {i}" * (i % 3) for i in range(2000)] for name in "abc"
    }
    write_lines(tmp_path / "a.txt", lines_by_file["a"])
    write_lines(tmp_path / "a2.txt", [])
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines_by_file["b"]).encode())
    )
    write_lines(tmp_path / "c.txt", lines_by_file["c"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = lines.read_lines(spark, str(tmp_path)).orderBy("line_order").collect()
    assert [row.line for row in rows] == [
        *lines_by_file["a"],
        *lines_by_file["b"],
        *lines_by_file["c"],
    ]
    assert len({row.line_id for row in rows}) == len(rows)


def test_file_pattern_matches_full_decoded_file_name(spark, tmp_path):
    for name in ("data 1+é%.csv", "data_2.csv.tmp", "Data_3.csv"):
        os.utime(write_lines(tmp_path / name, [name]), (0, 3600))
    expected = [("data 1+é%.csv", dt.datetime(1970, 1, 1, 1))]
    lines_df = lines.read_lines(spark, str(tmp_path), "data*.csv")
    assert rows_of(lines_df, "file_name", "landed_at") == expected
    assert rows_of(lines.list_files(spark, str(tmp_path), "data*.csv")) == expected


def test_files_outside_listed_range_are_not_opened(spark, tmp_path):
    # Not valid gzip, so reading it would fail.
    write_lines(tmp_path / "1.gz", ["corrupt"])
    for name in "234":
        write_lines(tmp_path / name, [f"line {name}"])
    file_list_df = create_df(spark, [("2",), ("4",)], "file_name string")
    lines_df = lines.read_listed_files(spark, str(tmp_path), file_list_df)
    assert rows_of(lines_df, "line") == [("line 2",), ("line 4",)]


def test_inline_and_json_schema_formats_are_equivalent(spark, tmp_path):
    fields = [{"name": "id", "type": "INTEGER"}, {"name": "seen", "type": "timestamp"}]
    expected = schemas.load_schema(spark, "id:INTEGER, seen : TIMESTAMP")
    assert expected.simpleString() == "struct<id:bigint,seen:timestamp_ntz>"
    for i, content in enumerate([fields, {"schema": {"fields": fields}}]):
        path = write_lines(tmp_path / f"{i}.json", [json.dumps(content)])
        assert schemas.load_schema(spark, path) == expected


def test_schema_json_round_trip_preserves_required_mode():
    schema = schemas.impression_feed_schema()
    assert [field.name for field in schema if not field.nullable] == ["event_time"]
    assert schemas.parse_schema(schemas.schema_to_json(schema)) == schema


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[]", "at least one field"),
        ("a:STRING, A:STRING", "twice"),
        ("a:BLOB", "type BLOB"),
        ('[{"name": "a", "type": "STRING", "mode": "REPEATED"}]', "mode REPEATED"),
    ],
)
def test_parse_schema_rejects_invalid_schema(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        schemas.parse_schema(text)


def test_append_creates_table_and_matches_columns_by_name(spark, tmp_path):
    outputs = make_outputs(tmp_path)
    outputs.write(create_df(spark, [(1, "x")], "id int, name string"))
    outputs.write(create_df(spark, [("x", 1)], "NAME string, id int"))
    assert rows_of(spark.table(outputs.table)) == [(1, "x"), (1, "x")]
    assert not (tmp_path / "files").exists()


def test_new_catalog_entry_preserves_existing_rows_at_location(spark, tmp_path):
    for outputs in (make_outputs(tmp_path), make_outputs(tmp_path)):
        outputs.write(spark.range(1))
    assert spark.table(outputs.table).count() == 2


def test_append_preserves_rows_of_table_dropped_from_catalog(spark, tmp_path):
    table = make_outputs(tmp_path).table
    sinks.append_table(spark.range(1), table)
    spark.sql(f"DROP TABLE {table}")
    sinks.append_table(spark.range(1), table)
    assert spark.table(table).count() == 2


def test_relative_table_location_resolves_against_working_directory(spark, tmp_path):
    sinks.append_table(
        spark.range(1), make_outputs(tmp_path).table, os.path.relpath(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_table_schema_mismatch_fails_before_writing_output(spark, tmp_path):
    outputs = make_outputs(tmp_path, "both")
    outputs.write(spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        outputs.write(spark.range(1).toDF("other"))
    assert read_text(outputs.folder) == ['{"id":0}']


@pytest.mark.parametrize(
    "arguments", [("queue", "f", "t"), ("file", None, "t"), ("both", "f")]
)
def test_outputs_rejects_invalid_destination_config(arguments):
    with pytest.raises(ValueError, match="destination"):
        sinks.Outputs(*arguments)


def test_write_jsonl_omits_nulls_and_never_overwrites(spark, tmp_path):
    df = create_df(spark, [("", None)], "a string, b string")
    output_dir = str(tmp_path / "out")
    sinks.write_jsonl(df, output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_jsonl(df, output_dir)
    assert read_text(output_dir) == ['{"a":""}']


def test_write_stages_compresses_jsonl_losslessly(spark, tmp_path):
    columns = (F.hash("id", lit(name)) % 1000 for name in IMPRESSION_FIELDS)
    wide_df = spark.range(1000).select(*columns).toDF(*IMPRESSION_FIELDS)
    df = wide_df.selectExpr(
        "*", "'Åland' AS name", "'' AS blank", "string(null) AS missing"
    )
    sinks.write_jsonl(df, str(tmp_path / "plain"))
    sinks.write_stages(spark, {"stage": df}, str(tmp_path))

    def get_size_bytes(name):
        return sum(part.stat().st_size for part in (tmp_path / name).glob("part-*"))

    assert get_size_bytes("stage") < get_size_bytes("plain") / 4
    assert read_gzipped(tmp_path / "stage") == read_text(tmp_path / "plain")


def test_write_stages_splits_output_at_max_records_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(sinks.STAGE_OPTIONS, "maxRecordsPerFile", "4")
    df = spark.range(10, numPartitions=1)
    sinks.write_stages(spark, {"stage": df}, str(tmp_path))
    written_df = sinks.read_jsonl(spark, str(tmp_path / "stage"), df.schema)
    assert len(written_df.inputFiles()) == 3
    assert rows_of(written_df) == rows_of(df)


def test_csv_quotes_values_only_when_required(spark):
    values = generate_all_strings('a ,"\\\n\r\t#\0\ufeff\u2028', 3)

    def format_field(value):
        needs_quotes = value == "" or set(value) & set(',"\n\r')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    schema = "no int, middle string, missing string, last string"
    df = create_df(spark, [(1, value, None, value) for value in values], schema)
    expected = sorted(
        (f"1,{format_field(value)},,{format_field(value)}",) for value in values
    )
    assert rows_of(sinks.to_csv_lines(df)) == expected


@pytest.mark.parametrize("warehouse", ["odd_dir", "sample_dir"])
def test_csv_export_round_trips_impressions(spark, request, tmp_path, warehouse):
    impressions_df = read_impressions(spark, request.getfixturevalue(warehouse))
    export_dir = str(tmp_path / "export")
    export_csv(impressions_df, schemas.impression_feed_schema(), export_dir)
    assert rows_of(read_export(spark, export_dir)) == rows_of(
        impressions_df.drop("landed_at")
    )


def test_create_file_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "new" / "note.txt")
    create_file(spark, path, "é")
    with pytest.raises(FileExistsError):
        create_file(spark, path, "other")
    assert read_file(spark, path) == "é"


def test_versioned_table_commit_is_atomic(spark, tmp_path):
    schema = "kind string, no int"
    table = VersionedTable(spark, str(tmp_path), schema, partition_by=col("kind"))
    assert rows_of(table.read()) == []
    table.commit(create_df(spark, [("a/b", 1), ("c", 2)], schema), notes={"load": 1})
    snapshot_df = table.read()

    commit_args = create_df(spark, [("a/b", 3)], schema), ["a/b"], {"load": 2}
    with stopping_at_commit():
        table.commit(*commit_args)
    assert (rows_of(table.read()), table.notes()) == (rows_of(snapshot_df), {"load": 1})

    table.commit(*commit_args)
    reopened = open_table(spark, str(tmp_path))
    assert (rows_of(reopened.read()), reopened.notes()) == (
        [("a/b", 3), ("c", 2)],
        {"load": 2},
    )
    assert rows_of(reopened.read(["c", "absent"])) == [("c", 2)]
    assert rows_of(snapshot_df) == [("a/b", 1), ("c", 2)]
    assert rows_of(spark.read.parquet(*table.unused_folders())) == [
        ("a/b", 1),
        ("a/b", 3),
    ]


def test_append_table_exposes_only_committed_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert rows_of(table.read()) == []
    with stopping_at_commit():
        table.append_once(0, lambda: spark.range(5))
    assert rows_of(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append_once(batch_id, lambda: spark.range(1))
    assert (rows_of(table.read()), rows_of(table.read(1))) == ([(0,), (0,)], [(0,)])
    visible_dirs = [
        name for name in os.listdir(table.path) if not name.startswith("_draft")
    ]
    assert sorted(visible_dirs) == ["batch_no=0", "batch_no=1"]


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize_table(spark.range(3)).inputFiles()
    )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_cluster_rejects_default_warehouse_dir():
    session = Mock()
    session.conf.get.return_value = "file:/home/someone/spark-warehouse"
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        sinks.table_folder(session, "served", None)
