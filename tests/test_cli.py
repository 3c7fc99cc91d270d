"""Test the CLI on synthetic files, using the shared test Spark session."""

import json
import re
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from feedmill.cli import main
from feedmill.cli.commands import COMMANDS
from feedmill.cli.options import HELP, build_parser, job_arguments
from feedmill.plans import (
    enrichment_sql,
    loading_sql,
    maintenance_sql,
    streams_sql,
    words_sql,
)
from feedmill.plans.registry import all_plans
from feedmill.sources.versioned import VersionedTable
from feedmill.streaming.sinks import read_table_snapshot
from tests.support import (
    assert_matches_sql,
    connect,
    query,
    read_text,
    started_together,
    write_lines,
)

ROOT = Path(__file__).parent.parent

# Streaming sources require a directory or glob, so single files are passed as globs.
IMPRESSIONS_ARG = "--impressions {data}/impressions*"
ADVERTISERS_ARG = "--advertisers {data}/advertisers*"
TABLE_ARG = "--table-folder {out}/table"
QUARANTINE_ARG = "--quarantine-folder {out}/bad"

# Command sequences that write a table, mapped to the reference SQL for its expected contents.
TABLE_COMMANDS = {
    (
        f"store-impressions {IMPRESSIONS_ARG} {TABLE_ARG}",
        f"restate-day --day 2001-01-01 {TABLE_ARG}",
        f"merge-feed --source {{data}}/small_impression_lines.parquet {TABLE_ARG} {QUARANTINE_ARG}",
    ): f"SELECT * EXCLUDE (action) FROM ({maintenance_sql.MERGED_IMPRESSIONS})",
    (
        f"merge-daily-counts {IMPRESSIONS_ARG} {TABLE_ARG}",
    ): maintenance_sql.DAILY_COUNTS,
    (
        f"advertiser-history {ADVERTISERS_ARG} {TABLE_ARG}",
    ): maintenance_sql.ADVERTISER_VERSIONS,
    (
        f"upsert-advertisers --source {{data}}/advertiser_lines.parquet {ADVERTISERS_ARG} "
        f"{TABLE_ARG} {QUARANTINE_ARG}",
    ): maintenance_sql.UPSERTED_ADVERTISERS,
    (
        f"append-enriched {IMPRESSIONS_ARG} {ADVERTISERS_ARG} {TABLE_ARG}",
        f"backfill-advertisers {ADVERTISERS_ARG} {TABLE_ARG}",
    ): f"SELECT impression_id, advertiser_name FROM ({enrichment_sql.STAR_ENRICHED_IMPRESSIONS})",
    (
        f"stream-enrich --source {{data}}/impression_*.parquet --pattern * {TABLE_ARG} {QUARANTINE_ARG} "
        "--country-source {data}/country_lines.parquet "
        "--advertiser-source {data}/advertiser_lines.parquet",
    ): enrichment_sql.ENRICHED_IMPRESSIONS,
    (
        f"stream-word-count --source {{data}}/text_*.parquet {TABLE_ARG}",
    ): words_sql.WORD_COUNTS,
    (
        f"stream-window-counts {IMPRESSIONS_ARG} {TABLE_ARG}",
    ): streams_sql.ADVERTISER_WINDOW_COUNTS,
    (f"stream-sessions {IMPRESSIONS_ARG} {TABLE_ARG}",): streams_sql.SESSIONS,
    (f"stream-dedupe {IMPRESSIONS_ARG} {TABLE_ARG}",): streams_sql.FIRST_DELIVERIES,
    (
        f"stream-delivery-alerts {IMPRESSIONS_ARG} {TABLE_ARG}",
    ): streams_sql.DELIVERY_ALERTS,
    (
        f"stream-upsert-advertisers {ADVERTISERS_ARG} {TABLE_ARG} {QUARANTINE_ARG}",
    ): streams_sql.LATEST_ADVERTISER_LOADS,
}


def run(command, **paths):
    main([arg.format(**paths) for arg in shlex.split(command)])


@pytest.fixture(scope="module")
def table_runs(request, spark, odd_dir, tmp_path_factory):
    def run_and_verify(commands):
        out = tmp_path_factory.mktemp("cli")
        sql = TABLE_COMMANDS[commands]
        for command in commands:
            run(command, data=odd_dir, out=out)
        with connect(odd_dir) as connection:
            columns = connection.sql(sql).columns
        assert_matches_sql(
            read_table_snapshot(spark, f"{out}/table").select(columns), odd_dir, sql
        )

    with started_together(request, "commands", run_and_verify) as futures:
        yield futures


@pytest.mark.parametrize(
    "commands", TABLE_COMMANDS, ids=lambda commands: commands[-1].split()[0]
)
def test_output_table_matches_reference_sql(table_runs, commands):
    table_runs[commands].result()


def test_stream_ingest_skips_temp_files_and_loads_each_file_once(spark, tmp_path):
    command = (
        f"stream-ingest --source {{out}}/in --folder {{out}}/files {QUARANTINE_ARG}"
    )
    for i in (1, 2):
        write_lines(tmp_path / "in" / f"impressions_data_{i}.csv", [f"time {i}"])
        write_lines(
            tmp_path / "in" / f"impressions_data_{i + 1}.csv.tmp", ["unfinished"]
        )
        run(command + " --checkpoint {out}/checkpoint", out=tmp_path)
    assert read_text(tmp_path / "files") == ['{"time":"time 1"}', '{"time":"time 2"}']


def test_multi_output_streams_write_to_configured_folders(spark, odd_dir, tmp_path):
    for command in (
        f"stream-late-split {IMPRESSIONS_ARG} --count-folder {{out}}/counts --late-folder {{out}}/late",
        f"stream-match-feeds --source {{data}}/small_*.parquet {IMPRESSIONS_ARG} --folder {{out}}/m",
        f"stream-dedupe {IMPRESSIONS_ARG} {TABLE_ARG}",
        f"read-table {TABLE_ARG} --folder {{out}}/copy",
    ):
        run(command, data=odd_dir, out=tmp_path)
    late_sql = (
        "SELECT * FROM impressions WHERE landed_at > event_time + INTERVAL 1 HOUR"
    )
    queries = {
        "late": late_sql,
        "m": streams_sql.FEED_MATCHES,
        "copy": streams_sql.FIRST_DELIVERIES,
    }
    for folder, sql in queries.items():
        output_df = spark.read.parquet(f"{tmp_path}/{folder}").drop("file_name")
        assert_matches_sql(output_df, odd_dir, sql)


def test_exported_feed_loads_with_sidecar_schema(spark, sample_dir, tmp_path):
    run(
        f"export-impressions {IMPRESSIONS_ARG} --folder {{out}}/csv",
        data=sample_dir,
        out=tmp_path,
    )
    command = "apply-schema --source {out}/csv --schema {out}/csv/_schema.json --folder {out}/typed"
    run(f"{command} {QUARANTINE_ARG} --strict", out=tmp_path)
    expected = query(sample_dir, "SELECT count(*) FROM impressions")
    assert [(len(read_text(tmp_path / "typed")),)] == expected


def test_propose_schema_infers_zero_padded_codes_as_strings(spark, tmp_path, capsys):
    lines = ["1,007,2.5,true,2025-02-03", "-2,123,3,FALSE,"]
    source = write_lines(tmp_path / "feed.csv", lines)
    run(f"propose-schema --source {source} --names id,code,rate,flag,day")
    schema_json = capsys.readouterr().out
    assert [(field["type"], field["mode"]) for field in json.loads(schema_json)] == [
        ("INTEGER", "REQUIRED"),
        ("STRING", "REQUIRED"),
        ("FLOAT", "REQUIRED"),
        ("BOOLEAN", "REQUIRED"),
        ("DATE", "NULLABLE"),
    ]
    run(f"show-schema --schema {write_lines(tmp_path / 'schema.json', [schema_json])}")
    assert capsys.readouterr().out == schema_json


def test_training_and_inference_run_as_separate_commands(spark, odd_dir, tmp_path):
    model_args = "--target price --source {data}/impression_lines.parquet --model-folder {out}/model"
    audience_args = f"{IMPRESSIONS_ARG} --model-folder {{out}}/centres"
    for command in (
        f"train {model_args}",
        f"predict {model_args} --folder {{out}}/prices",
        f"train-audiences {audience_args} --count 2",
        f"assign-audiences {audience_args} --folder {{out}}/users",
    ):
        run(command, data=odd_dir, out=tmp_path)
    assert spark.read.parquet(f"{tmp_path}/prices").first().predicted > 0
    assert spark.read.parquet(f"{tmp_path}/users").first().cluster_id in (0, 1)


def test_list_unused_reports_only_superseded_data(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    run(f"list-unused --table-folder {tmp_path}")
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1


def test_runs_plan_by_name(spark, odd_dir, tmp_path):
    run(f"run --plan load_countries --data-dir {odd_dir} --folder {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dir, loading_sql.LOADED_COUNTRIES
    )


def test_strict_mode_failure_exits_with_error_message(spark, tmp_path, capsys):
    source = write_lines(tmp_path / "countries.csv", ["1,AA"])
    with pytest.raises(SystemExit, match="too_short in countries.csv"):
        run(
            f"load-countries --source {source} --folder {{out}}/x {QUARANTINE_ARG} --strict",
            out=tmp_path,
        )
    run(f"show-quarantine {QUARANTINE_ARG}", out=tmp_path)
    assert "|countries.csv|too_short|    1|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            f"load-countries --source in {QUARANTINE_ARG} --destination queue",
            "invalid choice",
        ),
        (
            f"load-countries --source in {QUARANTINE_ARG} --destination table",
            "needs a table name",
        ),
        ("run --plan nothing --data-dir in", "unknown plan"),
        ("read-table --table-folder in --conf plain", "KEY=VALUE"),
    ],
)
def test_rejects_invalid_options(capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command, out="out")
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (f"restate-day --day 2025-02-05 {TABLE_ARG}", "no table has been committed"),
        (
            "word-count-text --source {out}/in --folder {out}/words",
            "Path does not exist",
        ),
        ("show-schema --schema {out}/schema.json", "there is no file"),
    ],
)
def test_missing_path_exits_with_error_and_writes_nothing(
    spark, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        run(command, out=tmp_path)
    assert not list(tmp_path.iterdir())


def test_module_entry_point_lists_plans():
    stdout = subprocess.check_output(
        [sys.executable, "-m", "feedmill", "plans"], cwd=ROOT
    )
    assert [line.split(":")[0] for line in stdout.decode().splitlines()] == list(
        all_plans()
    )


def test_readme_lists_all_plans_and_has_valid_cli_examples():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_plans() if f"`{name}`" not in readme] == []
    examples = re.findall(
        r"^python -m feedmill ([a-z].*)", readme.replace("\\\n", ""), re.M
    )
    assert examples
    for example in examples:
        parser = build_parser("feedmill", COMMANDS, HELP)
        options = parser.parse_args(shlex.split(example, comments=True))
        job_arguments(COMMANDS[options.command], options)
