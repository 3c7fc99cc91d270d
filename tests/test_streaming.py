"""Streaming jobs lose and double nothing when a batch is run again after a crash."""

import re
import threading
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedmill.feeds import FeedFormat
from feedmill.layouts import IMPRESSION_FIELDS, IMPRESSION_FILE_PATTERN
from feedmill.operators import joins
from feedmill.plans import scratch, streams
from feedmill.session import settings
from feedmill.sources.files import reveal
from feedmill.sources.lines import LINE_SCHEMA, stream_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.streaming import (
    advertisers,
    deliveries,
    ingest,
    matching,
    replay,
    sinks,
    windows,
)
from feedmill.streaming.dimensions import IncrementalDimension
from feedmill.streaming.sinks import (
    KeyedTable,
    await_all,
    read_table_snapshot,
    start_append,
)
from tests.stated_plans import REFERENCE_SQL_BY_PLAN
from tests.support import (
    as_if_large,
    assert_matches_sql,
    time_at,
    make_csv_line,
    create_df,
    make_impression,
    create_impressions_df,
    make_outputs,
    get_executed_plan,
    rows_of,
    started_together,
    stopping_at_commit,
    write_lines,
)

STREAM_PLANS = [
    plan for plan in REFERENCE_SQL_BY_PLAN if plan.__module__ == streams.__name__
]


def delete_last_commit(folder):
    """Leave each checkpoint as if the job had died between writing a batch and recording it."""
    for offsets in folder.glob("**/offsets"):
        last = max(int(entry.name) for entry in offsets.glob("[0-9]*"))
        for name in (f"{last}", f".{last}.crc"):
            (offsets.parent / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def runs_with_crashes(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    current = threading.local()

    def land_after_a_crash(*arguments):
        delete_last_commit(current.folder)
        reveal(*arguments)

    def compare(plan):
        current.folder = root / plan.__name__
        assert_matches_sql(plan(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_PLAN[plan])
        assert list(current.folder.glob("**/commits/2"))

    with (
        patch.object(scratch, "new_folder", lambda *_: str(current.folder)),
        patch.object(replay, "reveal", land_after_a_crash),
        started_together(request, "plan", compare) as futures,
    ):
        for future in futures.values():
            future.exception()
    return futures


@pytest.mark.parametrize("plan", STREAM_PLANS, ids=lambda plan: plan.__name__)
def test_a_batch_that_is_run_again_counts_once(runs_with_crashes, plan):
    runs_with_crashes[plan].result()


def test_a_replay_sizes_its_state_and_leaves_the_session_as_it_was(spark, tmp_path):
    table = windows.window_count_table(spark, str(tmp_path))
    rows = create_impressions_df(
        spark, [make_impression(), make_impression(time_at(hours=1))]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        before = spark.conf.getAll
        replay.replay_tables(
            [rows], partial(windows.start_window_counts, table=table), batches=2
        )
        assert spark.conf.getAll == before
    stores = list(tmp_path.glob("_checkpoint/state/0/*/1.changelog"))
    assert len(stores) == spark.sparkContext.defaultParallelism


def append_and_read_stream(rows, folder):
    """Land the rows, and return the stream of all that has landed in the folder."""
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.readStream.schema(rows.schema).parquet(str(folder))


@pytest.mark.parametrize("hot_ids", [[], ["hot", None]], ids=["even", "skewed"])
def test_a_dedupe_samples_and_shuffles_each_batch_once(spark, tmp_path, hot_ids):
    table = deliveries.first_delivery_table(spark, str(tmp_path / "passed"))
    runs = []
    ids = [*map(str, range(100)), "0", *hot_ids * 50]
    rows = create_impressions_df(
        spark, [make_impression(impression_id=key) for key in ids]
    )

    def run(batch_id, new_rows):
        passed = new_rows()
        runs.append(
            (
                len(passed.collect()),
                get_executed_plan(passed).split("== Initial Plan ==")[0],
            )
        )

    with (
        as_if_large(spark),
        patch.object(table, "append_once", run),
        patch.object(joins, "find_hot_keys", wraps=joins.find_hot_keys) as sampled,
    ):
        await_all(
            deliveries.start_dedupe(
                append_and_read_stream(rows, tmp_path / "in"), table
            )
        )
    [(passed_count, physical)] = runs
    assert passed_count == len(set(ids) - {None}) + ids.count(None)
    assert (sampled.call_count, len(re.findall(r"Scan .*event_time", physical))) == (
        1,
        1,
    )


def test_a_dedupe_stores_only_the_totals_of_repeated_ids_with_a_batch(spark, tmp_path):
    table = deliveries.first_delivery_table(spark, str(tmp_path / "passed"))
    materialize, totals = sinks.materialize, []

    def store(rows_and_totals):
        stored = materialize(rows_and_totals)
        totals.append(
            rows_of(stored.dropna(subset=["total"]), "impression_id", "total")
        )
        return stored

    with patch.object(sinks, "materialize", store):
        for ids in "abb", "ac":
            rows = create_impressions_df(
                spark, [make_impression(impression_id=key) for key in ids]
            )
            await_all(
                deliveries.start_dedupe(
                    append_and_read_stream(rows, tmp_path / "in"), table
                )
            )
    assert totals == [[("b", 2)], [("a", 2)]]
    assert rows_of(table.read(), "impression_id") == [("a",), ("b",), ("c",)]


def test_a_dedupe_passes_first_deliveries_and_all_rows_without_an_id(
    spark, tmp_path, either_size
):
    table = deliveries.first_delivery_table(spark, str(tmp_path / "passed"))
    tied = [("tied", 1, "b"), ("tied", 1, ""), ("tied", 1, None)]
    batches = [
        [
            *tied,
            ("once", 0, "b"),
            ("", 1, "a"),
            ("", 0, "b"),
            (None, 0, "a"),
            (None, 0, "a"),
        ],
        [],
        [("once", 2, "a"), *[("tied", 2, None), ("twice", 2, "")] * 2, (None, 2, None)],
    ]
    for batch in batches:
        rows = [
            make_impression(time_at(hours=h), impression_id=key, city=city)
            for key, h, city in batch
        ]
        stream = append_and_read_stream(
            create_impressions_df(spark, rows), tmp_path / "in"
        )
        await_all(deliveries.start_dedupe(stream, table))
    assert rows_of(table.read(), "impression_id", F.hour("landed_at"), "city") == [
        (None, 0, "a"),
        (None, 0, "a"),
        (None, 2, None),
        ("", 0, "b"),
        ("once", 0, "b"),
        ("tied", 1, None),
        ("twice", 2, ""),
    ]


def test_a_late_row_joins_two_stored_sessions(spark, tmp_path):
    table = windows.session_table(spark, str(tmp_path / "sessions"))
    for minutes, sessions in (([-30, 30], 2), ([0], 1)):
        rows = create_impressions_df(
            spark, [make_impression(time_at(minutes=m), user_id="u") for m in minutes]
        )
        await_all(
            windows.start_sessions(append_and_read_stream(rows, tmp_path / "in"), table)
        )
        assert table.read().count() == sessions
    assert rows_of(table.read()) == [
        ("u", time_at(minutes=-30), time_at(minutes=30), 3)
    ]


def test_a_future_event_time_closes_no_window_early(spark, tmp_path):
    counts = str(tmp_path / "counts")
    late = str(tmp_path / "late")
    batches = [
        [make_impression(), make_impression(time_at(days=9), landed_at=time_at())],
        [
            make_impression(landed_at=time_at(hours=1)),
            make_impression(landed_at=time_at(hours=3)),
        ],
        [make_impression(time_at(hours=4))],
    ]
    for rows in batches:
        stream = append_and_read_stream(
            create_impressions_df(spark, rows), tmp_path / "in"
        )
        await_all(windows.start_window_counts_with_late_output(stream, counts, late))
    assert rows_of(
        windows.read_closed_windows(spark, counts), "window_start", "impressions"
    ) == [(time_at(seconds=start), 2) for start in (-45, -30, -15, 0)]
    assert windows.read_open_windows(spark, counts).count() == 8
    assert rows_of(spark.read.parquet(late), "landed_at") == [(time_at(hours=3),)]


def test_a_late_row_rewrites_no_other_session(spark, tmp_path):
    table = windows.session_table(spark, str(tmp_path / "sessions"))
    month = [
        make_impression(time_at(days=day), user_id=user)
        for day in range(30)
        for user in "ab"
    ]
    for rows in month, [
        make_impression(user_id="new"),
        make_impression(time_at(minutes=5), user_id="a"),
    ]:
        stream = append_and_read_stream(
            create_impressions_df(spark, rows), tmp_path / "in"
        )
        await_all(windows.start_sessions(stream, table))
    written = table.log.read().filter("batch_id = 1")
    assert rows_of(written, *table.read().columns, "retracted") == [
        ("a", time_at(), time_at(), 1, True),
        ("a", time_at(), time_at(minutes=5), 2, False),
        ("new", time_at(), time_at(), 1, False),
    ]
    assert read_table_snapshot(spark, table.log.path).count() == 61


def test_a_replayed_ingest_sees_the_files_as_they_landed(spark, tmp_path):
    lines = [
        (1, "impressions_data_1.csv", time_at(), "\ufeff2025-02-03T00:00:01.000000"),
        (2, "impressions_data_1.csv", time_at(), "," * 53),
        (3, "impressions_data_2.csv.tmp", time_at(hours=1), "unfinished"),
    ]
    outputs = make_outputs(tmp_path)
    rejects = str(tmp_path / "bad")
    replay.replay_files(
        create_df(spark, lines, LINE_SCHEMA),
        lambda stream: ingest.start_ingest(
            stream, outputs, rejects, str(tmp_path / "checkpoint")
        ),
        IMPRESSION_FILE_PATTERN,
        batches=2,
    )
    assert rows_of(spark.table(outputs.table), "time", "window_start") == [
        (lines[0][3], None)
    ]
    assert rows_of(spark.read.parquet(rejects)) == [(*lines[1], "too_long")]


def test_a_backlog_of_text_is_read_in_bounded_batches_and_with_ids(spark, tmp_path):
    for no in range(3):
        write_lines(tmp_path / "in" / f"{no}.txt", ["a line", "another line"])
    lines = stream_lines(spark, str(tmp_path / "in"), batch_bytes=25)
    await_all([query := start_append(lines, str(tmp_path / "out"))])
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2]
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("line_id").distinct().count()
        == 6
    )


def test_an_older_advertiser_row_never_overwrites_a_newer_one(spark, tmp_path):
    table = advertisers.advertiser_table(spark, str(tmp_path / "t"))
    rejects = str(tmp_path / "bad")
    schema = table.read().drop("rows_seen").schema
    for loads in ([(9, 1, None), (5, None, "Lost")], [(3, 1, "Old")]):
        stream = append_and_read_stream(
            create_df(spark, loads, schema), tmp_path / "in"
        )
        await_all(advertisers.start_upsert_advertisers(stream, table, rejects))
    assert rows_of(table.read(), "row_id", "advertiser_name", "rows_seen") == [
        (9, None, 2)
    ]
    assert rows_of(spark.read.parquet(rejects), "reason") == [
        ("missing_advertiser_id",)
    ]


def test_a_new_advertiser_file_applies_from_the_next_batch(spark, tmp_path):
    table = ingest.enriched_line_table(spark, str(tmp_path / "enriched"))
    sources = write_lines(tmp_path / "countries.csv", ["1,AA,Oz"]), str(
        tmp_path / "advertisers"
    )
    for no, name in enumerate(["Before", "After"]):
        write_lines(tmp_path / "advertisers" / f"{no}.csv", [f"7,{name}"])
        line = make_csv_line(IMPRESSION_FIELDS, userid=no, advertiserid=7)
        write_lines(tmp_path / "in" / f"{no}.csv", [line])
        lines = stream_lines(spark, str(tmp_path / "in"))
        await_all(ingest.start_enrich(lines, *sources, table, str(tmp_path / "bad")))
    found = rows_of(table.read(), "impression_userid", "advertiser_advertisername")
    assert found == [("0", "Before"), ("1", "After")]


def test_a_live_dimension_reads_each_file_once_and_quarantines_its_bad_lines(
    spark, tmp_path
):
    folders = str(tmp_path / "stored"), str(tmp_path / "bad")
    first = write_lines(
        tmp_path / "in" / "2.csv", ["7,Seven", "8,Eight", "9,a,b,c,overlong"]
    )
    dimension = IncrementalDimension(
        spark, str(tmp_path / "in"), "advertiser", FeedFormat(), *folders
    )
    with stopping_at_commit(3):
        dimension.lookup()
    assert dimension.lookup() is dimension.lookup()

    write_lines(tmp_path / "in" / "1.csv", ["7,Earlier", "6,Six"])
    write_lines(tmp_path / "in" / "3.csv", ["8,Later"])
    write_lines(Path(first), ["7,Read again"])
    facts = create_df(spark, [(key,) for key in "6789"], "advertiserid string")
    names = dict(
        rows_of(dimension.lookup()(facts), "advertiserid", "advertiser_advertisername")
    )
    assert names == {"6": "Six", "7": "Seven", "8": "Later", "9": ""}
    rejects = Quarantine(folders[1]).read(spark)
    assert rows_of(rejects, "file_name", "reason") == [("2.csv", "too_long")]


def run_matching(spark, folder, feed_hours, loaded_hours):
    """Land lines and rows of one id at those hours, and return the matching query when it ends."""
    lines = [
        (hour, "feed.data", time_at(hours=hour), "," * 28 + "id") for hour in feed_hours
    ]
    rows = [
        make_impression(time_at(hours=h), impression_id="id", advertiser_id=h)
        for h in loaded_hours
    ]
    feed = append_and_read_stream(create_df(spark, lines, LINE_SCHEMA), folder / "feed")
    loaded = append_and_read_stream(
        create_impressions_df(spark, rows), folder / "loaded"
    )
    await_all(queries := matching.start_matching(feed, loaded, str(folder / "matches")))
    return queries[0]


def test_matching_waits_for_the_slower_stream_and_then_forgets(spark, tmp_path):
    for hours in ([0, 48], []), ([49], [6, 7]), ([170], [55, 180]):
        query = run_matching(spark, tmp_path, *hours)
    matches = matching.read_matches(spark, str(tmp_path / "matches"))
    assert rows_of(matches, "line_id", "advertiser_id") == [(0, 6), (49, 55)]
    copies_per_line = 8
    assert (
        query.lastProgress.stateOperators[0].numRowsRemoved == 3 * copies_per_line + 3
    )


def test_rows_of_a_hot_id_that_lie_days_apart_share_no_join_key(spark, tmp_path):
    run_matching(spark, tmp_path, [0, 1, 2] * 50, list(range(48, 58)) * 20)
    state = spark.read.format("statestore").option(
        "path", str(tmp_path / "matches/_checkpoint")
    )
    feed, loaded = (
        set(rows_of(state.load(joinSide=side), "key")) for side in ("left", "right")
    )
    assert len(loaded) > 1 and feed and not feed & loaded


def test_only_crowded_partitions_of_a_keyed_table_are_compacted(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], col("key"), compact_after=3
    )
    table.upsert(create_df(spark, [("busy", 0), ("quiet", 0)], schema), 0)
    quiet = table.log.partitions()["quiet"]
    for batch_id in (1, 2):
        table.upsert(create_df(spark, [("busy", batch_id)], schema), batch_id)
    assert table.log.read().count() == 2
    assert table.log.partitions()["quiet"] == quiet

    table.upsert(create_df(spark, [("busy", None)], schema), 3)
    assert rows_of(read_table_snapshot(spark, str(tmp_path))) == [
        ("busy", None),
        ("quiet", 0),
    ]
