"""Tests that table maintenance jobs can be safely rerun after an interruption."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, struct, to_date

from feedmill.jobs import (
    advertisers,
    daily_counts,
    enrich,
    impressions,
    mart,
    star_schema,
)
from feedmill.jobs.compaction import compact
from feedmill.jobs.incremental import FileLoader, load_new_files
from feedmill.layouts import IMPRESSION_FIELDS, SMALL_IMPRESSION_FIELDS
from feedmill.operators.checksums import (
    ChecksumMismatchError,
    observe_checksum,
    require_same_rows,
)
from feedmill.plans import maintenance
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.warehouse import (
    ADVERTISER_TABLE_SCHEMA,
    impression_table_schema,
    load_impressions,
    read_impressions,
)
from tests.support import (
    START,
    time_at,
    with_read_counter,
    make_csv_line,
    create_df,
    make_impression,
    create_impressions_df,
    create_lines_df,
    rows_of,
    stopping_at_commit,
    write_lines,
)


@pytest.fixture
def quarantine(tmp_path):
    return Quarantine(str(tmp_path / "quarantine"))


def create_advertisers_df(spark, id_name_pairs):
    rows = [
        (i, key, name, None, None, START) for i, (key, name) in enumerate(id_name_pairs)
    ]
    return create_df(spark, rows, ADVERTISER_TABLE_SCHEMA)


def list_partition_files(table, partition):
    return sorted(table.read([partition]).inputFiles())


@pytest.mark.parametrize("commit", [2, 3])
def test_interrupted_load_resumes_before_loading_new_files(spark, tmp_path, commit):
    source_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "load")
    write_lines(tmp_path / "in" / "impressions_data_2.csv", ["a", "a", "," * 53])
    with stopping_at_commit(commit):
        load_new_files(spark, source_dir, output_dir)
    write_lines(tmp_path / "in" / "impressions_data_1.csv", [""])
    for _ in range(3):
        load_new_files(spark, source_dir, output_dir)
    assert rows_of(FileLoader(spark, source_dir, output_dir).report()) == [
        ("impressions_data_1.csv", 2, 1, 0),
        ("impressions_data_2.csv", 1, 2, 1),
    ]


def test_restate_day_does_not_rewrite_other_partitions(spark, tmp_path):
    table = impressions.get_impression_table(spark, str(tmp_path))
    rows = [
        make_impression(time_at(days=day), landed_at=time_at(days=load_day))
        for day in (0, 1)
        for load_day in (3, 2)
    ]
    table.commit(create_impressions_df(spark, rows))
    other_day_files = list_partition_files(table, "2025-02-04")

    with stopping_at_commit():
        impressions.restate_day(table, START.date())
    assert table.read().count() == 4
    for day in (0, 0, 5):
        impressions.restate_day(table, time_at(days=day).date())
    assert rows_of(table.read(["2025-02-03"]), "landed_at") == [(time_at(days=2),)]
    assert list_partition_files(table, "2025-02-04") == other_day_files


def test_merge_feed_can_move_impression_to_another_partition(
    spark, tmp_path, quarantine
):
    table = impressions.get_impression_table(spark, str(tmp_path / "table"))
    existing = [(0, "moved"), (0, "moved"), (0, None), (2, "other")]
    rows = [
        make_impression(time_at(days=day), impression_id=key) for day, key in existing
    ]
    table.commit(create_impressions_df(spark, rows))
    other_day_files = list_partition_files(table, "2025-02-05")
    fields = impression_feed_schema().names
    event_time = "2025-02-04T00:00:00.000000"
    lines = [
        make_csv_line(fields, event_time=event_time, impression_id=key)
        for key in ("moved", "new", "")
    ]
    feed_df = create_lines_df(spark, lines)

    with stopping_at_commit():
        impressions.merge_feed(table, feed_df, quarantine)
    for expected_action in ("inserted", "updated"):
        merged_df = impressions.merge_feed(table, feed_df, quarantine)
        assert rows_of(merged_df, "impression_id", "event_time", "action") == [
            (None, time_at(), "kept"),
            ("moved", time_at(days=1), "updated"),
            ("new", time_at(days=1), expected_action),
            ("other", time_at(days=2), "kept"),
        ]
        assert rows_of(table.read()) == rows_of(merged_df.drop("action"))
    assert list_partition_files(table, "2025-02-05") == other_day_files


def test_merge_loads_is_idempotent(spark, tmp_path):
    rows = [
        make_impression(landed_at=time_at(days=day), advertiser_id=7)
        for day in (0, 0, 1, 2)
    ]
    table = daily_counts.get_daily_count_table(spark, str(tmp_path))
    with stopping_at_commit(2):
        daily_counts.merge_loads(table, create_impressions_df(spark, rows))
    for _ in range(2):
        daily_counts.merge_loads(table, create_impressions_df(spark, rows))
    assert rows_of(table.read()) == [(START.date(), 7, 4, 2, 3, time_at(days=2).date())]
    assert table.version == 3


def test_merge_loads_prunes_already_merged_partitions(spark, tmp_path):
    table = daily_counts.get_daily_count_table(spark, str(tmp_path / "counts"))
    source_dir = tmp_path / "in"
    for day in (0, 1):
        load_dir = source_dir / f"load_day={time_at(days=day).date()}"
        create_impressions_df(
            spark, [make_impression(landed_at=time_at(days=day))]
        ).write.parquet(str(load_dir))
        daily_counts.merge_loads(table, load_impressions(spark.read, str(source_dir)))
        # Deliberately not Parquet, so opening it would fail.
        write_lines(load_dir / "corrupt.parquet", ["corrupt"])
    assert rows_of(table.read(), "impressions", "loads") == [(2, 2)]


def test_repeated_advertiser_upsert_leaves_values_unchanged(
    spark, tmp_path, quarantine
):
    table = advertisers.get_current_table(spark, str(tmp_path / "table"))
    advertisers.initialize_current_table(
        table, create_advertisers_df(spark, [(1, "Old"), (2, "Same")])
    )
    lines_df = create_lines_df(
        spark, ["1,First,,", "001,,,", "2,Same,,", '3,"A, B",,', "-4,Signed,,"]
    )

    with stopping_at_commit():
        advertisers.upsert_advertisers(table, lines_df, quarantine)
    for expected_actions in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        advertisers.upsert_advertisers(table, lines_df, quarantine)
        actual = rows_of(table.read(), "advertiser_id", "advertiser_name", "action")
        assert actual == list(zip([1, 2, 3], [None, "Same", "A, B"], expected_actions))


def test_backfill_rewrites_only_unmatched_rows(spark, tmp_path):
    table = enrich.get_enriched_table(spark, str(tmp_path))
    impressions_df = create_impressions_df(
        spark, [make_impression(advertiser_id=key) for key in (1, 2, None)]
    )
    enrich.append_enriched(
        table, impressions_df, create_advertisers_df(spark, [(1, "Then")])
    )
    matched_files = list_partition_files(table, "matched")
    for late_name in ("Late", "Later"):
        advertisers_df = create_advertisers_df(spark, [(1, "Now"), (2, late_name)])
        enrich.backfill_advertisers(table, advertisers_df)
    assert rows_of(table.read(), "advertiser_id", "advertiser_name", "status") == [
        (None, "", "missing"),
        (1, "Then", "matched"),
        (2, "Late", "backfilled"),
    ]
    assert list_partition_files(table, "matched") == matched_files


def create_partitioned_impressions(spark, days_by_partition):
    """Create an impressions DataFrame with one partition per list of load day offsets."""
    partition_rows = (
        [make_impression(landed_at=time_at(days=day)) for day in days]
        for days in days_by_partition
    )
    rdds = [
        create_impressions_df(spark, rows).coalesce(1).rdd for rows in partition_rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.union(rdds), impression_table_schema()
    )


def test_append_loads_combines_writes_without_increasing_max_rows_per_task(
    spark, tmp_path
):
    table = impressions.get_impression_table(spark, str(tmp_path))
    df = create_partitioned_impressions(spark, [[0, 0, 0], [0, 0, 1, 1], [1, 2, 3]])
    with patch.object(table, "stage", wraps=table.stage) as stage_spy:
        impressions.append_loads(table, df)
    rows_per_task = [
        call.args[0].rdd.glom().map(len).collect() for call in stage_spy.call_args_list
    ]
    assert sorted(rows_per_task) == [[0, 2, 1], [3, 2, 2]]


def test_append_loads_does_not_rescan_input_per_load(spark, tmp_path):
    table = impressions.get_impression_table(spark, str(tmp_path))
    read_counter = spark.sparkContext.accumulator(0)
    df = create_partitioned_impressions(spark, [[day] for day in range(6)])
    impressions.append_loads(table, with_read_counter(df, read_counter))
    assert (table.read().count(), read_counter.value) == (6, 2 * 6)


@pytest.mark.parametrize("full_split", [0, 48])
def test_append_loads_preserves_edge_case_rows_in_per_load_files(
    spark, tmp_path, full_split
):
    table = impressions.get_impression_table(spark, str(tmp_path))
    landing_times = (
        time_at(),
        time_at(days=1, microseconds=-1),
        time_at(days=1),
        time_at(days=900),
    )
    rows = [
        make_impression(event_time, landed_at=landed_at, impression_id=text, city=text)
        for event_time in (time_at(), time_at(days=-1), None)
        for landed_at in landing_times
        for text in ("twice", "twice", "", None)
    ]
    df = create_df(spark, rows, table.schema.toNullable()).coalesce(1)
    # When one load fills its own input partition, all other loads fit into the same write.
    df = df.union(create_partitioned_impressions(spark, [[5] * full_split]))
    impressions.append_loads(table, df.limit(0))
    impressions.append_loads(table, df)
    assert rows_of(table.read()) == rows_of(df)
    assert table.read(["2025-02-02"]).count() == 16
    event_and_load_day = struct(to_date("event_time"), to_date("landed_at")).cast(
        "string"
    )
    file_day_pairs = set(rows_of(table.read(), input_file_name(), event_and_load_day))
    assert len(file_day_pairs) == len(dict(file_day_pairs)) == 3 * 3 + bool(full_split)


def test_loads_and_direct_commits_stay_readable_and_referenced_until_compaction(
    spark, tmp_path
):
    table = impressions.get_impression_table(spark, str(tmp_path))
    df = create_impressions_df(
        spark, [make_impression(), make_impression(landed_at=time_at(days=1))]
    )
    impressions.append_loads(table, df)
    table.commit(df)
    assert (rows_of(table.read()), table.unused_folders()) == (
        rows_of(df.union(df)),
        [],
    )

    replaced_dirs = [
        f"{table.path}/{folder}" for folder in table.partitions()["2025-02-03"]
    ]
    compact(table)
    assert table.unused_folders() == sorted(replaced_dirs)


def test_append_loads_commits_nothing_if_any_landed_at_is_null(spark, tmp_path):
    table = impressions.get_impression_table(spark, str(tmp_path))
    df = create_df(
        spark,
        [make_impression(), make_impression(landed_at=None)],
        table.schema.toNullable(),
    )
    with pytest.raises(TypeError):
        impressions.append_loads(table, df)
    assert table.version == 0


def test_compaction_rewrites_only_partitions_exceeding_limits(spark, tmp_path):
    table = impressions.get_impression_table(spark, str(tmp_path))
    fragmented_rows = [
        make_impression(landed_at=time_at(days=day), city="") for day in range(4)
    ]
    rows = [
        *fragmented_rows,
        make_impression(time_at(days=1)),
        *[make_impression(time_at(days=2))] * 35,
    ]
    impressions.append_loads(table, create_impressions_df(spark, rows).coalesce(1))
    original_rows = rows_of(table.read())
    other_day_files = list_partition_files(table, "2025-02-04")
    assert len(list_partition_files(table, "2025-02-03")) == 4

    original_stage = table.stage
    with patch.object(
        table, "stage", lambda df, max_rows: original_stage(df.limit(5), max_rows)
    ):
        with pytest.raises(ChecksumMismatchError):
            compact(table, max_rows=10)
    with stopping_at_commit():
        compact(table, max_rows=10)
    assert [compact(table, max_rows=10) for _ in range(2)] == [
        ["2025-02-03", "2025-02-05"],
        [],
    ]
    assert (rows_of(table.read()), list_partition_files(table, "2025-02-04")) == (
        original_rows,
        other_day_files,
    )
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    assert rows_of(rows_per_file_df, "count") == [(1,), (4,), (5,), (10,), (10,), (10,)]


@pytest.fixture
def scattered_table(spark, tmp_path):
    """Create a one-day table from two loads, each with a duplicate, an empty string and a null."""
    table = impressions.get_impression_table(spark, str(tmp_path))
    rows = [
        make_impression(landed_at=time_at(days=day), impression_id=text, city=text)
        for day in range(2)
        for text in ("twice", "twice", "", None)
    ]
    impressions.append_loads(table, create_impressions_df(spark, rows))
    return table


def test_compaction_rewrites_and_checksums_rows_in_single_scan(spark, scattered_table):
    original_read = scattered_table.read
    read_counter = spark.sparkContext.accumulator(0)
    original_rows = rows_of(original_read())

    def read_with_counter(partitions=None):
        return (
            with_read_counter(original_read(partitions), read_counter)
            if partitions
            else original_read()
        )

    with patch.object(scattered_table, "read", read_with_counter):
        assert compact(scattered_table) == ["2025-02-03"]
    assert (rows_of(original_read()), read_counter.value) == (
        original_rows,
        len(original_rows),
    )


def test_compaction_keeps_original_files_on_checksum_mismatch(scattered_table):
    original_stage = scattered_table.stage
    original_partitions = scattered_table.partitions()
    with patch.object(
        scattered_table,
        "stage",
        lambda df, max_rows: original_stage(df.fillna(""), max_rows),
    ):
        with pytest.raises(ChecksumMismatchError):
            compact(scattered_table)
    assert scattered_table.partitions() == original_partitions


def test_checksum_validation_accepts_identical_copy_when_rows_are_observed_twice(spark):
    df = create_df(spark, [(1,), (None,)], "a int")
    observed_df, checksum = observe_checksum(df.union(df))
    observed_df.collect()
    require_same_rows(df, df, "the copy", checksum)


def test_compact_impressions_preserves_rows_in_one_file_per_day(spark, data_dir):
    compacted_df = maintenance.compact_impressions(spark, data_dir)
    assert rows_of(compacted_df.drop("data_file")) == rows_of(
        read_impressions(spark, data_dir)
    )
    day_file_pairs = set(rows_of(compacted_df, to_date("event_time"), "data_file"))
    assert (
        len(day_file_pairs)
        == len(dict(day_file_pairs))
        == len({name for _, name in day_file_pairs if name})
    )


def test_checksum_detects_value_swapped_with_null(spark):
    original_df, swapped_df = (
        create_df(spark, [row], "a int, b int") for row in ((1, None), (None, 1))
    )
    with pytest.raises(ChecksumMismatchError):
        require_same_rows(original_df, swapped_df, "the copy")


def test_fact_table_stores_only_name_deviations_and_restores_all_rows(
    spark, odd_dir, tmp_path
):
    impressions_df = read_impressions(spark, odd_dir)
    output_dir = str(tmp_path)
    star_schema.extract_dimensions(impressions_df, output_dir)
    assert rows_of(star_schema.restore_impressions(spark, output_dir)) == rows_of(
        impressions_df
    )
    facts_df = spark.read.parquet(f"{output_dir}/facts")
    members_df = star_schema.read_members(spark, output_dir)
    assert not set(facts_df.columns) & set(star_schema.NAME_COLUMNS.values())
    deviation_count = sum(
        expr(f"count({name}_id, {name}_deviation)") for name in star_schema.NAME_COLUMNS
    )
    assert rows_of(facts_df.agg(deviation_count)) == rows_of(
        members_df.agg(F.sum("deviating_rows"))
    )


def test_mart_reconciles_all_input_lines_across_reruns(spark, tmp_path):
    def make_line(fields, key, event_time="2025-02-03T00:00:00.000000"):
        return make_csv_line(
            fields, time=event_time, impressionid=key, advertiserid=7, browser='"A, B"'
        )

    full_fields = IMPRESSION_FIELDS
    small_fields = SMALL_IMPRESSION_FIELDS
    lines_by_source = {
        "small": [
            make_line(small_fields, "both"),
            make_line(small_fields, "own"),
            make_line(small_fields, ""),
        ],
        "full": [
            make_line(full_fields, "both"),
            make_line(full_fields, "both"),
            make_line(full_fields, "x", "never"),
            '"open',
        ],
        "country": ["1,2,3,4,5,6"],
        "advertiser": ['7,"Seven, Ltd"'],
    }
    sources = {
        name: write_lines(tmp_path / f"{name}.csv", lines_by_source[name])
        for name in lines_by_source
    }
    tables = mart.ReportingMart(spark, str(tmp_path / "mart"))
    with stopping_at_commit(3):
        tables.load(sources)
    tables.load(sources)
    assert rows_of(tables.totals.read()) == [
        ("full", 4, 2, 1, 1),
        ("small", 3, 1, 1, 1),
    ]
    assert rows_of(tables.report.read()) == [
        (START.date(), "", "7", None, "Seven, Ltd", 2, 4, 0)
    ]
    partition_df = tables.impressions.read(["2025-02-03"])
    assert rows_of(
        partition_df, "impressionid", "browser", "timeusec", "advertiser_name"
    ) == [
        ("both", "A, B", "", "Seven, Ltd"),
        ("own", "A, B", None, "Seven, Ltd"),
    ]
    reasons = [reason for (reason,) in rows_of(tables.quarantine.read(), "reason")]
    assert reasons == ["bad_time", "malformed", "missing_id", "too_long"]

    with patch.object(
        mart, "accepted", lambda parsed_df: parsed_df.drop("reason").limit(0)
    ):
        with pytest.raises(ChecksumMismatchError, match="unaccounted"):
            tables.load(sources)
    assert tables.impressions.read().count() == 2
