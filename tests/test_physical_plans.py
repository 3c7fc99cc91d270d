"""Tests for Spark physical plans: scan counts, shuffle counts and column pruning."""

import re
from unittest.mock import patch

import pytest

from feedmill.feeds import parse_source_lines
from feedmill.jobs import daily_counts
from feedmill.jobs.ingest import parse_typed, assign_impression_windows
from feedmill.jobs.words import count_words
from feedmill.operators.records import accepted
from feedmill.plans import enrichment, maintenance, reporting
from feedmill.session import settings
from feedmill.sources.lines import read_lines
from feedmill.sources.quarantine import rejected_lines
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.warehouse import read_impressions, read_raw
from tests.support import SimulatedCrash, as_if_large, get_executed_plan, write_lines


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_ingest_splits_each_line_once_without_shuffle(spark, sample_dir):
    parsed_df = parse_source_lines(
        read_raw(spark, sample_dir, "impression_lines"), "impression"
    )
    physical_plan = get_executed_plan(assign_impression_windows(accepted(parsed_df)))
    assert physical_plan.count("split(") == 1 and "Exchange" not in physical_plan
    assert "split(" not in get_executed_plan(rejected_lines(parsed_df))


def test_text_files_are_read_without_join_or_shuffle(spark, tmp_path):
    with as_if_large(spark):
        lines_df = read_lines(
            spark, write_lines(tmp_path / "feed.csv", ["a,b"]), "*.csv"
        )
        parsed_df = parse_source_lines(lines_df, "impression")
        for result_df in assign_impression_windows(accepted(parsed_df)), rejected_lines(
            parsed_df
        ):
            assert not re.search("Join|Exchange", get_executed_plan(result_df))
        assert re.findall(
            r"Join|Exchange \w+\(\w+", get_executed_plan(count_words(lines_df))
        ) == ["Exchange hashpartitioning(word"]


def test_daily_merge_pushes_down_filter_for_unmerged_loads(spark, sample_dir, tmp_path):
    table = daily_counts.get_daily_count_table(spark, str(tmp_path))
    table.publish([], notes={"loads": ["2025-02-03", "2025-02-04", "2025-02-06"]})
    with patch.object(
        daily_counts, "materialize", side_effect=SimulatedCrash
    ) as mock_materialize:
        with pytest.raises(SimulatedCrash):
            daily_counts.merge_loads(table, read_impressions(spark, sample_dir))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        [pushed_filters] = re.findall(
            r"PushedFilters: \[(.*?)\]",
            get_executed_plan(mock_materialize.call_args.args[0]),
        )
    assert len(re.findall(r"Than\(landed_at", pushed_filters)) == 4


def test_filters_do_not_reparse_quoted_lines(spark, sample_dir):
    lines_df = read_raw(spark, sample_dir, "small_impression_lines")
    records_df = accepted(parse_typed(lines_df, impression_feed_schema())).select(
        "record.*"
    )
    assert get_executed_plan(records_df).count("transform(") == 1


@pytest.mark.parametrize(
    ("plan", "joins"), [(enrichment.enrich_star, 3), (enrichment.enrich_as_of, 1)]
)
def test_small_dimensions_are_broadcast_without_shuffling_impressions(
    spark, sample_dir, plan, joins
):
    physical_plan = get_executed_plan(plan(spark, sample_dir))
    assert physical_plan.count("BroadcastHashJoin") == joins
    assert "hashpartitioning" not in physical_plan


@pytest.mark.parametrize(
    "plan", [reporting.user_sessions, reporting.frequency_cap_breaches]
)
def test_non_skewed_users_are_shuffled_once(spark, sample_dir, plan):
    assert get_executed_plan(plan(spark, sample_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (reporting.tumbling_window, ["event_time", "user_id", "advertiser_id"]),
        (reporting.browser_os_mix, ["browser", "os"]),
        (reporting.order_delivery, ["event_time", "order_id"]),
        (reporting.top_advertisers_per_country, ["advertiser_id", "country_id"]),
    ],
)
def test_report_scans_impressions_once_with_column_pruning(
    spark, sample_dir, plan, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        physical_plan = get_final_plan(plan(spark, sample_dir))
    [read_schema] = re.findall(
        r"impressions\.parquet.*ReadSchema: struct<(.*)>", physical_plan
    )
    assert re.findall(r"(\w+):", read_schema) == columns


@pytest.mark.parametrize(
    ("plan", "step"),
    [
        (reporting.top_advertisers_per_country, r"WindowGroupLimit.*Partial"),
        (maintenance.dedupe_impressions, r"partial_max"),
    ],
)
def test_hot_key_is_reduced_before_shuffle(spark, sample_dir, plan, step):
    assert re.search(step, get_executed_plan(plan(spark, sample_dir)))
