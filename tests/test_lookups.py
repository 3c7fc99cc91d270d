"""Tests that lookups and joins return the same rows with broadcast and salted strategies."""

import random
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, when

from feedmill.operators import bloom, joins, lookups
from feedmill.operators.bloom import screen
from feedmill.operators.joins import JoinSide, broadcast_limit, join_unique
from feedmill.operators.lookups import OnMiss, lookup, lookup_as_of, unique_by_key
from feedmill.operators.skew import find_hot_keys, is_hot
from feedmill.session import settings
from tests.support import (
    create_df,
    sort_rows,
    largest_task_share,
    get_executed_plan,
    rows_of,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def facts(spark):
    return create_df(
        spark, list(enumerate(["7", "7", "007", "", None, "5"])), "no int, ref string"
    )


@pytest.fixture
def dimension(spark):
    rows = [
        (2, "7", "New"),
        (1, "7", "Old"),
        (3, "", "Blank"),
        (4, None, "Null"),
        (5, "5", None),
    ]
    return create_df(spark, rows, "line_id int, id string, name string")


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 90_000, numPartitions=32).withColumn("key", key)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(("on_miss", "miss"), [(OnMiss.NULL, None), (OnMiss.BLANK, "")])
def test_lookup_returns_each_fact_once_with_latest_match(
    facts, dimension, on_miss, miss
):
    result_df = lookup(
        facts, dimension, "ref", "id", latest_by="line_id", on_miss=on_miss, found="hit"
    )
    assert rows_of(result_df, "no", "id", "name", "hit") == [
        (0, "7", "New", True),
        (1, "7", "New", True),
        (2, miss, miss, False),
        (3, "", "Blank", True),
        (4, miss, miss, False),
        (5, "5", None, True),
    ]


def test_strict_lookup_fails_even_when_all_columns_are_pruned(facts, dimension):
    unmatched_df = facts.filter(col("ref") == "007")
    with pytest.raises(SparkRuntimeException, match="no match for ref 007"):
        lookup(unmatched_df, dimension, "ref", "id", on_miss=OnMiss.FAIL).count()


def test_lookup_prefers_dimension_column_on_name_collision(spark, dimension):
    facts_df = create_df(spark, [("7", "Mine")], "id string, name string")
    assert rows_of(lookup(facts_df, dimension, "id", latest_by="line_id")) == [
        ("7", "New")
    ]


def test_deduplication_does_not_mix_values_across_rows(spark):
    candidates = [("k", 1, i, -i if i % 2 else None) for i in range(50)]
    df = create_df(spark, candidates, "key string, tied int, a int, b int").repartition(
        5
    )
    assert rows_of(unique_by_key(df, ["key"], latest_by="tied"))[0] in candidates
    assert rows_of(unique_by_key(df, ["key"])) == [candidates[-1]]


@pytest.mark.usefixtures("either_size")
def test_as_of_lookup_matches_linear_search(spark, monkeypatch):
    monkeypatch.setattr(lookups, "VERSIONS_PER_PAGE", 4)
    rng = random.Random(1)
    versions = [
        (key, start, f"{key}{start}")
        for key, count in {"long": 40, "short": 3, "one": 1}.items()
        for start in rng.sample(range(5, 100), count)
    ]
    events = [
        (key, time)
        for key in ("long", "short", "one", "new", None)
        for time in range(105)
    ]

    def get_name_as_of(key, time):
        candidates = [
            version for version in versions if version[0] == key and version[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    result_df = lookup_as_of(
        create_df(spark, events, "key string, time int"),
        create_df(spark, versions, "key string, start int, name string"),
        ["key"],
        "time",
        "start",
    )
    expected = sort_rows((*event, get_name_as_of(*event)) for event in events)
    assert rows_of(result_df, "key", "time", "version.name") == expected


def test_as_of_lookup_uses_second_join_only_for_keys_with_long_history(spark):
    versions = [("long", start, start) for start in range(100)] + [("short", 0, 0)]
    events_df = create_df(
        spark, [("short", 5)] * 20 + [("long", 70)], "key string, time int"
    )
    history_df = create_df(spark, versions, "key string, start int, no int")
    with patch.object(lookups, "join_unique", wraps=join_unique) as join_spy:
        result_df = lookup_as_of(events_df, history_df, ["key"], "time", "start")
    assert sum(call.args[0].count() for call in join_spy.call_args_list) == 20 + 2
    assert rows_of(result_df, "version.no") == [(0,)] * 20 + [(70,)]


@pytest.mark.parametrize(
    ("setting", "limit"), [("2k", 2048), ("10MB", 10 << 20), ("-1", -1)]
)
def test_broadcast_limit_reads_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit


def test_broadcast_depends_on_byte_size_not_row_count(spark, skewed):
    keys_df = spark.range(10).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        narrow_df = JoinSide(keys_df).join_to(skewed, ["key"])
        wide_df = JoinSide(keys_df.withColumn("text", lit("x" * 1000))).join_to(
            skewed, ["key"]
        )
        assert "BroadcastHashJoin" in get_executed_plan(narrow_df)
        assert "Broadcast" not in get_executed_plan(wide_df)


def test_uses_sort_merge_join_when_side_is_too_large_to_hash(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", 1000)
    with settings(spark, NO_BROADCASTS):
        small_side, large_side = (
            JoinSide(spark.range(count).toDF("key")) for count in (10, 5000)
        )
        assert "ShuffledHashJoin" in get_executed_plan(
            small_side.join_to(skewed, ["key"])
        )
        joined_df = large_side.join_to(skewed, ["key"], "inner")
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert joined_df.count() == skewed.count()


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert list(hot_keys.values()) == [pytest.approx(30_000, rel=0.2)]
    assert rows_of(
        skewed.filter(is_hot(["key"], hot_keys)).select("key").distinct()
    ) == [(0,)]


def test_shuffle_join_distributes_hot_key_across_tasks(spark, skewed):
    with settings(spark, NO_BROADCASTS):
        names_df = spark.range(5000).select(
            col("id").alias("key"), lit("x").alias("name")
        )
        assert (
            largest_task_share(spark, lambda: join_unique(skewed, names_df, ["key"]))
            < 0.15
        )


@pytest.mark.parametrize(("max_words", "most_let_through"), [(10_000, 550), (2, 5000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_let_through
):
    monkeypatch.setattr(bloom, "_MAX_BROADCAST_WORDS", max_words)
    candidates, non_matches = map(
        rows_of, screen(spark.range(5000), "id", spark.range(500))
    )
    assert (
        candidates[:500] == rows_of(spark.range(500))
        and len(candidates) <= most_let_through
    )
    assert sorted(candidates + non_matches) == rows_of(spark.range(5000))


@pytest.mark.parametrize("condition, count", [("true", 6), ("no > 9", 0), ("false", 0)])
def test_join_side_collects_stats_during_materialization(
    spark, facts, condition, count
):
    sc = spark.sparkContext
    job_group = f"measuring where {condition}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        side = JoinSide(facts.filter(condition))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 1
    assert (side.count, side.size) == (count, JoinSide(side.rows, is_stored=True).size)
