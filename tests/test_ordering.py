"""Tests for order-dependent operators, checked against plain Python reference results."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from feedmill.operators import grouping, ordering
from feedmill.operators.sequences import in_ordered_groups
from feedmill.operators.windows import merge_sessions, build_partial_sessions
from feedmill.session import settings
from tests.support import time_at, create_df, sort_rows, largest_task_share, rows_of

GROUP_SIZES = {"hot": 300, None: 120, "few": 5, "one": 1}


@pytest.fixture(scope="module")
def groups():
    """Return ``(time, amount)`` pairs for each key, sorted by time."""
    rng = random.Random(2)
    return {
        key: [
            (time, rng.randint(-5, 5))
            for time in sorted(rng.sample(range(-500, 500), size))
        ]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    return create_df(spark, records, "key string, time bigint, amount int").repartition(
        5
    )


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_row_index_is_contiguous_for_any_partition_count(spark, partitions):
    ids = [-(2**63), -1, 0, *range(10**9, 10**9 + 40), 2**63 - 1]
    shuffled_df = create_df(
        spark, [(value,) for value in ids], "id bigint"
    ).repartition(3)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        indexed_df = ordering.row_index(shuffled_df, ["id"])
    assert rows_of(indexed_df, "row_index", "id") == list(enumerate(ids))


def test_head_rows_and_skip_rows_are_complementary(spark):
    df = create_df(spark, [(30,), (10,), (20,)], "id int")
    assert rows_of(ordering.head_rows(df, ["id"], 2)) == [(10, 0), (20, 1)]
    assert rows_of(ordering.skip_rows(df, ["id"], 2)) == [(30, 2)]


@pytest.mark.usefixtures("either_size")
def test_running_total_lag_and_lead_cross_block_boundaries(rows, groups):
    def add_window_columns(df, ordered):
        totals_df = ordered.running_total(df, ["time"], col("amount"), "total")
        return ordered.with_next(
            ordered.with_previous(totals_df, ["time"], ["amount"]), ["time"]
        )

    expected = []
    for key, pairs in groups.items():
        times, amounts = zip(*pairs)
        columns = (
            times,
            itertools.accumulate(amounts),
            (None, *amounts),
            (*times[1:], None),
        )
        expected += [(key, *row) for row in zip(*columns)]
    result_df = in_ordered_groups(rows, ["key"], "time", add_window_columns)
    columns = "key", "time", "total", "previous.amount", "next.time"
    assert rows_of(result_df, *columns) == sort_rows(expected)


def test_hot_key_sort_is_distributed_despite_clustered_timestamps(spark):
    is_burst = col("id") % 3 == 0
    df = spark.range(90_000).select(
        when(is_burst, -1).otherwise(col("id") % 5000).alias("key"),
        when(is_burst, col("id")).otherwise(col("id") * 10**9).alias("time"),
    )

    def add_row_number(subset_df, ordered):
        return ordered.running_total(subset_df, ["time"], lit(1), "no")

    share = largest_task_share(
        spark, lambda: in_ordered_groups(df, ["key"], "time", add_row_number)
    )
    assert share < 0.1


@pytest.mark.usefixtures("either_size")
def test_group_values_preserves_order(rows, groups):
    names_df = rows.withColumn(
        "name", when(col("amount") >= 0, repeat(lit("x"), "amount"))
    )
    expected = []
    for key, pairs in groups.items():
        names = ["x" * amount for _, amount in pairs if amount >= 0]
        expected.append((key, len(pairs), len(names), "|".join(names)))
    assert rows_of(
        grouping.group_values(names_df, ["key"], "name", "time")
    ) == sort_rows(expected)


@pytest.mark.usefixtures("either_size")
def test_values_at_ranks_are_exact(spark):
    rng = random.Random(3)
    samples = {
        "wide": [
            rng.randint(-(10**12), 10**12) // 10 ** rng.randint(0, 12)
            for _ in range(300)
        ],
        "narrow": [2**60 + rng.randint(0, 200) for _ in range(301)],
        "extreme": [-(2**63), 0, 0, 2**63 - 1],
        "single": [5],
    }
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    percentiles = (1, 50, 99, 100)
    ranks = {f"p{p}": lambda size, p=p: size * p / 100 for p in percentiles}
    df = create_df(spark, rows, "key string, value bigint")
    result_df = ordering.values_at_ranks(df, ["key"], "value", ranks)
    assert rows_of(result_df) == sort_rows(
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ),
        )
        for key, values in samples.items()
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    times = [
        time_at(),
        time_at(),
        time_at(seconds=60),
        time_at(seconds=120, microseconds=1),
        time_at(seconds=179),
    ]
    df = create_df(
        spark, [("u", time) for time in times], "user string, time timestamp_ntz"
    )
    sessions_df = merge_sessions(
        build_partial_sessions(df, "user", "time", 60, "n"), "user", 60, "n"
    )
    assert rows_of(sessions_df) == [
        ("u", times[0], times[2], 3),
        ("u", times[3], times[4], 2),
    ]
