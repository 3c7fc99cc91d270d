"""Test that sketch estimates are within their error bounds of the exact results."""

import bisect
import itertools
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    format_string,
    lit,
    sqrt,
    translate,
    when,
)

from feedmill.functions.times import time_literal
from feedmill.layouts import IMPRESSION_FIELDS
from feedmill.operators.bloom import build_filter, probe_filter
from feedmill.operators.records import conform_columns
from feedmill.plans import estimates, words
from feedmill.plans.common_sql import FEED_IDS, lines_with_fields
from feedmill.plans.words_sql import WORD_COUNTS
from feedmill.reports import prices, reach, vocabulary
from feedmill.session import settings
from tests.support import time_at, make_csv_line, create_lines_df, query, rows_of


def approx_within_tolerance(expected, rel_tol, abs_tol):
    return pytest.approx(expected, abs=max(rel_tol * expected, abs_tol))


def assert_frequent_words(rows, exact_counts):
    total = sum(exact_counts.values())
    reported = {word: count for word, count, _ in rows}
    assert all(row.total_words == total for row in rows)
    assert {
        word for word, count in exact_counts.items() if 1000 * count >= total
    } <= set(reported)
    for word, estimate in reported.items():
        assert (
            2000 * exact_counts[word]
            >= total
            >= 2000 * abs(estimate - exact_counts[word])
        )


def test_daily_and_cumulative_reach_within_tolerance(spark, data_dir):
    daily_users = query(
        data_dir,
        """SELECT advertiser_id, event_time::DATE, list(user_id) FROM impressions
           WHERE user_id IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    expected, cumulative_users = [], defaultdict(set)
    for advertiser, day, users in daily_users:
        cumulative_users[advertiser].update(users)
        reaches = (
            approx_within_tolerance(len(ids), 0.05, 2)
            for ids in (set(users), cumulative_users[advertiser])
        )
        expected.append((advertiser, day, len(users), *reaches))
    assert rows_of(estimates.approx_reach(spark, data_dir)) == expected


def test_reach_sketches_merge_across_batches_and_stay_compact(spark, tmp_path):
    for first_user_id, day in ((0, 0), (50_000, 0), (100_000, 1)):
        batch_df = spark.range(first_user_id, first_user_id + 100_000).select(
            col("id").cast("string").alias("user_id"),
            lit(7).alias("advertiser_id"),
            time_literal(time_at(days=day)).alias("event_time"),
        )
        reach.store_reach_sketches(batch_df, str(tmp_path))
    reach_df = reach.reach_to_date(spark, str(tmp_path))
    assert rows_of(reach_df, "event_day", "daily_reach", "reach_to_date") == [
        (
            time_at().date(),
            approx_within_tolerance(150_000, 0.03, 0),
            approx_within_tolerance(150_000, 0.03, 0),
        ),
        (
            time_at(days=1).date(),
            approx_within_tolerance(100_000, 0.03, 0),
            approx_within_tolerance(200_000, 0.03, 0),
        ),
    ]
    assert sum(path.stat().st_size for path in tmp_path.glob("*.parquet")) < 50_000


def test_audience_overlap_of_top_sites_within_tolerance(spark, data_dir):
    top_sites = query(
        data_dir,
        """SELECT site_domain, list(user_id) FROM impressions
           WHERE user_id IS NOT NULL AND site_domain IS NOT NULL
           GROUP BY ALL ORDER BY count(*) DESC, site_domain LIMIT 20""",
    )
    expected = []
    for (site_a, users_a), (site_b, users_b) in itertools.combinations(
        sorted(top_sites), 2
    ):
        union_size = len({*users_a, *users_b})
        overlap = approx_within_tolerance(
            len(set(users_a) & set(users_b)), 0, max(0.02 * union_size, 2)
        )
        expected.append(
            (site_a, site_b, overlap, approx_within_tolerance(union_size, 0.05, 2))
        )
    assert rows_of(estimates.approx_audience_overlap(spark, data_dir)) == expected


def test_audience_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    site_a_df = spark.range(0, 400_000).withColumn("site_domain", lit("a"))
    site_b_df = spark.range(300_000, 600_000).withColumn("site_domain", lit("b"))
    overlap_df = reach.approx_audience_overlap(
        site_a_df.union(site_b_df).withColumnRenamed("id", "user_id")
    )
    assert rows_of(overlap_df) == [
        (
            "a",
            "b",
            approx_within_tolerance(100_000, 0.05, 0),
            approx_within_tolerance(600_000, 0.02, 0),
        )
    ]


def test_approx_already_loaded_has_no_false_negatives(spark, data_dir):
    loaded_ids = {
        key for (key,) in query(data_dir, "SELECT impression_id FROM impressions")
    }
    rows = rows_of(estimates.approx_already_loaded(spark, data_dir))
    feed_rows = query(
        data_dir, f"SELECT line_id, impression_id FROM {FEED_IDS} ORDER BY ALL"
    )
    assert [row[:2] for row in rows] == feed_rows
    assert all(maybe_loaded for _, key, maybe_loaded in rows if key in loaded_ids)
    new_id_flags = {
        key: maybe_loaded for _, key, maybe_loaded in rows if key not in loaded_ids
    }
    assert sum(new_id_flags.values()) <= 0.02 * len(new_id_flags) + 3


@pytest.mark.usefixtures("either_size")
def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    folder = str(tmp_path / "filter")
    build_filter(spark.range(100_000), "id").write.parquet(folder)
    probed_df = probe_filter(
        spark.range(200_000), "id", spark.read.parquet(folder), "maybe"
    )
    hits = dict(probed_df.groupBy(col("id") < 100_000).agg(count_if("maybe")).collect())
    assert hits[True] == 100_000 and hits[False] < 1000
    assert sum(path.stat().st_size for path in Path(folder).glob("*.parquet")) < 400_000


def test_price_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    priced_sql = lines_with_fields(
        "impression_lines",
        r"len(f) = 53 AND regexp_full_match(f[49], '\d{1,9}(\.\d{1,4})?')",
    )
    sql = f"SELECT f[8], list_sort(list(f[49]::DOUBLE)) FROM {priced_sql} GROUP BY ALL"
    prices_by_size = dict(query(data_dir, sql))
    rows = rows_of(estimates.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        itertools.product(prices_by_size, (10, 25, 50, 75, 90, 99))
    )
    for size, percentile, count, price in rows:
        sorted_prices = prices_by_size[size]
        assert count == len(sorted_prices) and price in sorted_prices
        assert (
            100 * bisect.bisect_right(sorted_prices, price)
            >= (percentile - 0.5) * count
        )
        assert (
            100 * bisect.bisect_left(sorted_prices, price) <= (percentile + 0.5) * count
        )


def test_price_quantiles_when_input_exceeds_sketch_capacity(spark):
    line = format_string(
        make_csv_line(IMPRESSION_FIELDS, sellerreserveprice="%d"), "line_id"
    )
    lines_df = (
        spark.range(0, 300_000, numPartitions=20)
        .toDF("line_id")
        .withColumn("line", line)
    )
    quantiles_df = prices.approx_price_quantiles(
        conform_columns(lines_df, create_lines_df(spark, []).schema)
    )
    assert rows_of(quantiles_df, "percentile", "priced", "price") == [
        (p, 300_000, pytest.approx(3000 * p, abs=600)) for p in prices.PRICE_PERCENTILES
    ]


def test_frequent_words_within_tolerance(spark, data_dir):
    exact_counts = dict(query(data_dir, WORD_COUNTS))
    assert_frequent_words(
        words.approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    numbers = [n if n % 2 else int(n**0.5) for n in range(300_000)]
    number = when(col("id") % 2 == 1, col("id")).otherwise(floor(sqrt("id")))
    line = translate(number.cast("string"), "0123456789", "abcdefghij").alias("line")
    keep_empty_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with settings(spark, keep_empty_partitions_conf):
        lines_df = spark.range(0, 300_000, numPartitions=3).select(line)
        rows = vocabulary.approx_frequent_words(lines_df).collect()
    assert rows
    assert_frequent_words(
        rows, Counter(str(n).translate(digits_to_letters) for n in numbers)
    )
