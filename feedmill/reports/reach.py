"""Approximate reach, audience overlap and duplicate detection.

Uses sketches and Bloom filters because exact results would require every user or impression id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    xxhash64,
)

from feedmill.feeds import extract_feed_ids
from feedmill.operators.bloom import build_filter, probe_filter
from feedmill.operators.joins import join_unique
from feedmill.operators.skew import merge_group

# Base-2 logarithms of the sketch sizes, for standard errors of about 0.8% and 0.4%.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16


def store_reach_sketches(impressions: DataFrame, path: str) -> None:
    """Append a HyperLogLog sketch of at most 16 KB for each advertiser and event day.

    Supports incremental loads, including for days that already have sketches.
    """
    # Hash the ids because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        impressions.dropna(subset=["user_id", "advertiser_id"])
        .groupBy("advertiser_id", to_date("event_time").alias("event_day"))
        .agg(count("*").alias("impressions"), sketch.alias("users"))
    )
    daily_sketches.write.mode("append").parquet(path)


def reach_to_date(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per advertiser from stored sketches only."""
    daily_sketches = (
        spark.read.parquet(path)
        .groupBy("advertiser_id", "event_day")
        .agg(
            F.sum("impressions").alias("impressions"),
            hll_union_agg("users").alias("users"),
        )
    )
    running_window = Window.partitionBy("advertiser_id").orderBy("event_day")
    return daily_sketches.withColumns(
        {
            "daily_reach": hll_sketch_estimate("users"),
            "reach_to_date": hll_sketch_estimate(
                hll_union_agg("users").over(running_window)
            ),
        }
    ).drop("users")


def approx_audience_overlap(impressions: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of ``top_n`` busiest sites."""
    visits = impressions.select("site_domain", "user_id").dropna()
    ranked_sites = (
        visits.groupBy("site_domain").count().orderBy(desc("count"), "site_domain")
    )
    sketches = (
        join_unique(visits, ranked_sites.limit(top_n), ["site_domain"], "semi")
        .withColumn("group", merge_group())
        .groupBy("site_domain", "group")
        .agg(
            theta_sketch_agg(xxhash64("user_id"), _THETA_LG_NOM_ENTRIES).alias("users")
        )
        .groupBy("site_domain")
        .agg(theta_union_agg("users", _THETA_LG_NOM_ENTRIES).alias("users"))
        .agg(sort_array(collect_list(struct("site_domain", "users"))).alias("sites"))
    )
    pairs = sketches.select("sites", posexplode("sites").alias("place", "b")).select(
        explode(F.slice("sites", 1, col("place"))).alias("a"), "b"
    )
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.site_domain").alias("site_a"),
        col("b.site_domain").alias("site_b"),
        least(intersection_size, union_size).alias("shared_users"),
        union_size.alias("combined_users"),
    )


def store_loaded_id_filter(impressions: DataFrame, path: str) -> None:
    """Write a Bloom filter of the loaded impression ids, at about three bytes per id."""
    build_filter(impressions, "impression_id").write.parquet(path)


def flag_possible_duplicates(small_lines: DataFrame, path: str) -> DataFrame:
    """Flag feed lines that may already be loaded; only flagged lines need an exact check."""
    bloom_filter = small_lines.sparkSession.read.parquet(path)
    ids = extract_feed_ids(small_lines).select("line_id", "impression_id")
    return probe_filter(ids, "impression_id", bloom_filter, "maybe_loaded")
