"""Plans that deduplicate and update warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, to_date

from feedmill.functions.times import midnight
from feedmill.jobs import (
    advertisers,
    compaction,
    daily_counts,
    impressions,
    star_schema,
)
from feedmill.operators import grouping
from feedmill.plans.scratch import ScratchDir
from feedmill.sources.warehouse import read_advertisers, read_impressions, read_raw

RESTATED_DAY = dt.date(2025, 2, 5)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate impression records across all loads."""
    return impressions.drop_exact_duplicates(read_impressions(spark, data_dir))


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate impressions, keeping the latest delivery of each."""
    return impressions.dedupe_impressions(read_impressions(spark, data_dir))


def assign_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each user, ordered by first landing time."""
    return impressions.assign_user_keys(read_impressions(spark, data_dir))


def restate_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition impressions by day, deduplicate one day and return before/after row counts."""
    table = impressions.get_impression_table(
        spark, ScratchDir(spark, "restate_day").path("impressions")
    )
    table.commit(read_impressions(spark, data_dir))
    event_day = to_date("event_time").alias("event_day")
    counts_before = table.read().groupBy(event_day).agg(count("*").alias("rows_before"))
    impressions.restate_day(table, RESTATED_DAY)
    agg_exprs = [
        count("*").alias("rows_after"),
        F.max("landed_at").alias("last_landed_at"),
    ]
    return counts_before.join(
        table.read().groupBy(event_day).agg(*agg_exprs), "event_day"
    )


def compact_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each impression load, compact daily partitions and return rows with file paths."""
    table = impressions.get_impression_table(
        spark, ScratchDir(spark, "compact_impressions").folder
    )
    impressions.append_loads(table, read_impressions(spark, data_dir))
    compaction.compact(table)
    return table.read().withColumn("data_file", input_file_name())


def extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write impressions as a fact table and eight dimensions, and return the dimension members."""
    output_dir = ScratchDir(spark, "extract_dimensions").folder
    star_schema.extract_dimensions(read_impressions(spark, data_dir), output_dir)
    return star_schema.read_members(spark, output_dir)


def merge_impression_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the small feed into a copy of the impressions; return rows with their merge action."""
    scratch = ScratchDir(spark, "merge_impression_feed")
    table = impressions.get_impression_table(spark, scratch.path("impressions"))
    table.commit(read_impressions(spark, data_dir))
    feed = read_raw(spark, data_dir, "small_impression_lines")
    return impressions.merge_feed(table, feed, scratch.quarantine)


def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily advertiser counts incrementally; replay the last load to exercise idempotency."""
    impressions_df = read_impressions(spark, data_dir)
    table = daily_counts.get_daily_count_table(
        spark, ScratchDir(spark, "merge_daily_counts").folder
    )
    daily_counts.merge_loads(table, impressions_df)
    if load_dates := table.notes().get("loads"):
        is_last_load = col("landed_at") >= midnight(
            dt.date.fromisoformat(load_dates[-1])
        )
        daily_counts.merge_loads(table, impressions_df.filter(is_last_load))
    return table.read()


def upsert_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the advertiser files into the current advertiser table and return its contents."""
    scratch = ScratchDir(spark, "upsert_advertisers")
    table = advertisers.get_current_table(spark, scratch.path("advertisers"))
    advertisers.initialize_current_table(table, read_advertisers(spark, data_dir))
    lines = read_raw(spark, data_dir, "advertiser_lines")
    advertisers.upsert_advertisers(table, lines, scratch.quarantine)
    return table.read()


def advertiser_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 advertiser dimension, with a validity period for each version."""
    table = advertisers.get_history_table(
        spark, ScratchDir(spark, "advertiser_history").path("versions")
    )
    advertisers.rebuild_history(table, read_advertisers(spark, data_dir))
    return table.read()


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all names for each advertiser id, in load order."""
    advertisers_df = read_advertisers(spark, data_dir).dropna(subset=["advertiser_id"])
    names = grouping.group_values(
        advertisers_df, ["advertiser_id"], "advertiser_name", order="row_id"
    )
    return names.toDF("advertiser_id", "row_count", "name_count", "names")
