"""Data quality plans for the feeds, the loaded table and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.jobs.ingest import parse_typed
from feedmill.plans.scratch import ScratchDir
from feedmill.reports import dimensions, drift, feed_quality, schemas
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.warehouse import read_advertisers, read_impressions, read_raw


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, short, long, invalid-timestamp and duplicate lines per impression file."""
    return feed_quality.feed_quality_report(
        read_raw(spark, data_dir, "impression_lines")
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize small-feed lines rejected by the typed load, by file and reason, with examples."""
    quarantine = ScratchDir(spark, "quarantine_report").quarantine
    feed = read_raw(spark, data_dir, "small_impression_lines")
    quarantine.set_aside(parse_typed(feed, impression_feed_schema()))
    return feed_quality.quarantine_report(quarantine.read(spark))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each field's distribution drift between consecutive daily loads."""
    return drift.feed_drift_report(read_impressions(spark, data_dir))


def propose_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and mode of each field in the small feed from its raw lines."""
    feed = read_raw(spark, data_dir, "small_impression_lines")
    return schemas.propose_schema(feed, impression_feed_schema().names)


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impressions that differ between the small feed and the loaded table."""
    feed = read_raw(spark, data_dir, "small_impression_lines")
    return feed_quality.reconcile_feed(feed, read_impressions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string and integer column of the impression table."""
    return feed_quality.column_profile(read_impressions(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive 15-second windows with no impressions."""
    return feed_quality.traffic_gaps(read_impressions(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize impression arrival lag by event hour."""
    return feed_quality.arrival_lag_report(read_impressions(spark, data_dir))


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and advertiser keys in raw impressions with no matching dimension row."""
    return dimensions.lookup_miss_report(
        read_raw(spark, data_dir, "impression_lines"),
        read_raw(spark, data_dir, "country_lines"),
        read_raw(spark, data_dir, "advertiser_lines"),
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the country and advertiser files."""
    return dimensions.dimension_key_conflicts(
        read_raw(spark, data_dir, "country_lines"),
        read_raw(spark, data_dir, "advertiser_lines"),
    )


def country_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names in impressions that do not match the country files."""
    countries = read_raw(spark, data_dir, "country_lines")
    return dimensions.country_name_mismatches(
        read_impressions(spark, data_dir), countries
    )


def match_advertiser_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the feed's advertiser names to ids, within an edit distance of one."""
    lines = read_raw(spark, data_dir, "impression_lines")
    return dimensions.match_advertiser_names(lines, read_advertisers(spark, data_dir))


def advertiser_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group advertiser ids into connected components linked by shared names."""
    return dimensions.advertiser_identity_groups(read_advertisers(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items added to or removed from each catalogue entry between consecutive snapshots."""
    return dimensions.catalogue_changes(read_raw(spark, data_dir, "catalogue_lines"))
