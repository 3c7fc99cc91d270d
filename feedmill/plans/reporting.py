"""Reporting plans for traffic, audiences, prices and payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.reports import audience, payroll, prices, traffic
from feedmill.sources.warehouse import read_advertisers, read_impressions, read_raw


def impressions_by_country_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per country and advertiser from the raw files."""
    return traffic.impressions_by_country_advertiser(
        read_raw(spark, data_dir, "impression_lines"),
        read_raw(spark, data_dir, "country_lines"),
        read_raw(spark, data_dir, "advertiser_lines"),
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, users and advertisers per 15-second tumbling window."""
    return traffic.window_summary(read_impressions(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and users by country, region and city, with subtotals."""
    return traffic.geo_rollup(read_impressions(spark, data_dir))


def top_advertisers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five advertisers in each country by impression count."""
    advertisers = read_advertisers(spark, data_dir)
    return traffic.top_advertisers_per_country(
        read_impressions(spark, data_dir), advertisers
    )


def order_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery metrics for each order."""
    return traffic.order_delivery(read_impressions(spark, data_dir))


def browser_os_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each browser's share of impressions per operating system."""
    return traffic.browser_os_mix(read_impressions(spark, data_dir))


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-of-day and day-of-week traffic factors."""
    return traffic.traffic_profile(read_impressions(spark, data_dir))


def impressions_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions by the languages of the country where they were served."""
    return traffic.impressions_by_language(
        read_impressions(spark, data_dir),
        read_raw(spark, data_dir, "country_lines"),
        read_raw(spark, data_dir, "catalogue_lines"),
    )


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's reach and frequency distribution."""
    return audience.reach_frequency(read_impressions(spark, data_dir))


def frequency_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who saw an advertiser more than three times within 24 hours."""
    return audience.frequency_cap_breaches(read_impressions(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's impressions."""
    return audience.user_sessions(read_impressions(spark, data_dir))


def targeting_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and users per targeting key-value pair."""
    return audience.targeting_pair_counts(read_impressions(spark, data_dir))


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score publisher sites with PageRank over user transitions between sites."""
    return audience.site_rank(read_impressions(spark, data_dir))


def frequent_segment_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of audience segments across users."""
    return audience.frequent_segment_sets(read_impressions(spark, data_dir))


def reserve_price_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reserve prices by buyer and deal type."""
    return prices.reserve_price_by_buyer(read_raw(spark, data_dir, "impression_lines"))


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's headcount, payroll, median salary and top earner."""
    return payroll.department_payroll(
        read_raw(spark, data_dir, "employee_lines"),
        read_raw(spark, data_dir, "department_lines"),
    )
