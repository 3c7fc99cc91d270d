"""Impression traffic reports by geography, time and advertiser. Rows are not deduplicated.

Reports that need a dimension pre-aggregate by its join key before the lookup.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    dayofweek,
    desc,
    explode,
    greatest,
    grouping,
    hour,
    lag,
    lead,
    lit,
    regexp_extract,
    sequence,
    size,
    to_date,
    when,
)

from feedmill.feeds import filter_keyed_impressions, parse_raw_records
from feedmill.layouts import WINDOW_SECONDS
from feedmill.operators.grouping import sum_by_key, with_share
from feedmill.operators.json_records import parse_json_lines
from feedmill.operators.lookups import OnMiss, lookup
from feedmill.operators.ordering import top_per_group
from feedmill.operators.records import accepted
from feedmill.operators.windows import with_window

_GEO_COLUMNS = ("country_id", "region_name", "city")
_BROWSER_PATTERN = r"\A([A-Za-z]++)/([0-9]++)"

_lookup_latest_line = partial(lookup, latest_by="line_id", aggregated=True)


def impressions_by_country_advertiser(
    impression_lines: DataFrame, country_lines: DataFrame, advertiser_lines: DataFrame
) -> DataFrame:
    """Count impressions per country name and advertiser name directly from the raw files.

    An unmatched country is null and an unmatched advertiser is '', as in the enrichment job.
    """
    countries = parse_raw_records(country_lines, "country").select(
        "line_id", "countryid", col("countryname").alias("country_countryname")
    )
    advertisers = parse_raw_records(advertiser_lines, "advertiser").select(
        "line_id",
        "advertiserid",
        col("advertisername").alias("advertiser_advertisername"),
    )
    counts = (
        filter_keyed_impressions(impression_lines)
        .groupBy("countryid", "advertiserid")
        .agg(count("*").alias("impressions"))
        .transform(_lookup_latest_line, countries, "countryid")
        .transform(
            _lookup_latest_line, advertisers, "advertiserid", on_miss=OnMiss.BLANK
        )
    )
    return sum_by_key(
        counts, ["country_countryname", "advertiser_advertisername"], ["impressions"]
    )


def window_summary(
    impressions: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count impressions, distinct users and distinct advertisers per event-time window."""
    windowed = with_window(impressions, col("event_time"), window_seconds)
    return windowed.groupBy("window_start", "window_end").agg(
        count("*").alias("impressions"),
        count_distinct("user_id").alias("users"),
        count_distinct("advertiser_id").alias("advertisers"),
    )


def geo_rollup(impressions: DataFrame) -> DataFrame:
    """Roll up impressions and distinct users by city, region and country, with a grand total."""
    level = (
        when(grouping("country_id") == 1, "total")
        .when(grouping("region_name") == 1, "country")
        .when(grouping("city") == 1, "region")
        .otherwise("city")
    )
    # Pre-aggregate by user and location because the rollup expands each input row into four.
    user_counts = impressions.groupBy(*_GEO_COLUMNS, "user_id").count()
    # A zero-count row ensures the grand total is reported even if the table is empty.
    placeholder = impressions.sparkSession.range(0, 1, numPartitions=1).toDF("count")
    rolled_up = user_counts.unionByName(placeholder, allowMissingColumns=True).rollup(
        *_GEO_COLUMNS
    )
    totals = rolled_up.agg(
        level.alias("level"),
        F.sum("count").alias("impressions"),
        count_distinct("user_id").alias("users"),
    )
    should_report = (col("impressions") > 0) | (col("level") == "total")
    return totals.filter(should_report).select(
        "level", *_GEO_COLUMNS, "impressions", "users"
    )


def top_advertisers_per_country(
    impressions: DataFrame, advertisers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each country's top advertisers by impressions, with current name and traffic share."""
    counts = (
        impressions.dropna(subset=["country_id", "advertiser_id"])
        .groupBy("country_id", "advertiser_id")
        .agg(count("*").alias("impressions"))
    )
    ranked = top_per_group(
        counts, ["country_id"], [desc("impressions"), "advertiser_id"], top_n
    )
    enriched = lookup(
        with_share(ranked, ["country_id"], "impressions", among=counts),
        advertisers.select("row_id", "advertiser_id", "advertiser_name"),
        "advertiser_id",
        latest_by="row_id",
        on_miss=OnMiss.BLANK,
        aggregated=True,
    )
    return enriched.select(
        "country_id",
        "rank_no",
        "advertiser_id",
        "advertiser_name",
        "impressions",
        "share",
    )


def order_delivery(impressions: DataFrame) -> DataFrame:
    """Return daily impressions per order, with running totals and day-over-day changes.

    Gaps between active days are filled with zeros. Window functions process only one row per
    order and day, regardless of the order's size.
    """
    day = col("event_day")
    delivered = col("impressions")
    day_window = Window.partitionBy("order_id").orderBy("event_day")
    active_days = (
        impressions.dropna(subset=["order_id"])
        .groupBy("order_id", to_date("event_time").alias("event_day"))
        .count()
        .withColumn(
            "last_idle_day", coalesce(date_sub(lead(day).over(day_window), 1), day)
        )
    )
    gap_filled = active_days.withColumn(
        "day", explode(sequence(day, "last_idle_day"))
    ).select(
        "order_id",
        col("day").alias("event_day"),
        when(col("day") == day, col("count")).otherwise(0).alias("impressions"),
    )
    running_total = F.sum(delivered).over(day_window)
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return gap_filled.withColumns(
        {
            "running_total": running_total,
            "delivered_share": running_total / F.sum(delivered).over(full_window),
            "day_change": delivered - lag(delivered).over(day_window),
        }
    )


def browser_os_mix(impressions: DataFrame) -> DataFrame:
    """Return the traffic share of each browser family and major version per operating system."""
    user_agent_counts = impressions.groupBy("os", "browser").count()
    by_browser = user_agent_counts.fillna("", ["browser"]).groupBy(
        "os",
        regexp_extract("browser", _BROWSER_PATTERN, 1).alias("browser_family"),
        regexp_extract("browser", _BROWSER_PATTERN, 2).alias("major_version"),
    )
    counts = by_browser.agg(F.sum("count").alias("impressions"))
    return with_share(counts, ["os"], "impressions", "os_share")


def traffic_profile(impressions: DataFrame) -> DataFrame:
    """Return traffic by hour of day and by weekday (0 is Sunday), each relative to its peak."""
    counts = impressions.groupBy(
        hour("event_time").alias("hour"), (dayofweek("event_time") - 1).alias("weekday")
    ).agg(count("*").alias("impressions"))
    placeholders = impressions.sparkSession.range(0, 24, numPartitions=1).select(
        col("id").cast("int").alias("hour"),
        (col("id") % 7).cast("int").alias("weekday"),
        lit(0).alias("impressions"),
    )
    slots = counts.unionByName(placeholders).unpivot(
        "impressions", None, "kind", "slot"
    )
    peak = F.max("impressions").over(Window.partitionBy("kind"))
    rate = col("impressions") / greatest(peak, lit(1))
    return sum_by_key(slots, ["kind", "slot"], ["impressions"]).withColumn("rate", rate)


def impressions_by_language(
    impressions: DataFrame, country_lines: DataFrame, catalogue_lines: DataFrame
) -> DataFrame:
    """Count impressions per language of the country served, using '' when none is known.

    ``weighted_impressions`` splits each impression evenly among its country's languages.
    """
    countries = parse_raw_records(country_lines, "country", at_least=2).select(
        "line_id",
        col("countryid").alias("country_id"),
        col("countryabbrev").alias("alpha2"),
    )
    parsed = parse_json_lines(
        catalogue_lines, ["alpha2", "status"], ["languages"], ["alpha2"]
    )
    distinct_languages = array_remove(array_distinct("record.languages"), "")
    active_entries = (
        accepted(parsed)
        .filter(col("record.status") == "active")
        .select("line_id", "record.alpha2", distinct_languages.alias("languages"))
    )
    languages = when(size("languages") > 0, col("languages")).otherwise(lit([""]))
    return (
        impressions.groupBy("country_id")
        .count()
        .transform(_lookup_latest_line, countries, "country_id")
        .transform(_lookup_latest_line, active_entries, "alpha2")
        .select(
            explode(languages).alias("language"),
            col("count").alias("impressions"),
            (col("count") / size(languages)).alias("weighted_impressions"),
        )
        .transform(sum_by_key, ["language"], ["impressions", "weighted_impressions"])
    )
