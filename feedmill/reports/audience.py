"""Audience reports. Rows with a null ``user_id`` are excluded unless otherwise noted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    size,
    split,
    struct,
    when,
)

from feedmill.functions.targeting import audience_segments, targeting_pairs
from feedmill.functions.times import DAY, duration
from feedmill.layouts import SESSION_GAP_SECONDS
from feedmill.operators.graphs import page_rank
from feedmill.operators.itemsets import find_frequent_itemsets
from feedmill.operators.sequences import OrderedGroups, in_ordered_groups
from feedmill.workspace import materialize


def reach_frequency(impressions: DataFrame, max_frequency: int = 10) -> DataFrame:
    """Count the users who saw each advertiser's ads exactly N times and at least N times.

    Duplicate impressions count once. The ``max_frequency`` bucket includes all higher frequencies.
    """
    frequencies = (
        impressions.dropna(subset=["user_id", "advertiser_id", "impression_id"])
        .groupBy("advertiser_id", "user_id")
        .agg(
            least(count_distinct("impression_id"), lit(max_frequency)).alias(
                "frequency"
            )
        )
        .groupBy("advertiser_id", col("frequency").cast("int").alias("frequency"))
        .agg(count("*").alias("users"))
    )
    cumulative_window = Window.partitionBy("advertiser_id").orderBy(desc("frequency"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frequencies.withColumns(
        {
            "users_at_least": F.sum("users").over(cumulative_window),
            "reach": F.sum("users").over(total_window),
        }
    )


def frequency_cap_breaches(
    impressions: DataFrame, cap: int = 3, window_seconds: int = DAY
) -> DataFrame:
    """Find users who saw an advertiser more than ``cap`` times within ``window_seconds``.

    The rolling view count (``load``) is a running total of +1 when a view occurs and -1 when it
    expires. A sliding window frame would instead rescan the whole window for each view.
    """
    group_keys = ["user_id", "advertiser_id"]
    event_time = col("event_time")
    delta = col("step")
    rolling_count = col("load")

    def count_breaches(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        deltas = df.distinct().withColumn("step", explode(lit([1, -1])))
        events = deltas.withColumn(
            "event_time",
            when(delta == 1, event_time).otherwise(
                event_time + duration(window_seconds)
            ),
        )
        views = groups.running_total(
            events, ["event_time", "step"], delta, "load"
        ).filter(delta == 1)
        return views.groupBy(*group_keys).agg(
            count("*").alias("views"),
            count_if(rolling_count > cap).alias("breaches"),
            F.max(rolling_count).alias("peak_load"),
            F.min(when(rolling_count > cap, event_time)).alias("first_breach_at"),
        )

    valid_views = impressions.select(*group_keys, "event_time").dropna()
    return in_ordered_groups(
        valid_views, group_keys, "event_time", count_breaches
    ).filter(col("breaches") > 0)


def user_sessions(
    impressions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize impressions per user, with each session's entry site and advertiser count.

    An inactivity gap longer than ``gap_seconds`` starts a new session.
    """
    order_cols = ["event_time", "site_domain", "advertiser_id"]
    is_same_session = col("event_time") <= col("previous.event_time") + duration(
        gap_seconds
    )
    site_visit = when(
        col("site_domain").isNotNull(), struct("event_time", "site_domain")
    )

    def sessionize(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        views = groups.with_previous(
            df.groupBy("user_id", *order_cols).count(), order_cols
        )
        flagged = views.withColumn(
            "starts", when(is_same_session, 0).otherwise(1)
        ).drop("previous")
        sessionized = groups.running_total(
            flagged, order_cols, col("starts"), "session_no"
        )
        return sessionized.groupBy(
            "user_id", col("session_no").cast("int").alias("session_no")
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.sum("count").alias("impressions"),
            count_distinct("advertiser_id").alias("advertisers"),
            F.min(site_visit)["site_domain"].alias("entry_site"),
        )

    user_impressions = impressions.select("user_id", *order_cols).dropna(
        subset=["user_id"]
    )
    return in_ordered_groups(user_impressions, ["user_id"], "event_time", sessionize)


def targeting_pair_counts(impressions: DataFrame) -> DataFrame:
    """Count impressions (null users included) and distinct users per targeting key-value pair."""
    counts = (
        impressions.select(
            "user_id", explode(targeting_pairs("custom_targeting")).alias("pair")
        )
        .groupBy("pair")
        .agg(count("*").alias("impressions"), count_distinct("user_id").alias("users"))
    )
    parts = split("pair", "=", 2)
    return counts.select(
        parts[0].alias("target_key"),
        parts[1].alias("target_value"),
        "impressions",
        "users",
    )


def site_rank(impressions: DataFrame) -> DataFrame:
    """Score sites with PageRank over user transitions from one site to the next."""

    def with_previous_site(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.with_previous(df.distinct(), ["event_time", "site_domain"])

    visits = impressions.select("user_id", "event_time", "site_domain").dropna()
    ordered_visits = in_ordered_groups(
        visits, ["user_id"], "event_time", with_previous_site
    )
    transitions = materialize(
        ordered_visits.groupBy(
            col("previous.site_domain").alias("source"),
            col("site_domain").alias("target"),
        ).agg(count("*").alias("weight"))
    )
    edges = transitions.filter(col("source") != col("target"))
    sites = page_rank(transitions.select(col("target").alias("node")).distinct(), edges)
    for endpoint_col, degree_col in (("target", "moves_in"), ("source", "moves_out")):
        degrees = edges.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(degree_col)
        )
        sites = sites.join(degrees, "node", "left").fillna(0, [degree_col])
    return sites.select(
        col("node").alias("site_domain"), "moves_in", "moves_out", "score"
    )


def frequent_segment_sets(
    impressions: DataFrame,
    support_divisor: int = 500,
    min_users: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find audience segment itemsets with a support of at least ``1 / support_divisor``.

    A user belongs to a segment if it appears in at least half of that user's impressions.
    """
    user_impressions = impressions.dropna(subset=["user_id"]).withColumnRenamed(
        "user_id", "basket"
    )
    segment_counts = (
        user_impressions.select(
            "basket", explode(audience_segments("custom_targeting")).alias("item")
        )
        .groupBy("basket", "item")
        .agg(count("*").alias("mentions"))
    )
    user_segments = materialize(
        segment_counts.join(user_impressions.groupBy("basket").count(), "basket")
        .filter(2 * col("mentions") >= col("count"))
        .select("basket", "item")
    )
    user_count = user_segments.select("basket").distinct().count()
    return find_frequent_itemsets(
        user_segments, max(min_users, math.ceil(user_count / support_divisor)), max_size
    ).select(
        array_join("items", ";").alias("segments"),
        size("items").alias("set_size"),
        col("baskets").alias("users"),
        (col("baskets") / max(user_count, 1)).alias("support"),
    )
