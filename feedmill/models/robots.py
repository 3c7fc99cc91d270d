"""Detect bots so that invalid traffic can be excluded from reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    greatest,
    hour,
    least,
    lit,
    percentile_approx,
    stddev,
    try_divide,
    when,
)

from feedmill.functions.times import MICROS_PER_SECOND, micros_between
from feedmill.operators.joins import join_unique
from feedmill.operators.sequences import OrderedGroups, in_ordered_groups
from feedmill.workspace import materialize

# All users who opt out of tracking share this id, so it has high volume but is not a bot.
OPT_OUT_USER = "00000000-0000-0000-0000-000000000000"

# Weight of each signal in the robot score.
SIGNAL_WEIGHTS = {"volume": 0.35, "timing": 0.45, "spread": 0.2}

_MIN_VIEWS = 20
_ACTIVE_HOURS_RANGE = (12, 22)
_MEDIAN_MULTIPLE_RANGE = (4, 20)
_GAP_VARIATION_RANGE = (0.6, 0.1)


def flag_robot_users(impressions: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return per-user activity metrics, three signals in [0, 1] and their weighted ``robot_score``.

    ``volume`` and ``spread`` increase as the user's view and site counts go from 4 to 20 times the
    median. ``timing`` increases for users who are active in most hours of the day or have highly
    regular gaps between events. ``is_robot`` requires a score of at least ``threshold`` and a
    minimum number of views.
    """
    visits = impressions.select("user_id", "event_time", "site_domain").dropna(
        subset=["user_id"]
    )
    activity = materialize(
        in_ordered_groups(visits, ["user_id"], "event_time", _aggregate_user_activity)
    )
    medians = activity.agg(
        *(percentile_approx(name, 0.5) for name in ("views", "sites"))
    ).first()
    median_views, median_sites = (max(value or 0, 1) for value in medians)

    has_min_views = col("views") >= _MIN_VIEWS
    gap_regularity = when(
        has_min_views, _ramp(col("pause_variation"), *_GAP_VARIATION_RANGE)
    )
    signals = {
        "volume": _ramp(col("views") / median_views, *_MEDIAN_MULTIPLE_RANGE),
        "timing": greatest(
            _ramp(col("active_hours"), *_ACTIVE_HOURS_RANGE), gap_regularity
        ),
        "spread": _ramp(col("sites") / median_sites, *_MEDIAN_MULTIPLE_RANGE),
    }
    score = sum(weight * col(name) for name, weight in SIGNAL_WEIGHTS.items())
    is_robot = (score >= threshold) & has_min_views & (col("user_id") != OPT_OUT_USER)
    return activity.withColumns(signals).withColumns(
        {"robot_score": score, "is_robot": is_robot}
    )


def exclude_robots(impressions: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop impressions from users flagged by ``flag_robot_users``; unknown users are kept."""
    robots = scores.filter("is_robot").select("user_id")
    return join_unique(impressions, robots, ["user_id"], "anti").select(
        *impressions.columns
    )


def _aggregate_user_activity(visits: DataFrame, users: OrderedGroups) -> DataFrame:
    """Compute each user's distinct views, sites, active hours and gap coefficient of variation."""
    ordered = users.with_previous(visits.distinct(), ["event_time", "site_domain"])
    gap_micros = micros_between(col("previous.event_time"), col("event_time"))
    hour_bit = call_function("shiftleft", lit(1), hour("event_time"))
    return (
        ordered.withColumn("pause", gap_micros / MICROS_PER_SECOND)
        .groupBy("user_id")
        .agg(
            count("*").alias("views"),
            count_distinct("site_domain").alias("sites"),
            bit_count(bit_or(hour_bit)).alias("active_hours"),
            try_divide(stddev("pause"), avg("pause")).alias("pause_variation"),
        )
    )


def _ramp(value: Column, zero_at: float, one_at: float) -> Column:
    """Scale linearly from 0 at ``zero_at`` to 1 at ``one_at``, clipped to [0, 1]; null gives 0."""
    return least(greatest((value - zero_at) / (one_at - zero_at), lit(0.0)), lit(1.0))
