"""Forecast next-day hourly traffic per country, for inventory and ingest capacity planning."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Mapping
from statistics import fmean, median_high, variance

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    explode,
    floor,
    greatest,
    hour,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from feedmill.functions.times import HOUR, duration, midnight
from feedmill.operators.joins import join_unique
from feedmill.workspace import materialize

_SATURDAY = 5
# Weight of each week relative to the following week when computing traffic shares.
_WEEKLY_DECAY = 0.5
# Days that differ from the weekly median by more than this factor are outliers (spikes or outages).
_MAX_DAY_EFFECT = 2


def forecast_traffic(impressions: DataFrame, day: dt.date) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts on ``day`` for each previously seen country.

    The expected daily volume is allocated to countries and hours by their share of historical
    traffic, with recent weeks weighted more heavily. A low-volume country's hourly profile is
    mostly noise, so it is shrunk towards the global profile. The forecast uses only data from
    before ``day``.
    """
    event_day = col("event_day")
    count = col("count")
    hourly_counts = materialize(
        impressions.dropna(subset=["country_id"])
        .groupBy(
            "country_id",
            to_date("event_time").alias("event_day"),
            hour("event_time").alias("hour"),
        )
        .count()
    )
    history = hourly_counts.filter(event_day < day)
    daily_volumes = dict(history.groupBy("event_day").sum("count").collect())
    weeks_back = floor(date_diff(lit(max(daily_volumes, default=day)), event_day) / 7)
    totals = hourly_counts.groupBy("country_id", "hour").agg(
        F.sum(when(event_day < day, count * F.pow(_WEEKLY_DECAY, weeks_back))).alias(
            "seen"
        ),
        F.sum(when(event_day == day, count)).alias("actual"),
    )
    grand_total = totals.agg(F.sum("seen")).first()[0] or 1
    hourly_shares = totals.groupBy("hour").agg(
        (F.sum("seen") / grand_total).alias("share")
    )
    grid = (
        history.select("country_id")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(totals, ["country_id", "hour"], "left")
        .transform(join_unique, hourly_shares, ["hour"])
        .fillna(0, ["seen", "actual", "share"])
    )
    expected = F.sum("seen").over(Window.partitionBy("country_id")) * col("share")
    return _apply_shrinkage(materialize(grid.withColumn("expected", expected))).select(
        "country_id",
        (midnight(day) + duration(HOUR) * col("hour")).alias("event_hour"),
        "actual",
        (col("smoothed") / grand_total * expected_volume(daily_volumes, day)).alias(
            "forecast"
        ),
    )


def expected_volume(daily_volumes: Mapping[dt.date, int], day: dt.date) -> float:
    """Estimate the volume on ``day`` from the latest week's daily mean, excluding outliers.

    The mean is adjusted for the weekday or weekend effect. A single week is too noisy to estimate
    that effect, so it is shrunk according to its variance across weeks.
    """
    weeks: dict[int, dict[dt.date, int]] = defaultdict(dict)
    latest_day = max(daily_volumes, default=day)
    for past_day in sorted(daily_volumes, reverse=True):
        weeks[(latest_day - past_day).days // 7][past_day] = daily_volumes[past_day]
    weekly_means, effects = [], []
    for week in weeks.values():
        median_volume = median_high(week.values())
        lower, upper = median_volume / _MAX_DAY_EFFECT, median_volume * _MAX_DAY_EFFECT
        inliers = {date: n for date, n in week.items() if lower <= n <= upper}
        weekly_means.append(fmean(inliers.values()))
        if comparable := [
            n for date, n in inliers.items() if _is_weekend(date) == _is_weekend(day)
        ]:
            effects.append(math.log(fmean(comparable) / weekly_means[-1]))
    if len(effects) < 2 or not (mean_effect := fmean(effects)):
        return weekly_means[0] if weekly_means else 0.0
    weight = max(0.0, 1 - variance(effects) / len(effects) / mean_effect**2)
    return weekly_means[0] * math.exp(weight * mean_effect)


def _is_weekend(day: dt.date) -> bool:
    return day.weekday() >= _SATURDAY


def _apply_shrinkage(grid: DataFrame) -> DataFrame:
    """Add ``smoothed``, an empirical Bayes estimate that shrinks ``seen`` towards ``expected``.

    Overdispersion measures how far countries deviate from the global profile beyond Poisson noise.
    Higher overdispersion and larger counts give more weight to a country's own hourly profile.
    """
    observed = col("seen")
    expected = col("expected")
    overdispersion = try_divide(
        F.sum((observed - expected) ** 2 - expected), F.sum(expected**2)
    )
    signal_to_noise = expected * grid.agg(greatest(overdispersion, lit(0.0))).scalar()
    weight = signal_to_noise / (signal_to_noise + 1)
    return grid.withColumn("smoothed", expected + weight * (observed - expected))
