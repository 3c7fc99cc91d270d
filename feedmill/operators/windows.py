"""Tumbling windows and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from feedmill.functions.times import duration, floor_time


def with_window(
    df: DataFrame, timestamp: Column, seconds: int, offset_seconds: int = 0
) -> DataFrame:
    """Add the tumbling window ``[window_start, window_end)`` containing each row's timestamp.

    Unlike ``F.window``, this keeps rows with a null timestamp; their bounds are null.
    """
    windowed_df = df.withColumn(
        "window_start", floor_time(timestamp, seconds, offset_seconds)
    )
    return windowed_df.withColumn("window_end", col("window_start") + duration(seconds))


def build_partial_sessions(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, count_col: str
) -> DataFrame:
    """Aggregate rows into partial sessions with ``session_start``, ``session_end`` and a row count.

    Rows are grouped by key and by time buckets of ``gap_seconds``, which are too short to contain
    two sessions. Even a hot key produces at most one row per bucket, which protects the window in
    ``merge_sessions`` from skew.
    """
    grouped = df.groupBy(key, floor_time(col(time_col), gap_seconds).alias("_slot"))
    bounds = [
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
    ]
    return grouped.agg(*bounds, count("*").alias(count_col)).drop("_slot")


def merge_sessions(
    sessions_df: DataFrame, key: str, gap_seconds: int, count_col: str
) -> DataFrame:
    """Merge each key's partial or existing sessions that overlap or are within ``gap_seconds``."""
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") <= max_previous_end + duration(gap_seconds)
    return (
        sessions_df.withColumn("_starts", when(is_same_session, 0).otherwise(1))
        .withColumn("_session", F.sum("_starts").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum(count_col).alias(count_col),
        )
        .drop("_session")
    )
