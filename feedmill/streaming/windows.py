"""Streaming counts over event-time windows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    hour,
    lit,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.times import (
    HOUR,
    MINUTE,
    duration,
    from_instant,
    to_instant,
    overlaps_days,
)
from feedmill.layouts import SESSION_GAP_SECONDS, WINDOW_SECONDS
from feedmill.operators.joins import join_unique
from feedmill.operators.windows import merge_sessions, build_partial_sessions
from feedmill.streaming.sinks import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    start_append,
    start_foreach_batch,
)
from feedmill.workspace import materialize

_WINDOW_BOUNDS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"


def window_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of impression counts per window and advertiser, partitioned by date."""
    return KeyedTable(
        spark,
        path,
        f"{_WINDOW_BOUNDS_SCHEMA}, advertiser_id bigint, impressions bigint",
        keys=["window_start", "advertiser_id"],
        partition_by=to_date("window_start"),
    )


def start_window_counts(
    impressions: DataFrame,
    table: KeyedTable,
    seconds: int = WINDOW_SECONDS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain tumbling window counts, updating them when late events arrive.

    There is no watermark, so every window stays in the state store. Use
    ``start_window_counts_with_late_output`` to finalize windows.
    """
    events_df = impressions.select(
        to_instant(col("event_time")).alias("time"), "advertiser_id"
    )
    counts_df = events_df.groupBy(
        F.window("time", f"{seconds} seconds"), "advertiser_id"
    ).count()
    return [table.start(_flatten_window_counts(counts_df, "advertiser_id"), every)]


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of user sessions, partitioned by session end date.

    The log also stores start and end dates, as Spark cannot push TIMESTAMP_NTZ filters to Parquet.
    """
    schema = (
        "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
        f"impressions bigint, {TOMBSTONE_COLUMN} boolean, _first_day date, _last_day date"
    )
    return KeyedTable(
        spark, path, schema, ["user_id", "session_end"], to_date("session_end")
    )


def start_sessions(
    impressions: DataFrame,
    table: KeyedTable,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Sessionize impressions incrementally. A late event may extend a session or merge two.

    Each batch reads only the stored sessions for its users near its event times. It upserts the
    sessions that changed and writes tombstones for those merged into a longer session.
    """

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.upsert(
                _compute_session_changes(batch_df, table, gap_seconds), batch_id
            )

    return [start_foreach_batch(impressions, table.log.path, upsert_sessions, every)]


def _compute_session_changes(
    batch_df: DataFrame, table: KeyedTable, gap_seconds: int
) -> DataFrame:
    start = col("session_start")
    end = col("session_end")
    gap = duration(gap_seconds)
    events_df = batch_df.dropna(subset=["user_id"])
    partial_sessions_df = materialize(
        build_partial_sessions(
            events_df, "user_id", "event_time", gap_seconds, "impressions"
        )
    )
    affected_day = explode(sequence(to_date(start - gap), to_date(end + gap)))
    days = sorted(
        day for (day,) in partial_sessions_df.select(affected_day).distinct().collect()
    )
    candidate_partitions = [
        name for name in table.log.partitions() if days and name >= str(days[0])
    ]
    overlaps_batch = overlaps_days(col("_first_day"), col("_last_day"), days)
    candidates_df = table.log.read(candidate_partitions).filter(overlaps_batch)
    users_df = partial_sessions_df.select("user_id").distinct()
    existing_df = materialize(
        table.resolve(join_unique(candidates_df, users_df, ["user_id"], "semi"))
    )

    merged_df = merge_sessions(
        partial_sessions_df.unionByName(existing_df),
        "user_id",
        gap_seconds,
        "impressions",
    )
    combined_df = merged_df.withColumn(TOMBSTONE_COLUMN, lit(False)).union(
        existing_df.select("*", lit(True))
    )
    sessions_df = combined_df.groupBy("user_id", "session_end").agg(
        F.min(start).alias("session_start"),
        F.max("impressions").alias("impressions"),
        bool_and(TOMBSTONE_COLUMN).alias(TOMBSTONE_COLUMN),
        ((count("*") == 1) | (F.min("impressions") < F.max("impressions"))).alias(
            "has_changed"
        ),
    )
    date_columns = {"_first_day": to_date(start), "_last_day": to_date(end)}
    return sessions_df.filter("has_changed").withColumns(date_columns)


def start_window_counts_with_late_output(
    impressions: DataFrame,
    counts_dir: str,
    late_events_dir: str,
    window_seconds: int = MINUTE,
    slide_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = HOUR,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Count impressions per country in sliding windows, and write each window once it is closed.

    Rows that arrive more than ``lateness_seconds`` after their event time are written unchanged to
    ``late_events_dir`` and are not counted. Rows must arrive in ``landed_at`` order.
    """
    is_late = col("landed_at") > col("event_time") + duration(lateness_seconds)

    def with_watermark(df: DataFrame, time_column: str) -> DataFrame:
        timestamped_df = df.select(
            to_instant(col(time_column)).alias("time"), "country_id"
        )
        return timestamped_df.withWatermark("time", f"{lateness_seconds} seconds")

    # A future event time would advance the watermark past rows that are still on time. Spark uses
    # the minimum of multiple watermarks, so a second watermark on arrival time caps it.
    # That branch drops all its rows, filtering on time to prevent pushdown below the watermark.
    events_df = with_watermark(impressions.filter(~is_late), "event_time")
    arrival_watermark_df = with_watermark(impressions, "landed_at").filter(
        hour("time") < 0
    )
    window = F.window("time", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    counts_df = (
        events_df.union(arrival_watermark_df).groupBy(window, "country_id").count()
    )
    return [
        start_append(
            _flatten_window_counts(counts_df, "country_id"), counts_dir, every
        ),
        start_append(impressions.filter(is_late), late_events_dir, every),
    ]


def read_closed_windows(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Read the final counts written by ``start_window_counts_with_late_output``."""
    schema = f"{_WINDOW_BOUNDS_SCHEMA}, country_id string, impressions bigint"
    return spark.read.schema(schema).parquet(counts_dir)


def read_open_windows(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Read the partial counts of open windows from the query's checkpointed state."""
    state_df = spark.read.format("statestore").load(f"{counts_dir}/_checkpoint")
    return _flatten_window_counts(state_df.select("key.*", "value.count"), "country_id")


def _flatten_window_counts(counts_df: DataFrame, key: str) -> DataFrame:
    return counts_df.select(
        from_instant(col("window.start")).alias("window_start"),
        from_instant(col("window.end")).alias("window_end"),
        key,
        col("count").alias("impressions"),
    )
