"""Plans that replay the warehouse through a streaming job and return the job's final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.layouts import ADVERTISER_ATTRIBUTES, IMPRESSION_FILE_PATTERN
from feedmill.plans.scratch import ScratchDir
from feedmill.sources.warehouse import (
    read_advertisers,
    read_impressions,
    read_raw,
    table_path,
)
from feedmill.streaming import advertisers, deliveries, ingest, matching, windows
from feedmill.streaming.replay import replay_files, replay_tables


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming file ingestion and return the resulting impression table."""
    scratch = ScratchDir(spark, "stream_ingest")
    outputs = scratch.outputs("both")
    rejects = scratch.path("rejects")
    checkpoint = scratch.path("checkpoint")
    replay_files(
        read_raw(spark, data_dir, "impression_lines"),
        lambda lines: ingest.start_ingest(lines, outputs, rejects, checkpoint),
        IMPRESSION_FILE_PATTERN,
    )
    return spark.table(outputs.table)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of impression files and return the resulting table of 62 string columns."""
    scratch = ScratchDir(spark, "stream_enrich")
    table = ingest.enriched_line_table(spark, scratch.path("enriched"))
    dim_paths = table_path(data_dir, "country_lines"), table_path(
        data_dir, "advertiser_lines"
    )
    replay_files(
        read_raw(spark, data_dir, "impression_lines"),
        lambda lines: ingest.start_enrich(
            lines, *dim_paths, table, scratch.path("rejects")
        ),
    )
    return table.read()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count per word as text files arrive."""
    table = ingest.word_table(
        spark, ScratchDir(spark, "stream_word_count").path("counts")
    )
    lines = read_raw(spark, data_dir, "text_lines")
    replay_files(lines, lambda stream: ingest.start_word_count(stream, table))
    return table.read()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per advertiser and 15-second window, updating as late rows arrive."""
    table = windows.window_count_table(
        spark, ScratchDir(spark, "stream_window_counts").path("counts")
    )
    impressions = read_impressions(spark, data_dir).select(
        "event_time", "advertiser_id", "landed_at"
    )
    replay_tables(
        [impressions], lambda stream: windows.start_window_counts(stream, table)
    )
    return table.read()


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time impressions per country in sliding windows; route late rows to a side table."""
    scratch = ScratchDir(spark, "stream_late_split")
    counts_dir = scratch.path("counts")
    late_dir = scratch.path("late")
    impressions = read_impressions(spark, data_dir)
    replay_tables(
        [impressions],
        lambda stream: windows.start_window_counts_with_late_output(
            stream, counts_dir, late_dir
        ),
    )
    closed_windows = windows.read_closed_windows(spark, counts_dir)
    return closed_windows.unionByName(windows.read_open_windows(spark, counts_dir))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize impressions per user, extending and merging sessions as rows arrive."""
    table = windows.session_table(
        spark, ScratchDir(spark, "stream_sessions").path("sessions")
    )
    impressions = read_impressions(spark, data_dir).select(
        "event_time", "user_id", "landed_at"
    )
    replay_tables([impressions], lambda stream: windows.start_sessions(stream, table))
    return table.read()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each impression."""
    table = deliveries.first_delivery_table(
        spark, ScratchDir(spark, "stream_dedupe").path("passed")
    )
    impressions = read_impressions(spark, data_dir)
    replay_tables([impressions], lambda stream: deliveries.start_dedupe(stream, table))
    return table.read()


def stream_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an order's impression count reaches a power of ten."""
    table = deliveries.alert_table(
        spark, ScratchDir(spark, "stream_delivery_alerts").path("alerts")
    )
    impressions = read_impressions(spark, data_dir).select("order_id", "landed_at")
    replay_tables(
        [impressions], lambda stream: deliveries.start_delivery_alerts(stream, table)
    )
    return table.read()


def stream_match_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed lines to loaded rows on impression id, with arrivals at most six hours apart."""
    output_dir = ScratchDir(spark, "stream_match_feeds").path("matches")
    lines = read_raw(spark, data_dir, "small_impression_lines")
    impressions = read_impressions(spark, data_dir).select(
        "impression_id", "advertiser_id", "landed_at"
    )
    replay_tables(
        [lines, impressions],
        lambda *streams: matching.start_matching(*streams, output_dir),
    )
    return matching.read_matches(spark, output_dir).drop("file_name")


def stream_upsert_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of advertiser loads and return the current advertiser table."""
    scratch = ScratchDir(spark, "stream_upsert_advertisers")
    table = advertisers.advertiser_table(spark, scratch.path("advertisers"))
    replay_tables(
        [read_advertisers(spark, data_dir)],
        lambda stream: advertisers.start_upsert_advertisers(
            stream, table, scratch.path("rejects")
        ),
        arrival="loaded_at",
    )
    return table.read().select(
        "advertiser_id", "row_id", *ADVERTISER_ATTRIBUTES, "loaded_at", "rows_seen"
    )
