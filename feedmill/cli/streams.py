"""Commands that run Structured Streaming jobs on files arriving in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmill.feeds import FeedFormat
from feedmill.layouts import (
    IMPRESSION_FIELDS,
    IMPRESSION_FILE_PATTERN,
    SESSION_GAP_SECONDS,
    WINDOW_SECONDS,
)
from feedmill.sources.lines import stream_lines, stream_reader
from feedmill.sources.sinks import Outputs
from feedmill.sources.warehouse import load_advertisers, load_impressions
from feedmill.streaming import deliveries, ingest, windows
from feedmill.streaming.advertisers import advertiser_table, start_upsert_advertisers
from feedmill.streaming.matching import start_matching
from feedmill.streaming.sinks import await_all


def stream_ingest(
    spark: SparkSession,
    source: str,
    outputs: Outputs,
    quarantine_folder: str,
    checkpoint: str,
    pattern: str = IMPRESSION_FILE_PATTERN,
    fields: Sequence[str] = IMPRESSION_FIELDS,
    quoted: bool = False,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Ingest impression files as they arrive, writing each line exactly once to each output."""
    lines_df = stream_lines(spark, source, pattern, batch_bytes)
    feed_format = FeedFormat(fields, quoted)
    await_all(
        ingest.start_ingest(
            lines_df, outputs, quarantine_folder, checkpoint, every, feed_format
        )
    )


def stream_enrich(
    spark: SparkSession,
    source: str,
    country_source: str,
    advertiser_source: str,
    table_folder: str,
    quarantine_folder: str,
    pattern: str = IMPRESSION_FILE_PATTERN,
    fields: Sequence[str] = IMPRESSION_FIELDS,
    quoted: bool = False,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Enrich incoming impression files with country and advertiser data as of processing time."""
    lines_df = stream_lines(spark, source, pattern, batch_bytes)
    feed_format = FeedFormat(fields, quoted)
    dimension_sources = country_source, advertiser_source
    table = ingest.enriched_line_table(spark, table_folder, feed_format)
    await_all(
        ingest.start_enrich(
            lines_df, *dimension_sources, table, quarantine_folder, every, feed_format
        )
    )


def stream_word_count(
    spark: SparkSession,
    source: str,
    table_folder: str,
    pattern: str = "*",
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Maintain running word counts as text files arrive."""
    lines_df = stream_lines(spark, source, pattern, batch_bytes)
    await_all(
        ingest.start_word_count(lines_df, ingest.word_table(spark, table_folder), every)
    )


def stream_window_counts(
    spark: SparkSession,
    impressions: str,
    table_folder: str,
    seconds: int = WINDOW_SECONDS,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Count impressions per advertiser and event-time window, updating counts for late data."""
    stream_df = load_impressions(stream_reader(spark, batch_bytes), impressions)
    table = windows.window_count_table(spark, table_folder)
    await_all(windows.start_window_counts(stream_df, table, seconds, every))


def stream_late_split(
    spark: SparkSession,
    impressions: str,
    count_folder: str,
    late_folder: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Emit counts by country once per closed sliding window, and write late rows separately."""
    stream_df = load_impressions(stream_reader(spark, batch_bytes), impressions)
    await_all(
        windows.start_window_counts_with_late_output(
            stream_df, count_folder, late_folder, every=every
        )
    )


def stream_sessions(
    spark: SparkSession,
    impressions: str,
    table_folder: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Sessionize impressions by user, extending and merging sessions when late rows arrive."""
    stream_df = load_impressions(stream_reader(spark, batch_bytes), impressions)
    table = windows.session_table(spark, table_folder)
    await_all(windows.start_sessions(stream_df, table, gap_seconds, every))


def stream_dedupe(
    spark: SparkSession,
    impressions: str,
    table_folder: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Deduplicate the stream, keeping the first delivery of each impression."""
    stream_df = load_impressions(stream_reader(spark, batch_bytes), impressions)
    table = deliveries.first_delivery_table(spark, table_folder)
    await_all(deliveries.start_dedupe(stream_df, table, every))


def stream_delivery_alerts(
    spark: SparkSession,
    impressions: str,
    table_folder: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Emit an alert whenever an order's delivered impression count reaches a power of ten."""
    stream_df = load_impressions(stream_reader(spark, batch_bytes), impressions)
    table = deliveries.alert_table(spark, table_folder)
    await_all(deliveries.start_delivery_alerts(stream_df, table, every))


def stream_match_feeds(
    spark: SparkSession,
    source: str,
    impressions: str,
    folder: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Join the 29-field feed to loaded impressions on impression ID, within six hours."""
    lines_df = stream_lines(spark, source, batch_bytes=batch_bytes)
    impressions_df = load_impressions(stream_reader(spark, batch_bytes), impressions)
    await_all(start_matching(lines_df, impressions_df, folder, every=every))


def stream_upsert_advertisers(
    spark: SparkSession,
    advertisers: str,
    table_folder: str,
    quarantine_folder: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Upsert each advertiser's most recently loaded record, even if loads arrive out of order."""
    loads_df = load_advertisers(stream_reader(spark, batch_bytes), advertisers)
    table = advertiser_table(spark, table_folder)
    await_all(start_upsert_advertisers(loads_df, table, quarantine_folder, every))
