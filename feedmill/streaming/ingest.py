"""Streaming ingest, enrichment and word count jobs for lines read by ``stream_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.feeds import FeedFormat
from feedmill.jobs.enrich import enrich_lines, get_prefixed_names
from feedmill.jobs.ingest import assign_impression_windows
from feedmill.jobs.words import count_words
from feedmill.operators.records import accepted, string_schema
from feedmill.sources.appended import AppendTable
from feedmill.sources.quarantine import rejected_lines
from feedmill.sources.sinks import JSON_OPTIONS, Outputs, table_folder
from feedmill.streaming.dimensions import IncrementalDimension
from feedmill.streaming.sinks import (
    KeyedTable,
    create_stream_writer,
    start_append,
    start_foreach_batch,
)


def start_ingest(
    lines: DataFrame,
    outputs: Outputs,
    quarantine_folder: str,
    checkpoint: str,
    every: str | None = None,
    feed: FeedFormat = FeedFormat(),
) -> list[StreamingQuery]:
    """Ingest impressions from a stream of lines. Late data is never dropped.

    Each output is a file sink with its own checkpoint, so it receives every line exactly once even
    if the job stops after only some sinks have committed a batch. Outputs must have no other writer.
    """
    parsed_df = feed.parse(lines, "impression")
    records = assign_impression_windows(accepted(parsed_df), feed.fields)
    queries = [start_append(rejected_lines(parsed_df), quarantine_folder, every)]
    if outputs.to_files:
        writer = create_stream_writer(records, f"{checkpoint}/files", every)
        queries.append(
            writer.format("json").options(**JSON_OPTIONS).start(outputs.folder)
        )
    if outputs.to_table:
        writer = create_stream_writer(records, f"{checkpoint}/table", every).format(
            "parquet"
        )
        if path := table_folder(
            lines.sparkSession, outputs.table, outputs.table_location
        ):
            writer = writer.option("path", path)
        queries.append(writer.toTable(outputs.table))
    return queries


def enriched_line_table(
    spark: SparkSession, path: str, feed: FeedFormat = FeedFormat()
) -> AppendTable:
    """Return the append-only table of enriched impressions. All columns are strings."""
    impression_cols = [f"impression_{name}" for name in feed.fields]
    return AppendTable(
        spark,
        path,
        string_schema(impression_cols + get_prefixed_names("country", "advertiser")),
    )


def start_enrich(
    lines: DataFrame,
    country_source: str,
    advertiser_source: str,
    table: AppendTable,
    quarantine_folder: str,
    every: str | None = None,
    feed: FeedFormat = FeedFormat(),
) -> list[StreamingQuery]:
    """Enrich a stream of impression lines with the country and advertiser dimensions.

    New dimension files take effect from the next micro-batch. Rejected lines are written to the
    ``impression``, ``country`` and ``advertiser`` subdirectories of ``quarantine_folder``.
    """
    dimensions = {
        kind: IncrementalDimension(
            table.spark,
            source,
            kind,
            feed,
            f"{table.path}/_{kind}",
            f"{quarantine_folder}/{kind}",
        )
        for kind, source in {
            "country": country_source,
            "advertiser": advertiser_source,
        }.items()
    }

    def enrich_batch(batch: DataFrame) -> DataFrame:
        lookups = {kind: dimension.lookup() for kind, dimension in dimensions.items()}
        return enrich_lines(feed.parse_keyed(batch), lookups, feed)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.append_once(batch_id, lambda: enrich_batch(batch))

    rejected_df = rejected_lines(feed.parse_keyed(lines))
    return [
        start_foreach_batch(lines, table.path, append_batch, every),
        start_append(rejected_df, f"{quarantine_folder}/impression", every),
    ]


def word_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of running counts, keyed by word."""
    return KeyedTable(spark, path, "word string, count bigint", ["word"])


def start_word_count(
    lines: DataFrame, table: KeyedTable, every: str | None = None
) -> list[StreamingQuery]:
    """Update the running word counts as new lines arrive."""
    return [table.start(count_words(lines), every)]
