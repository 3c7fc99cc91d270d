"""Table maintenance commands. An interrupted command is safe to rerun."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from feedmill.functions.times import midnight
from feedmill.jobs import advertisers as advertiser_jobs
from feedmill.jobs import compaction, daily_counts, enrich, export, star_schema
from feedmill.jobs import impressions as impression_jobs
from feedmill.sources.lines import read_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.versioned import VersionedTable
from feedmill.sources.warehouse import load_advertisers, load_impressions


def export_impressions(spark: SparkSession, impressions: str, folder: str) -> None:
    """Export typed impressions as CSV feed files plus a schema file, for a lossless round trip."""
    export.export_csv(
        load_impressions(spark.read, impressions), impression_feed_schema(), folder
    )


def store_impressions(spark: SparkSession, impressions: str, table_folder: str) -> None:
    """Append typed impressions to a table partitioned by event day."""
    table = impression_jobs.get_impression_table(spark, table_folder)
    table.commit(load_impressions(spark.read, impressions))


def restate_day(spark: SparkSession, table_folder: str, day: dt.date) -> None:
    """Deduplicate one daily partition of an impression table."""
    table = _require_table_exists(
        impression_jobs.get_impression_table(spark, table_folder)
    )
    impression_jobs.restate_day(table, day)


def compact_impressions(
    spark: SparkSession, table_folder: str, max_rows: int = compaction.MAX_ROWS_PER_FILE
) -> None:
    """Rewrite impression table partitions that have too many files or oversized files."""
    compaction.compact(
        _require_table_exists(
            impression_jobs.get_impression_table(spark, table_folder)
        ),
        max_rows,
    )


def extract_dimensions(spark: SparkSession, impressions: str, folder: str) -> None:
    """Losslessly normalize typed impressions into a fact table and dimension tables."""
    star_schema.extract_dimensions(load_impressions(spark.read, impressions), folder)


def merge_feed(
    spark: SparkSession, source: str, table_folder: str, quarantine: Quarantine
) -> None:
    """Merge a corrected 29-field feed into an impression table on impression ID."""
    table = impression_jobs.get_impression_table(spark, table_folder)
    impression_jobs.merge_feed(table, read_lines(spark, source), quarantine)


def merge_daily_counts(
    spark: SparkSession,
    impressions: str,
    table_folder: str,
    before: dt.date | None = None,
) -> None:
    """Incrementally merge unprocessed daily loads into the daily counts per advertiser.

    Each day is merged only once, so loads on or after ``before`` (default: today, UTC) are deferred.
    """
    is_before_cutoff = col("landed_at") < midnight(
        before or dt.datetime.now(dt.UTC).date()
    )
    table = daily_counts.get_daily_count_table(spark, table_folder)
    daily_counts.merge_loads(
        table, load_impressions(spark.read, impressions).filter(is_before_cutoff)
    )


def upsert_advertisers(
    spark: SparkSession,
    source: str,
    table_folder: str,
    quarantine: Quarantine,
    advertisers: str | None = None,
) -> None:
    """Upsert advertiser files into the current table, optionally seeded from advertiser loads."""
    table = advertiser_jobs.get_current_table(spark, table_folder)
    if advertisers and table.version == 0:
        advertiser_jobs.initialize_current_table(
            table, load_advertisers(spark.read, advertisers)
        )
    advertiser_jobs.upsert_advertisers(table, read_lines(spark, source), quarantine)


def advertiser_history(
    spark: SparkSession, advertisers: str, table_folder: str
) -> None:
    """Rebuild the SCD Type 2 advertiser dimension, with a validity period for each version."""
    table = advertiser_jobs.get_history_table(spark, table_folder)
    advertiser_jobs.rebuild_history(table, load_advertisers(spark.read, advertisers))


def append_enriched(
    spark: SparkSession, impressions: str, advertisers: str, table_folder: str
) -> None:
    """Enrich typed impressions with current advertisers, separating matched and unmatched rows."""
    enrich.append_enriched(
        enrich.get_enriched_table(spark, table_folder),
        load_impressions(spark.read, impressions),
        load_advertisers(spark.read, advertisers),
    )


def backfill_advertisers(
    spark: SparkSession, advertisers: str, table_folder: str
) -> None:
    """Backfill stored impressions with late-arriving advertiser records."""
    table = _require_table_exists(enrich.get_enriched_table(spark, table_folder))
    enrich.backfill_advertisers(table, load_advertisers(spark.read, advertisers))


def _require_table_exists(table: VersionedTable) -> VersionedTable:
    if table.version == 0:
        raise FileNotFoundError(f"no table has been committed at {table.path}")
    return table
