"""Plans that ingest raw text into tables and return the resulting table contents."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill.feeds import parse_source_lines
from feedmill.jobs import archive, ingest
from feedmill.jobs.incremental import FileLoader
from feedmill.layouts import SOURCE_FIELDS
from feedmill.plans.scratch import ScratchDir
from feedmill.reports.feed_quality import control_totals
from feedmill.sources.sinks import read_jsonl
from feedmill.sources.warehouse import read_raw, table_path

# Times of the first two scheduled incremental loads.
SCHEDULED_RUNS = (dt.datetime(2025, 2, 5), dt.datetime(2025, 2, 8))


def ingest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load completed impression files into a directory and a table, adding 15-second windows."""
    scratch = ScratchDir(spark, "ingest_impressions")
    source = table_path(data_dir, "impression_lines")
    outputs = scratch.outputs("both")
    ingest.ingest_impressions(spark, source, outputs, scratch.quarantine)
    return spark.table(outputs.table)


def ingest_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source into a directory and a table; return control totals for all six outputs."""
    scratch = ScratchDir(spark, "ingest_by_source")
    totals = []
    for kind in SOURCE_FIELDS:
        source = table_path(data_dir, f"{kind}_lines")
        outputs = scratch.outputs("both", kind)
        ingest.ingest_by_source(spark, kind, source, outputs, scratch.quarantine)
        table_df = spark.table(outputs.table)
        output_dfs = {
            "table": table_df,
            "file": read_jsonl(spark, outputs.folder, table_df.schema),
        }
        for destination, df in output_dfs.items():
            label_cols = [
                lit(kind).alias("source"),
                lit(destination).alias("destination"),
            ]
            totals.append(control_totals(df).select(*label_cols, "*"))
    return reduce(DataFrame.unionByName, totals)


def load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the country files into a typed table."""
    scratch = ScratchDir(spark, "load_countries")
    source = table_path(data_dir, "country_lines")
    outputs = scratch.outputs()
    ingest.load_countries(spark, source, outputs, scratch.quarantine)
    return spark.table(outputs.table)


def load_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the advertiser files into a typed table."""
    scratch = ScratchDir(spark, "load_advertisers")
    source = table_path(data_dir, "advertiser_lines")
    outputs = scratch.outputs()
    ingest.load_advertisers(spark, source, outputs, scratch.quarantine)
    return spark.table(outputs.table)


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the small impression feed into a table using the types in its schema file."""
    scratch = ScratchDir(spark, "apply_schema")
    source = table_path(data_dir, "small_impression_lines")
    outputs = scratch.outputs()
    ingest.apply_schema(spark, source, outputs, scratch.quarantine)
    return spark.table(outputs.table)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full and small impression feeds into one table with a common schema."""
    scratch = ScratchDir(spark, "conform_columns")
    full_feed_path = table_path(data_dir, "impression_lines")
    small_feed_path = table_path(data_dir, "small_impression_lines")
    outputs = scratch.outputs()
    ingest.conform_feeds(
        spark, full_feed_path, small_feed_path, outputs, scratch.quarantine
    )
    return spark.table(outputs.table)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine impression lines rejected by the plain comma split, then reprocess them."""
    scratch = ScratchDir(spark, "replay_quarantine")
    initial_quarantine = ScratchDir(spark, "first_load").quarantine
    initial_quarantine.screen(
        parse_source_lines(read_raw(spark, data_dir, "impression_lines"), "impression")
    )
    return ingest.replay_quarantine(
        spark, initial_quarantine.folder, scratch.outputs(), scratch.quarantine
    )


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load impression files in three incremental runs, simulating a restart during the second."""
    source = table_path(data_dir, "impression_lines")
    output_dir = ScratchDir(spark, "load_files").folder
    first_cutoff, second_cutoff = SCHEDULED_RUNS

    interrupted_loader = FileLoader(spark, source, output_dir)
    interrupted_loader.run(landed_before=first_cutoff)
    interrupted_loader.claim(landed_before=second_cutoff)
    interrupted_loader.load_records(interrupted_loader.parse_claimed())

    restarted_loader = FileLoader(spark, source, output_dir)
    restarted_loader.run(landed_before=second_cutoff)
    restarted_loader.run()
    return restarted_loader.report()


def archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the small feed's batches under timestamped names."""
    archive_dir = ScratchDir(spark, "archive_batch").path("archive")
    archive.archive_batch(
        spark, table_path(data_dir, "small_impression_lines"), archive_dir
    )
    return archive.read_archive(spark, archive_dir)
