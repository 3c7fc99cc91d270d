"""Plans that enrich facts through dimension lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.times import time_literal
from feedmill.jobs import enrich, mart, staff
from feedmill.layouts import SMALL_IMPRESSION_FIELDS
from feedmill.plans.scratch import ScratchDir
from feedmill.sources.warehouse import (
    read_advertisers,
    read_impressions,
    read_raw,
    table_path,
)

# Cutoff for the backfill plan's first pass, which only uses advertisers loaded before this time.
FIRST_PASS = dt.datetime(2025, 2, 5)

_DIMENSIONS = ("country", "advertiser")
_STAFF = ("employee", "department")


def enrich_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw impression, country and advertiser files into a table of 62 string columns."""
    scratch = ScratchDir(spark, "enrich_impressions")
    input_paths = _line_table_paths(data_dir, *enrich.INPUT_KINDS)
    outputs = scratch.outputs()
    enrich.enrich_impressions(spark, *input_paths, outputs, scratch.quarantine)
    return spark.table(outputs.table)


def enrich_quoted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the 29-field feed, whose values may be quoted, into a table that keeps ``line_id``."""
    scratch = ScratchDir(spark, "enrich_quoted_feed")
    outputs = scratch.outputs()
    input_paths = _line_table_paths(data_dir, "small_impression", *_DIMENSIONS)
    feed_options = {"fields": SMALL_IMPRESSION_FIELDS, "quoted": True}
    enrich.enrich_impressions(
        spark,
        *input_paths,
        outputs,
        scratch.quarantine,
        keep_line_id=True,
        **feed_options,
    )
    return spark.table(outputs.table)


def load_reporting_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated impressions from both raw feeds by day, country and advertiser."""
    input_paths = _line_table_paths(
        data_dir, "impression", "small_impression", *_DIMENSIONS
    )
    return mart.load_reporting_mart(
        spark, *input_paths, ScratchDir(spark, "load_reporting_mart").folder
    )


def enrich_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich typed impressions with their advertiser, country served and billing currency."""
    return enrich.enrich_star(
        read_impressions(spark, data_dir),
        read_advertisers(spark, data_dir),
        read_raw(spark, data_dir, "country_lines"),
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each impression with the advertiser version known as of its event time."""
    return enrich.enrich_as_of(
        read_impressions(spark, data_dir), read_advertisers(spark, data_dir)
    )


def backfill_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich impressions with advertisers loaded before ``FIRST_PASS``, then backfill.

    The backfill retries unmatched rows against all advertisers.
    """
    advertisers_df = read_advertisers(spark, data_dir)
    initial_advertisers_df = advertisers_df.filter(
        col("loaded_at") < time_literal(FIRST_PASS)
    )
    table = enrich.get_enriched_table(
        spark, ScratchDir(spark, "backfill_advertisers").path("enriched")
    )
    enrich.append_enriched(
        table, read_impressions(spark, data_dir), initial_advertisers_df
    )
    enrich.backfill_advertisers(table, advertisers_df)
    return table.read()


def enrich_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employees to their departments, quarantining unmatched employees."""
    scratch = ScratchDir(spark, "enrich_employees")
    input_paths = _line_table_paths(data_dir, *_STAFF)
    return staff.enrich_employees(
        spark, *input_paths, scratch.path("out"), scratch.quarantine
    )


def lookup_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append department fields to each employee's fields, quarantining unmatched employees."""
    scratch = ScratchDir(spark, "lookup_positional")
    input_paths = _line_table_paths(data_dir, *_STAFF)
    return staff.lookup_positional(
        spark, *input_paths, scratch.path("out"), scratch.quarantine
    )


def _line_table_paths(data_dir: str, *kinds: str) -> list[str]:
    return [table_path(data_dir, f"{kind}_lines") for kind in kinds]
