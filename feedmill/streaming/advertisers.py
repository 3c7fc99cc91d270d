"""Maintain the current advertiser table from a stream of advertiser updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from feedmill.sources.warehouse import ADVERTISER_TABLE_SCHEMA
from feedmill.streaming.sinks import KeyedTable, start_append


def advertiser_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each advertiser's latest record and input row count."""
    schema = f"{ADVERTISER_TABLE_SCHEMA}, rows_seen bigint"
    return KeyedTable(spark, path, schema, ["advertiser_id"])


def start_upsert_advertisers(
    updates_df: DataFrame,
    table: KeyedTable,
    quarantine_folder: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the record with the highest ``row_id`` per advertiser, regardless of arrival order.

    Rows with a null advertiser ID are quarantined.
    """
    has_id = col("advertiser_id").isNotNull()
    row = struct(*updates_df.drop("advertiser_id").columns)
    latest_df = (
        updates_df.filter(has_id)
        .groupBy("advertiser_id")
        .agg(max_by(row, "row_id").alias("row"), count("*").alias("rows_seen"))
        .select("advertiser_id", "row.*", "rows_seen")
    )
    rejected_df = updates_df.filter(~has_id).withColumn(
        "reason", lit("missing_advertiser_id")
    )
    return [
        table.start(latest_df, every),
        start_append(rejected_df, quarantine_folder, every),
    ]
