"""Streaming impression deduplication and delivery milestone alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedmill.jobs.impressions import dedupe_by_arrival
from feedmill.operators.joins import JoinSide
from feedmill.operators.sequences import OrderedGroups, in_ordered_groups
from feedmill.sources.appended import AppendTable
from feedmill.sources.warehouse import impression_table_schema
from feedmill.streaming.sinks import start_with_running_counts

MILESTONES = tuple(10**power for power in range(1, 19))

_IMPRESSION_ID_COLUMN = "impression_id"


def first_delivery_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the append-only table of deduplicated impressions written by ``start_dedupe``."""
    return AppendTable(spark, path, impression_table_schema())


def start_dedupe(
    impressions: DataFrame, table: AppendTable, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate by impression ID, keeping the first delivery and all rows with a null ID.

    IDs are never evicted from the state store, so duplicates are detected however late they arrive.
    ``dropDuplicates`` would keep an arbitrary row within a micro-batch rather than the earliest.
    """

    def dedupe_batch(batch: DataFrame, duplicate_counts_df: DataFrame) -> DataFrame:
        total = col("total")
        joined_df = JoinSide(duplicate_counts_df).join_to(
            batch, [_IMPRESSION_ID_COLUMN]
        )
        # Null out the IDs of unique rows so that ``dedupe_by_arrival`` skips them. Filtering them
        # out instead would make this a second, inner join that shuffles the batch again.
        masked_df = joined_df.withColumn(
            _IMPRESSION_ID_COLUMN, when(total.isNotNull(), col(_IMPRESSION_ID_COLUMN))
        )
        first_seen_df = (
            dedupe_by_arrival(masked_df, F.min)
            .filter(col("deliveries") == total)
            .drop("deliveries")
        )
        return joined_df.filter(total.isNull()).unionByName(first_seen_df).drop("total")

    return [
        start_with_running_counts(
            impressions, _IMPRESSION_ID_COLUMN, table, dedupe_batch, every, min_total=2
        )
    ]


def alert_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the append-only table of alerts written by ``start_delivery_alerts``."""
    schema = (
        "order_id bigint, milestone bigint, reached_at timestamp_ntz, delivered bigint"
    )
    return AppendTable(spark, path, schema)


def start_delivery_alerts(
    impressions: DataFrame, table: AppendTable, every: str | None = None
) -> list[StreamingQuery]:
    """Emit an alert when an order reaches 10, 100, 1000, ... delivered impressions.

    The stream must arrive in ``landed_at`` order.
    """
    deliveries_df = impressions.select("order_id", "landed_at").dropna()
    return [
        start_with_running_counts(
            deliveries_df, "order_id", table, _build_milestone_alerts, every
        )
    ]


def _build_milestone_alerts(batch: DataFrame, totals: DataFrame) -> DataFrame:
    count = col("count")
    delivered = col("delivered")

    def add_running_total(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        counts_df = df.groupBy("order_id", "landed_at").agg(F.sum(count).alias("count"))
        return groups.running_total(counts_df, ["landed_at"], count, "delivered")

    def is_crossed(milestone: Column) -> Column:
        return (delivered - count < milestone) & (milestone <= delivered)

    # Seed each order's running total with its prior count (its total minus this batch).
    # These rows have a null timestamp, so they sort first.
    prior_counts_df = totals.toDF("order_id", "count").union(
        batch.select("order_id", lit(-1))
    )
    history_df = batch.withColumn("count", lit(1)).unionByName(
        prior_counts_df, allowMissingColumns=True
    )
    return (
        in_ordered_groups(history_df, ["order_id"], "landed_at", add_running_total)
        .dropna(subset=["landed_at"])
        .withColumn("milestone", explode(F.filter(lit(list(MILESTONES)), is_crossed)))
        .withColumnRenamed("landed_at", "reached_at")
    )
