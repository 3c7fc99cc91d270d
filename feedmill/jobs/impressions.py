"""Maintain the impression table: deduplication, corrections, restatements and user keys."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, to_date, when

from feedmill.functions.delimited import split_quoted
from feedmill.functions.text import zero_pad
from feedmill.functions.times import overlaps_days
from feedmill.operators.joins import JoinSide
from feedmill.operators.lookups import unique_by_key
from feedmill.operators.ordering import row_index
from feedmill.operators.records import parse_lines, reject, type_fields
from feedmill.sources.lines import line_order
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.sinks import write_concurrently
from feedmill.sources.versioned import VersionedTable
from feedmill.sources.warehouse import impression_table_schema
from feedmill.workspace import materialize

_ID = ["impression_id"]


def drop_exact_duplicates(impressions: DataFrame) -> DataFrame:
    """Drop ``landed_at`` and deduplicate on all remaining columns."""
    return impressions.drop("landed_at").distinct()


def dedupe_by_arrival(
    impressions: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return one complete row per non-null impression id, with its ``deliveries`` count.

    ``agg_func`` is ``F.min`` to keep the earliest arrival or ``F.max`` to keep the latest. Ties on
    ``landed_at`` are broken by the remaining columns, so the result is independent of row order.
    """
    value_columns = [
        name for name in impressions.columns if name not in (*_ID, "landed_at")
    ]
    return (
        impressions.dropna(subset=_ID)
        .groupBy(*_ID)
        .agg(
            agg_func(struct("landed_at", *value_columns)).alias("row"),
            F.count("*").alias("deliveries"),
        )
        .select(*_ID, "row.*", "deliveries")
        .select(*impressions.columns, "deliveries")
    )


def dedupe_impressions(impressions: DataFrame) -> DataFrame:
    """Keep each impression's latest delivery so corrections apply. Null-id rows are all kept."""
    null_id_rows = impressions.filter(col("impression_id").isNull())
    return dedupe_by_arrival(impressions, F.max).unionByName(
        null_id_rows.withColumn("deliveries", lit(1))
    )


def assign_user_keys(impressions: DataFrame) -> DataFrame:
    """Assign users dense surrogate keys in first-arrival order, so keys are stable across loads."""
    users = (
        impressions.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    keyed = row_index(users, ["first_landed_at", "user_id"], "user_key")
    return keyed.withColumn("user_code", zero_pad("user_key"))


def get_impression_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the typed impression table, partitioned by event day."""
    return VersionedTable(spark, path, impression_table_schema(), to_date("event_time"))


def append_loads(table: VersionedTable, impressions: DataFrame) -> None:
    """Append each landing day's rows in separate files, as daily loads would.

    Loads are batched into shared writes because filtering for even one requires a full scan.
    """
    landed_at, staged = col("landed_at"), []

    def stage_batch(days: Sequence[dt.date]) -> None:
        batch_rows = impressions.filter(overlaps_days(landed_at, landed_at, days))
        staged.append(table.stage(batch_rows, files_by=to_date(landed_at)))

    write_concurrently(
        table.spark,
        [partial(stage_batch, days) for days in _batch_landing_days(impressions)],
    )
    table.publish(staged)


def _batch_landing_days(impressions: DataFrame) -> list[list[dt.date]]:
    """Group landing days into batches that need no more memory than the worst-case single day.

    Each task sorts the rows it writes, so a batch's rows per input split are capped at the largest
    row count of any one day in any one split. Loads that fill whole splits need very few batches.
    """
    day_splits = impressions.select(to_date("landed_at"), spark_partition_id()).toDF(
        "day", "split"
    )
    counts_by_day: dict[dt.date, dict[int, int]] = defaultdict(dict)
    for day, split, count in day_splits.groupBy("day", "split").count().collect():
        counts_by_day[day][split] = count
    max_split_rows = max(
        (max(counts.values()) for counts in counts_by_day.values()), default=0
    )

    batches = []
    while counts_by_day:
        days, batch_counts = [], Counter()
        for day in sorted(counts_by_day):
            if all(
                batch_counts[split] + count <= max_split_rows
                for split, count in counts_by_day[day].items()
            ):
                days.append(day)
                batch_counts.update(counts_by_day.pop(day))
        batches.append(days)
    return batches


def restate_day(table: VersionedTable, day: dt.date) -> None:
    """Deduplicate only the given day's partition, keeping each record's first delivery."""
    if day.isoformat() not in table.partitions():
        return
    rows = table.read([day.isoformat()])
    record_columns = [name for name in rows.columns if name != "landed_at"]
    first_deliveries = rows.groupBy(*record_columns).agg(
        F.min("landed_at").alias("landed_at")
    )
    table.commit(first_deliveries, replacing=[day.isoformat()])


def merge_feed(
    table: VersionedTable, lines: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Upsert feed lines by impression id, and return all table rows with their ``action``.

    The last valid line per id replaces all existing rows with that id ('updated') or is added
    ('inserted'); all other rows are 'kept'. Only partitions with replaced rows are rewritten.
    """
    upserts = table.stage(_parse_latest_records(lines, quarantine))
    upsert_ids = JoinSide(upserts.rows.select(*_ID))
    existing = table.read().select(*_ID, to_date("event_time").alias("day"))
    matched = materialize(upsert_ids.join_to(existing, _ID, "semi").distinct())
    affected_days = {
        day for (day,) in matched.select(col("day").cast("string")).distinct().collect()
    }

    unaffected_rows = table.read(table.partitions().keys() - affected_days)
    retained = table.stage(upsert_ids.join_to(table.read(affected_days), _ID, "anti"))
    table.publish([retained, upserts], replacing=affected_days)

    updated_ids = matched.select(*_ID).distinct().withColumn("action", lit("updated"))
    merged = upserts.rows.join(updated_ids, _ID, "left").fillna("inserted", ["action"])
    return (
        unaffected_rows.union(retained.rows)
        .withColumn("action", lit("kept"))
        .unionByName(merged)
    )


def _parse_latest_records(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    schema = impression_feed_schema()
    typed = type_fields(
        parse_lines(lines, split_quoted, len(schema), len(schema)), schema
    )
    validated = reject(
        typed, when(col("record.impression_id").isNull(), "missing_impression_id")
    )
    valid_records = quarantine.screen(validated).select(
        "record.*", "landed_at", line_order(lines)
    )
    return unique_by_key(valid_records, _ID, latest_by="line_order").drop("line_order")
