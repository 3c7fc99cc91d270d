"""Incrementally maintain daily impression counts per advertiser."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, to_date, when

from feedmill.functions.times import overlaps_days
from feedmill.sources.versioned import VersionedTable
from feedmill.workspace import materialize

_KEYS = ("event_day", "advertiser_id")
_SCHEMA = (
    "event_day date, advertiser_id bigint, impressions bigint, late_impressions bigint, "
    "loads bigint, last_load date"
)


def get_daily_count_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the summary table, partitioned by event day. Its notes list the applied loads."""
    return VersionedTable(spark, path, _SCHEMA, partition_by=col("event_day"))


def merge_loads(table: VersionedTable, impressions: DataFrame) -> None:
    """Merge unapplied loads, oldest first. A load is all rows with the same landing date.

    Each load rewrites only the affected event days and is recorded in the same commit, so reruns
    and restarts are idempotent. A load must therefore be passed in full. If the impressions are
    partitioned by landing date, as ``load_day``, the partitions of applied loads are pruned.
    """
    applied_loads = table.notes().get("loads", [])
    landing_col = col("load_day" if "load_day" in impressions.columns else "landed_at")
    is_applied = overlaps_days(
        landing_col, landing_col, map(dt.date.fromisoformat, applied_loads)
    )
    counts = materialize(_counts_per_load(impressions.filter(~is_applied)))
    days_per_load = counts.groupBy(col("last_load").cast("string")).agg(
        collect_set(col("event_day").cast("string"))
    )
    for load_day, event_days in sorted(days_per_load.collect()):
        combined = table.read(event_days).unionByName(
            counts.filter(col("last_load") == load_day)
        )
        merged = combined.groupBy(*_KEYS).agg(
            *(
                F.sum(name).alias(name)
                for name in ("impressions", "late_impressions", "loads")
            ),
            F.max("last_load").alias("last_load"),
        )
        applied_loads = [*applied_loads, load_day]
        table.commit(merged, replacing=event_days, notes={"loads": applied_loads})


def _counts_per_load(impressions: DataFrame) -> DataFrame:
    counts = impressions.groupBy(
        to_date("event_time").alias("event_day"),
        "advertiser_id",
        to_date("landed_at").alias("last_load"),
    ).agg(count("*").alias("impressions"))
    late_count = when(
        col("last_load") > col("event_day"), col("impressions")
    ).otherwise(0)
    return counts.withColumns({"late_impressions": late_count, "loads": lit(1)})
