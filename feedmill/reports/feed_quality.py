"""Quality reports for landed files and loaded tables: malformed, missing, duplicate, late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    rint,
    sha2,
    struct,
    to_date,
    unhex,
    when,
)

from feedmill.feeds import extract_feed_ids
from feedmill.functions.delimited import has_fields, extract_field
from feedmill.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    duration,
    floor_time,
    micros_between,
)
from feedmill.functions.values import parse_time
from feedmill.layouts import IMPRESSION_FIELDS, WINDOW_SECONDS
from feedmill.operators.ordering import values_at_ranks
from feedmill.operators.records import column
from feedmill.operators.sequences import OrderedGroups

LINE_CLASSES = ("blank", "short", "long", "bad_time", "good")
LAG_PERCENTILES = (50, 95, 99)


def feed_quality_report(impression_lines: DataFrame) -> DataFrame:
    """Count each file's lines by the first validation check they fail.

    ``resent_lines`` counts non-blank lines that duplicate an earlier line in any file.
    """
    line = col("line")
    line_class = (
        when(line == "", "blank")
        .when(~has_fields(line, len(IMPRESSION_FIELDS)), "short")
        .when(has_fields(line, len(IMPRESSION_FIELDS) + 1), "long")
        .when(parse_time(extract_field(line, 0)).isNull(), "bad_time")
        .otherwise("good")
    )
    class_counts = (
        impression_lines.withColumn("class", line_class)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *(
                count_if(col("class") == name).alias(f"{name}_lines")
                for name in LINE_CLASSES
            ),
        )
    )
    # Deduplicate by hash to avoid shuffling the full line text.
    first_seen_counts = (
        impression_lines.filter(line != "")
        .groupBy(unhex(sha2(line, 256)))
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("originals"))
    )
    resent_count = (
        col("total_lines") - col("blank_lines") - coalesce("originals", lit(0))
    )
    file_stats = class_counts.join(first_seen_counts, "file_name", "left")
    return file_stats.withColumn("resent_lines", resent_count).drop("originals")


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Count rejected lines per file and reason, including the first line as a sample."""
    first_rejected = F.min(struct("line_id", "line"))
    return quarantined.groupBy("file_name", "reason").agg(
        F.count("*").alias("lines"),
        first_rejected["line_id"].alias("first_line_id"),
        first_rejected["line"].alias("first_line"),
    )


def control_totals(records: DataFrame) -> DataFrame:
    """Return row, null and empty-string counts for each string field, numbered from 1."""
    values = records.select(posexplode(array("*")).alias("place", "value"), lit(1))
    # Placeholder rows ensure every field is reported even if the input is empty.
    placeholders = records.sparkSession.range(
        0, len(records.columns), numPartitions=1
    ).select(col("id").cast("int"), lit(None), lit(0))
    weighted = values.union(placeholders).toDF("place", "value", "rows")
    return weighted.groupBy((col("place") + 1).alias("field_no")).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.count("value")).alias("null_count"),
        count_if(col("value") == "").alias("empty_count"),
    )


def reconcile_feed(small_lines: DataFrame, impressions: DataFrame) -> DataFrame:
    """Report discrepancies between the landed feed and the loaded table by impression id."""

    def aggregate_by_id(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("impression_id").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.max("creative_version").alias(f"{prefix}_version"),
        )

    feed_stats = aggregate_by_id(extract_feed_ids(small_lines), "feed")
    table_stats = aggregate_by_id(impressions.dropna(subset=["impression_id"]), "table")
    status = (
        when(col("table_rows").isNull(), "feed_only")
        .when(col("feed_rows").isNull(), "table_only")
        .when(~col("feed_version").eqNullSafe(col("table_version")), "version_differs")
        .when(col("feed_rows") != col("table_rows"), "count_differs")
    )
    count_cols = ["feed_rows", "table_rows"]
    version_cols = ["feed_version", "table_version"]
    return (
        feed_stats.join(table_stats, "impression_id", "full")
        .select("impression_id", status.alias("status"), *count_cols, *version_cols)
        .dropna(subset=["status"])
        .fillna(0, count_cols)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile string and bigint columns: null, empty and distinct counts, max length and mode."""
    col_names = [name for name, dtype in df.dtypes if dtype in ("string", "bigint")]
    string_df = df.select(*(column(name).cast("string") for name in col_names))
    values = string_df.unpivot([], None, "column_name", "value")
    value_counts = values.groupBy("column_name", "value").count()
    # Placeholder rows ensure every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(col_names)).alias("column_name"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def traffic_gaps(
    impressions: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find feed outages (runs of empty windows) and the traffic just before and after each."""
    start = col("window_start")
    prev_start = col("previous.window_start")
    window_counts = impressions.groupBy(
        floor_time(col("event_time"), window_seconds).alias("window_start")
    ).count()
    elapsed_windows = micros_between(prev_start, start) / (
        window_seconds * MICROS_PER_SECOND
    )
    daily_blocks = OrderedGroups(keys=[], block=to_date(start))
    return (
        daily_blocks.with_previous(window_counts, ["window_start"], ["count"])
        .filter(start > prev_start + duration(window_seconds))
        .select(
            (prev_start + duration(window_seconds)).alias("gap_start"),
            start.alias("gap_end"),
            (rint(elapsed_windows).cast("bigint") - 1).alias("empty_windows"),
            col("previous.count").alias("impressions_before"),
            col("count").alias("impressions_after"),
        )
    )


def arrival_lag_report(
    impressions: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Report ingestion lag per event hour, with exact percentiles in microseconds."""
    event_time = col("event_time")
    lag = col("lag")
    lags = impressions.select(
        floor_time(event_time, HOUR).alias("event_hour"),
        micros_between(event_time, col("landed_at")).alias("lag"),
    )
    totals = lags.groupBy("event_hour").agg(
        F.count("*").alias("impressions"),
        count_if(lag < 0).alias("early_rows"),
        count_if(lag > late_after_seconds * MICROS_PER_SECOND).alias("late_rows"),
        F.max(lag).alias("max_lag_us"),
    )
    ranks = {f"p{p}_lag_us": lambda size, p=p: size * p / 100 for p in LAG_PERCENTILES}
    hourly_stats = totals.join(
        values_at_ranks(lags, ["event_hour"], "lag", ranks), "event_hour"
    )
    count_cols = ["impressions", "early_rows", "late_rows"]
    return hourly_stats.select("event_hour", *count_cols, *ranks, "max_lag_us")
