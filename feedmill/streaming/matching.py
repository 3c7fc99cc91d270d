"""Confirm delivery with a stream-stream join between feed lines and loaded impressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from feedmill.feeds import extract_feed_ids
from feedmill.functions.times import HOUR, duration, floor_time, to_instant
from feedmill.streaming.sinks import start_append

_MATCH_SCHEMA = (
    "line_id bigint, impression_id string, advertiser_id bigint, "
    "feed_landed_at timestamp_ntz, table_landed_at timestamp_ntz, file_name string"
)


def start_matching(
    small_feed_lines: DataFrame,
    impressions: DataFrame,
    folder: str,
    tolerance_seconds: int = 6 * HOUR,
    num_salts: int = 4,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Join feed lines to loaded impressions by ID within a time tolerance and append the matches.

    The join key also includes a time bucket, which avoids comparing rows far apart in time, and
    one of ``num_salts`` salt values, which spreads out the loaded rows of a hot key. Each feed line
    is replicated to both candidate buckets and to every salt. Spark evicts a row from state once
    both watermarks pass its join window. One stream may therefore lag behind the other, but each
    must arrive in ``landed_at`` order, to within ``tolerance_seconds``.
    """
    landed_at = col("landed_at")
    tolerance = duration(tolerance_seconds)

    def to_bucket(timestamp: Column) -> Column:
        return floor_time(timestamp, 2 * tolerance_seconds)

    def add_watermark(df: DataFrame) -> DataFrame:
        timestamped_df = df.withColumn("time", to_instant(landed_at))
        return timestamped_df.withWatermark("time", f"{tolerance_seconds} seconds")

    feed_df = (
        add_watermark(extract_feed_ids(small_feed_lines).drop("creative_version"))
        .withColumn(
            "slot",
            explode(
                array(
                    to_bucket(landed_at - tolerance), to_bucket(landed_at + tolerance)
                )
            ),
        )
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
        .alias("feed")
    )
    projected_df = impressions.select("impression_id", "advertiser_id", "landed_at")
    salt = pmod(F.hash("advertiser_id", "landed_at"), lit(num_salts))
    loaded_df = (
        add_watermark(projected_df)
        .withColumns({"slot": to_bucket(landed_at), "salt": salt})
        .alias("loaded")
    )

    join_keys = "impression_id", "slot", "salt"
    in_window = col("loaded.time").between(
        col("feed.time") - tolerance, col("feed.time") + tolerance
    )
    joined_df = feed_df.join(
        loaded_df, [*(feed_df[key] == loaded_df[key] for key in join_keys), in_window]
    )
    matches_df = joined_df.select(
        "line_id",
        "feed.impression_id",
        "advertiser_id",
        col("feed.landed_at").alias("feed_landed_at"),
        col("loaded.landed_at").alias("table_landed_at"),
        "file_name",
    )
    return [start_append(matches_df, folder, every)]


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches written by ``start_matching``, including each feed line's file name."""
    return spark.read.schema(_MATCH_SCHEMA).parquet(folder)
