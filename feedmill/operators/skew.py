"""Helpers for detecting and mitigating data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

SAMPLE_FRACTION = 0.02

# Keys with fewer rows than this cannot overload a task, regardless of their share of the data.
MIN_HOT_ROWS = 500

_MERGE_GROUPS = 256


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before any adaptive coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its estimated row count.

    A key, including null, is hot if it fills half an average shuffle partition and reaches
    ``MIN_HOT_ROWS``, so there are at most twice as many hot keys as partitions. They are detected
    from a sample and only affect partitioning, never query results.
    """
    sizes_df = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .agg(ceil(count("*") / SAMPLE_FRACTION).alias("size"))
    )
    half_partition_size = sizes_df.agg(F.sum("size")).scalar() / (
        2 * shuffle_partitions(rows)
    )
    threshold = greatest(half_partition_size, lit(MIN_HOT_ROWS))
    return dict(sizes_df.filter(col("size") >= threshold).collect())


def is_hot(keys: Sequence[str], hot_keys: Iterable[int]) -> Column:
    """Check whether a row's key hash is among those returned by ``find_hot_keys``."""
    return xxhash64(*keys).isin(sorted(hot_keys))


def merge_group() -> Column:
    """Assign each partition to one of a few hundred groups for pre-merging large sketches.

    Otherwise a single task would receive a sketch from every input partition.
    """
    return spark_partition_id() % _MERGE_GROUPS
