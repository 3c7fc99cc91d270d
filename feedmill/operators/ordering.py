"""Row indexes, top-N and order statistics, without sorting a table or a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    floor,
    get,
    log1p,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    when,
)
from pyspark.sql.types import LongType

from feedmill.functions.values import constant_array
from feedmill.operators.joins import join_unique
from feedmill.operators.sequences import OrderedGroups, in_ordered_groups
from feedmill.workspace import materialize

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
TASK_ROW_BITS = 33

# Log-scale histogram bands are about 1.6% wide, so fewer than 6,000 cover all 64-bit integers.
_BANDS_PER_LOG_UNIT = 64


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id() % 2**TASK_ROW_BITS


def row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str = "row_index"
) -> DataFrame:
    """Add a zero-based, consecutive row index. The ``order_by`` ordering must have no ties.

    A distributed sort range-partitions the rows. Each row's index is its index within the
    partition plus the row counts of all preceding partitions. The sort resamples its range
    boundaries on every run, so its result is checkpointed.
    """
    index_exprs = {"_range": spark_partition_id(), index_col: row_index_in_partition()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(index_exprs))
    counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = get(constant_array(offsets, LongType()), "_range")
    return sorted_df.withColumn(index_col, offset + col(index_col)).drop("_range")


def head_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows with a ``row_index``. Each task emits only its local top N."""
    head_df = df.orderBy(*order_by).limit(n)
    row_index = row_number().over(Window.orderBy(*order_by)) - 1
    return head_df.withColumn("row_index", row_index.cast("bigint"))


def skip_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Add ``row_index``, then drop the first ``n`` rows without renumbering the rest."""
    return row_index(df, order_by).filter(col("row_index") >= n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a one-based ``rank_no``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    in each task before the shuffle, so a hot key shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics of an integer column per non-null key, ignoring nulls.

    Each function in ``rank_fns`` maps a group's value count to a one-based rank in ascending
    order. Fractional ranks are rounded up. A histogram first finds the narrow band containing
    each rank, and only those bands are sorted.
    """
    value = col(value_col)
    group_size = col("_size")
    offset = col("_below")
    band = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BANDS_PER_LOG_UNIT
    )
    values_df = df.select(*keys, value_col).dropna().withColumn("_band", band)
    band_keys = [*keys, "_band"]

    window = Window.partitionBy(*keys)
    running_count = F.sum("count").over(window.orderBy("_band"))
    ranks = array(*(rank_fn(group_size) for rank_fn in rank_fns.values()))
    target_bands_df = (
        values_df.groupBy(*band_keys)
        .count()
        .withColumns(
            {
                "_size": F.sum("count").over(window),
                "_below": running_count - col("count"),
            }
        )
        .filter(
            exists(
                ranks, lambda rank: (offset < rank) & (rank <= offset + col("count"))
            )
        )
    )
    candidates_df = join_unique(
        values_df, target_bands_df.drop("count"), band_keys, "inner"
    )
    counts_df = materialize(candidates_df.groupBy(*candidates_df.columns).count())

    def rank_in_band(subset_df: DataFrame, bands: OrderedGroups) -> DataFrame:
        return bands.running_total(subset_df, [value_col], col("count"), "_in_band")

    agg_exprs = [
        F.min(when(offset + col("_in_band") >= rank_fn(group_size), value)).alias(
            output_col
        )
        for output_col, rank_fn in rank_fns.items()
    ]
    return (
        in_ordered_groups(counts_df, band_keys, value_col, rank_in_band)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
