"""Running totals and lag/lead within groups, without sorting a hot key in one task.

A standard window sends all rows for a key to one task. That is the best plan for non-skewed keys,
but hot keys are split into *blocks* of consecutive rows. Each block is aggregated to one row,
these aggregates provide each block with a carry-in value from the preceding blocks, and the
blocks are then sorted independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    desc,
    desc_nulls_last,
    get,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from feedmill.functions.values import constant_array
from feedmill.operators.skew import find_hot_keys, is_hot, shuffle_partitions
from feedmill.workspace import materialize

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 65_536
_SAMPLED_ROWS_PER_BLOCK = 30


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions partitioned by ``keys``. The sort order must have no ties.

    ``block`` splits each group into blocks and must be non-decreasing in the sort order. Without
    it, each group is sorted in a single task.
    """

    keys: Sequence[str]
    block: Column | None = None

    def running_total(
        self, df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""

        def cumulative_sum(window: WindowSpec) -> Column:
            return F.sum(output_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        return self._scan(
            df.withColumn(output_col, amount.cast("bigint")),
            order_by,
            output_col,
            cumulative_sum,
            F.sum,
        )

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], value_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``previous``: the previous row's ``order_by`` and ``value_cols`` values, or null."""
        struct_df = df.withColumn("previous", struct(*order_by, *value_cols))
        return self._scan(struct_df, order_by, "previous", lag("previous").over, F.max)

    def with_next(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``next``: the next row's ``order_by`` values, or null."""
        struct_df = df.withColumn("next", struct(*order_by))
        return self._scan(struct_df, order_by, "next", lag("next").over, F.min, desc)

    def _scan(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        col_name: str,
        window_fn: Callable[[WindowSpec], Column],
        agg_fn: Callable[[str], Column],
        direction: Callable[[str], Column] = asc,
    ) -> DataFrame:
        """Replace ``col_name`` with the result of ``window_fn``.

        Each block starts with a carry-in row holding ``agg_fn`` over all preceding blocks.
        """
        sort_exprs = [direction(column) for column in order_by]
        if self.block is None:
            return df.withColumn(
                col_name, window_fn(Window.partitionBy(*self.keys).orderBy(*sort_exprs))
            )

        blocks_df = materialize(df.withColumn("_block", self.block))
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_in_df = (
            blocks_df.groupBy(*self.keys, "_block")
            .agg(agg_fn(col_name).alias(col_name))
            .withColumns(
                {
                    col_name: agg_fn(col_name).over(preceding_blocks),
                    "_carried": lit(True),
                }
            )
        )
        block_sort_exprs = [desc_nulls_last("_carried"), *sort_exprs]
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(
            *block_sort_exprs
        )
        return (
            blocks_df.unionByName(carry_in_df, allowMissingColumns=True)
            .withColumn(col_name, window_fn(block_window))
            .filter(col("_carried").isNull())
            .drop("_block", "_carried")
        )


def in_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to non-skewed keys and hot keys, and union the results.

    ``transform`` must process each group independently, and its sort orders must start with the
    integer or time column ``order_col``. Non-skewed groups are repartitioned by key once, so
    their windows and aggregates need no further shuffle.
    """
    hot_keys = find_hot_keys(df, keys)
    is_hot_key = is_hot(keys, hot_keys)
    non_skewed_df = transform(
        df.filter(~is_hot_key).repartition(*keys), OrderedGroups(keys)
    )
    if not hot_keys:
        return non_skewed_df
    block = _range_bucket_id(df.filter(is_hot_key), order_col, sum(hot_keys.values()))
    return non_skewed_df.unionByName(
        transform(df.filter(is_hot_key), OrderedGroups(keys, block))
    )


def _range_bucket_id(df: DataFrame, col_name: str, estimated_rows: int) -> Column:
    """Assign values to range buckets with roughly equal row counts. Nulls go in the first bucket.

    The boundaries are embedded as literals, so they stay the same across task retries.
    """
    num_buckets = min(_BLOCKS_PER_PARTITION * shuffle_partitions(df), _MAX_BLOCKS)
    fraction = min(num_buckets * _SAMPLED_ROWS_PER_BLOCK / estimated_rows, 1.0)
    probabilities = constant_array(
        (i / num_buckets for i in range(1, num_buckets)), DoubleType()
    )
    quantiles = percentile_approx(col_name, probabilities, 4 * num_buckets).cast(
        "array<string>"
    )
    split_points = (
        df.select(col_name).sample(fraction, seed=0).agg(quantiles).first()[0]
    )
    bounds = constant_array(split_points or [], df.schema[col_name].dataType)

    def binary_search_step(index: Column, stride: Column) -> Column:
        is_above_bound = get(bounds, index + stride - 1) < col(col_name)
        return when(is_above_bound, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range((num_buckets - 1).bit_length()))]
    return aggregate(lit(strides), lit(0), binary_search_step)
