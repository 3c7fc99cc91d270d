"""Per-key aggregations: sums, ordered string concatenation and shares of group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from feedmill.operators.sequences import OrderedGroups, in_ordered_groups


def sum_by_key(
    rows: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum the ``amounts`` columns by key, keeping their original names."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))


def group_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, order: str, sep: str = "|"
) -> DataFrame:
    """Return ``row_count``, ``value_count`` and the ordered, concatenated ``values`` per key.

    Null values are skipped. A hot key's values are sorted and concatenated in blocks across many
    tasks; the final aggregation only concatenates the partial results.
    """

    def concat_ordered(col: str, order_col: str) -> Column:
        return array_join(sort_array(collect_list(struct(order_col, col)))[col], sep)

    def aggregate_groups(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        with_block = df.withColumn(
            "_block", lit(0) if groups.block is None else groups.block
        )
        partials = with_block.groupBy(*keys, "_block").agg(
            count("*").alias("row_count"),
            count(value_col).alias("value_count"),
            when(count(value_col) > 0, concat_ordered(value_col, order)).alias(
                "_piece"
            ),
        )
        return partials.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("value_count").alias("value_count"),
            concat_ordered("_piece", "_block").alias("values"),
        )

    return in_ordered_groups(rows, keys, order, aggregate_groups)


def with_share(
    counts: DataFrame,
    keys: Sequence[str],
    amount: str,
    name: str = "share",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add each aggregated row's share of its group total; a null key forms its own group.

    If ``counts`` holds only a subset of each group, pass the full data as ``among``. Totals are
    joined back because a window function would move each group into a single task.
    """
    key = struct(*keys).alias("_group")
    totals = (
        (counts if among is None else among)
        .groupBy(key)
        .agg(F.sum(amount).alias("_total"))
    )
    share = (F.col(amount) / F.col("_total")).alias(name)
    return counts.select("*", key).join(totals, "_group").select(*counts.columns, share)
