"""Detect upstream data drift that passes validation by comparing consecutive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    least,
    struct,
    to_date,
    when,
    zeroifnull,
)

from feedmill.operators.joins import join_unique


def feed_drift_report(df: DataFrame) -> DataFrame:
    """Measure distribution drift per string or bigint column for each load day after the first.

    ``distance`` is the total variation distance from the previous load's value distribution: 0 if
    they are identical, 1 if they are disjoint. ``new_values`` counts values absent from all earlier
    loads. Null is treated as a regular value. Counts are pre-aggregated by day, so each window
    partition holds at most one row per load, regardless of skew.
    """
    load_day = to_date("landed_at").alias("load_day")
    count = col("count")
    day_window = Window.orderBy("load_day")
    loads = df.groupBy(load_day).agg(F.count("*").alias("load_rows"))
    lag_exprs = {"previous_day": lag("load_day"), "previous_rows": lag("load_rows")}
    loads = loads.withColumns(
        {name: expr.over(day_window) for name, expr in lag_exprs.items()}
    )

    col_names = [name for name, dtype in df.dtypes if dtype in ("string", "bigint")]
    string_df = df.select(load_day, *(col(name).cast("string") for name in col_names))
    values = string_df.unpivot("load_day", None, "column_name", "value")
    value_window = day_window.partitionBy("column_name", "value")
    previous = lag(struct("load_day", "count")).over(value_window)
    counts = (
        values.groupBy(*values.columns)
        .count()
        .withColumn("last_time", previous)
        .drop("value")
    )

    # Keep shares as integers over a common denominator so identical distributions give exactly 0.
    total = col("load_rows").cast("decimal(16,0)")
    prev_total = col("previous_rows").cast("decimal(16,0)")
    min_share = least(count * prev_total, col("last_time.count") * total)
    overlap = when(col("last_time.load_day") == col("previous_day"), min_share)
    non_overlap = total * prev_total - zeroifnull(F.sum(overlap))
    is_new = col("last_time").isNull()
    return (
        join_unique(counts, loads.dropna(), ["load_day"], "inner")
        .groupBy("load_day", "column_name", "load_rows", "previous_rows")
        .agg(
            (non_overlap.cast("double") / (total * prev_total).cast("double")).alias(
                "distance"
            ),
            count_if(is_new).alias("new_values"),
            F.sum(when(is_new, count).otherwise(0)).alias("new_value_rows"),
        )
    )
