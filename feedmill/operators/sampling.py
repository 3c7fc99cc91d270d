"""Data generation and sampling, deterministic for a given seed regardless of partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod

from feedmill.functions.draws import ValueGenerator, random_bits, to_unit_interval
from feedmill.operators.joins import JoinSide, join_unique
from feedmill.operators.ordering import row_index

_GENERATED_ROWS_PER_TASK = 2_000_000


def generate_table(
    spark: SparkSession,
    row_count: int,
    generators: Mapping[str, ValueGenerator],
    seed: int,
) -> DataFrame:
    """Generate rows with a zero-based ``row_id`` and one independent column per generator."""
    if row_count < 0:
        raise ValueError(f"cannot make {row_count} rows")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _GENERATED_ROWS_PER_TASK),
    )
    columns = [
        gen(random_bits(seed, name, "row_id")).alias(name)
        for name, gen in generators.items()
    ]
    return (
        spark.range(0, row_count, numPartitions=num_partitions)
        .toDF("row_id")
        .select("row_id", *columns)
    )


def sample_from(
    df: DataFrame,
    row_id: str,
    pool_df: DataFrame,
    pool_id: str,
    seed: int,
    label: str = "pool",
) -> DataFrame:
    """Join each row to one pool row, sampled uniformly with replacement.

    ``pool_id`` must be unique but may have gaps, as the pool is indexed consecutively before
    sampling. An empty pool yields nulls. Calls with different labels sample independently.
    """
    indexed_pool = JoinSide(row_index(pool_df, [pool_id], "_place"), is_stored=True)
    sample_index = pmod(
        random_bits(seed, label, row_id), lit(max(indexed_pool.count, 1))
    )
    return indexed_pool.join_to(df.withColumn("_place", sample_index), ["_place"]).drop(
        "_place"
    )


def sample_from_each(
    df: DataFrame,
    row_id: str,
    pools_df: DataFrame,
    pool_id: str,
    cols_by_pool: Mapping[str, Sequence[str]],
    seed: int,
) -> DataFrame:
    """Like ``sample_from``, but for several pools that are sorted and materialized only once.

    The ``pool`` column of ``pools_df`` identifies each row's pool and serves as the sampling
    label. ``cols_by_pool`` lists the columns to select from each pool.
    """
    indexed_pools = JoinSide(
        row_index(pools_df, ["pool", pool_id], "_place"), is_stored=True
    )
    selected_df = indexed_pools.rows.filter(col("pool").isin(*cols_by_pool))
    index_ranges = (
        selected_df.groupBy("pool").agg(F.min("_place"), count("*")).collect()
    )
    sample_indexes = {
        pool: start + pmod(random_bits(seed, pool, row_id), size)
        for pool, start, size in index_ranges
    }
    for pool, cols in cols_by_pool.items():
        probe_df = df.withColumn(
            "_place", sample_indexes.get(pool, lit(None).cast("long"))
        )
        df = (
            indexed_pools.select("_place", *cols)
            .join_to(probe_df, ["_place"])
            .drop("_place")
        )
    return df


def stratified_sample(
    df: DataFrame, row_id: str, stratum_col: str, rows_per_stratum: int, seed: int
) -> DataFrame:
    """Sample about ``rows_per_stratum`` rows per non-null stratum, keeping smaller strata in full.

    Adds ``stratum_rows`` (the stratum size) and ``weight`` (the inverse sampling probability).
    """
    counts_df = df.groupBy(stratum_col).agg(count("*").alias("stratum_rows"))
    weight = greatest(col("stratum_rows") / rows_per_stratum, lit(1.0))
    is_sampled = (
        to_unit_interval(random_bits(seed, "sample", row_id)) * col("weight") < 1
    )
    return join_unique(
        df, counts_df.withColumn("weight", weight), [stratum_col], "inner"
    ).filter(is_sampled)
