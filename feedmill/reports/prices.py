"""Reserve price reports, computed from the raw feed's price strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    try_divide,
)

from feedmill.feeds import filter_complete_impressions
from feedmill.functions.text import full_match
from feedmill.functions.values import parse_price
from feedmill.operators.skew import merge_group

PRICE_PERCENTILES = (10, 25, 50, 75, 90, 99)

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%.
_SKETCH_SIZE = 4_000


def reserve_price_by_buyer(impression_lines: DataFrame) -> DataFrame:
    """Return impression counts and exact reserve price totals per buyer and deal type."""
    return (
        filter_complete_impressions(impression_lines)
        .filter(col("buyer") != "")
        .withColumn(
            "price", parse_price(col("sellerreserveprice")).cast("decimal(28,4)")
        )
        .groupBy("buyer", col("dealtype").alias("deal_type"))
        .agg(
            count("*").alias("impressions"),
            count_if(full_match("iscompanion", "(?i)true")).alias("companions"),
            count("price").alias("priced"),
            F.sum("price").alias("total_price"),
            F.max("price").cast("decimal(38,4)").alias("max_price"),
        )
        .withColumn(
            "mean_price", try_divide(col("total_price").cast("double"), "priced")
        )
    )


def approx_price_quantiles(
    impression_lines: DataFrame, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Estimate price percentiles per creative size with mergeable KLL sketches, avoiding a sort."""
    probabilities = [percentile / 100 for percentile in percentiles]
    price = parse_price(col("sellerreserveprice")).cast("double")
    sketches = (
        filter_complete_impressions(impression_lines)
        .select(col("creativesize").alias("creative_size"), price.alias("price"))
        .dropna(subset=["price"])
        .withColumn("group", merge_group())
        .groupBy("creative_size", "group")
        .agg(kll_sketch_agg_double("price", _SKETCH_SIZE).alias("sketch"))
        .groupBy("creative_size")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    prices = kll_sketch_get_quantile_double("sketch", lit(probabilities))
    quantiles = sketches.select(
        "creative_size",
        kll_sketch_get_n_double("sketch").alias("priced"),
        explode(map_from_arrays(lit(list(percentiles)), prices)).alias(
            "percentile", "price"
        ),
    )
    return quantiles.select("creative_size", "percentile", "priced", "price")
