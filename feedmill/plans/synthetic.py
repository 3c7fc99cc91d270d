"""Plans that generate reproducible test data sized to match the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.feeds import filter_keyed_impressions
from feedmill.jobs import synthetic
from feedmill.layouts import ADVERTISER_ATTRIBUTES
from feedmill.operators import sampling
from feedmill.plans.scratch import ScratchDir
from feedmill.sources.warehouse import (
    read_advertisers,
    read_impressions,
    read_raw,
    table_path,
)

SEED = 42
LINES_PER_COUNTRY = 100


def generate_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic impression feed with as many rows as the impression table."""
    row_count = read_impressions(spark, data_dir).count()
    pools_path = table_path(data_dir, "pool_lines")
    output_dir = ScratchDir(spark, "generate_impressions").path("out")
    return synthetic.generate_impressions(
        spark, row_count, SEED, pools_path, output_dir
    )


def generate_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic advertiser file with as many rows as the advertiser table."""
    row_count = read_advertisers(spark, data_dir).count()
    pools_path = table_path(data_dir, "pool_lines")
    catalogue_path = table_path(data_dir, "catalogue_lines")
    output_dir = ScratchDir(spark, "generate_advertisers").path("out")
    return synthetic.generate_advertisers(
        spark, row_count, SEED, pools_path, catalogue_path, output_dir
    )


def generate_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic country file with as many rows as the catalogue has lines."""
    row_count = read_raw(spark, data_dir, "catalogue_lines").count()
    output_dir = ScratchDir(spark, "generate_countries").path("out")
    return synthetic.generate_countries(spark, row_count, SEED, output_dir)


def sample_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw impression line the attributes of one randomly sampled advertiser row."""
    lines = read_raw(spark, data_dir, "impression_lines").select("line_id")
    pool = read_advertisers(spark, data_dir).select(
        col("row_id").alias("pool_row_id"), *ADVERTISER_ATTRIBUTES
    )
    return sampling.sample_from(lines, "line_id", pool, "pool_row_id", SEED)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of raw impression lines, stratified to cover every country."""
    lines = filter_keyed_impressions(
        read_raw(spark, data_dir, "impression_lines")
    ).select("line_id", col("countryid").alias("country_id"), "line")
    sample = sampling.stratified_sample(
        lines, "line_id", "country_id", LINES_PER_COUNTRY, SEED
    )
    return sample.select(
        *lines.columns, col("stratum_rows").alias("stratum_lines"), "weight"
    )
