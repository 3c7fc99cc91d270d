"""Readers for warehouse tables, each stored as ``<name>.parquet`` in the warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType
from pyspark.sql.streaming import DataStreamReader

from feedmill.sources.lines import read_line_table
from feedmill.sources.schemas import impression_feed_schema

ADVERTISER_TABLE_SCHEMA = (
    "row_id bigint, advertiser_id bigint, advertiser_name string, advertiser_type string, "
    "advertiser_region string, loaded_at timestamp_ntz"
)


def impression_table_schema() -> StructType:
    """Return the impression feed schema with the ``landed_at`` load timestamp appended."""
    return impression_feed_schema().add("landed_at", TimestampNTZType())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named warehouse table."""
    return f"{data_dir}/{name}.parquet"


def load_impressions(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Load typed impressions from Parquet with a batch or streaming reader."""
    return reader.schema(impression_table_schema()).parquet(path)


def load_advertisers(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Load advertiser records from Parquet with a batch or streaming reader."""
    return reader.schema(ADVERTISER_TABLE_SCHEMA).parquet(path)


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only impressions table. It has no primary key, so resends create duplicates."""
    return load_impressions(spark.read, table_path(data_dir, "impressions"))


def read_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only advertiser table. ``row_id`` is unique and increases in load order."""
    return load_advertisers(spark.read, table_path(data_dir, "advertisers"))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a line table of raw input files, such as ``impression_lines``."""
    return read_line_table(spark, table_path(data_dir, name))
