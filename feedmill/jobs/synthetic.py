"""Generate reproducible synthetic feeds of any size for load tests and demos.

A ``pool_source`` contains one file per value pool: ``places.txt`` (city, region, postal
code), ``systems.txt`` (name, version), ``agents.txt`` (a quoted user agent) and
``businesses.txt`` (number, name). Pool values are written verbatim, including quotes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, when

from feedmill.functions.delimited import extract_field
from feedmill.functions.draws import guid, random_integer, random_letters, random_choice
from feedmill.functions.times import time_literal
from feedmill.layouts import ADVERTISER_ATTRIBUTES
from feedmill.operators.json_records import parse_json_lines
from feedmill.operators.records import accepted
from feedmill.operators.sampling import generate_table, sample_from, sample_from_each
from feedmill.sources.lines import line_order, read_lines
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.sinks import write_csv

# Possible values for the feeds' categorical columns.
CREATIVE_SIZES = ("300x250", "30x25", "25x35", "125x400", "20x100", "100x200")
BANDWIDTHS = ("cable", "adsl2-12mbps", "dial-up", "sat-phone")
ADVERTISER_TYPES = (
    "House agency",
    "House advertiser",
    "Ad network",
    "Advertiser",
    "Agency",
)
TARGETINGS = (
    "spot=top;topic=news",
    "spot=side;topic=sport;aud=s101",
    "spot=inline;topic=travel;aud=s101;aud=s205",
    "spot=top;topic=finance;aud=s310;aud=s205;aud=s447",
    "spot=side;aud=s447;aud=s518;aud=s629;aud=s730",
)

FIRST_EVENT = dt.datetime(2025, 2, 3)
EVENTS_PER_SECOND = 5

IMPRESSION_GENERATORS = {
    "user_id": guid,
    "advertiser_id": random_integer(1, 10_000),
    "order_id": random_integer(1, 1_000_000),
    "line_item_id": random_integer(1, 100),
    "creative_id": random_integer(1, 1_000_000),
    "creative_version": random_integer(1, 10),
    "creative_size": random_choice(CREATIVE_SIZES),
    "ad_unit_id": random_integer(1, 1_000_000),
    "custom_targeting": random_choice(TARGETINGS),
    "site_domain": random_letters(10),
    "country_id": random_integer(1, 283),
    "country_name": random_choice(["United States"]),
    "region_id": random_integer(1, 100),
    "metro_id": random_integer(1, 100),
    "city_id": random_integer(1, 100),
    "postal_code_id": random_integer(1, 100),
    "browser_id": random_integer(1, 100),
    "os_id": random_integer(1, 100),
    "bandwidth_id": random_integer(1, 100),
    "bandwidth": random_choice(BANDWIDTHS),
    "impression_id": guid,
}
ADVERTISER_GENERATORS = {
    "advertiser_id": random_integer(1, 10_000),
    "advertiser_type": random_choice(ADVERTISER_TYPES),
}
COUNTRY_GENERATORS = {
    "country_id": random_integer(1, 10_000),
    "country_code": random_letters(2),
    "country_name": random_letters(20),
}


def generate_impressions(
    spark: SparkSession, row_count: int, seed: int, pool_source: str, folder: str
) -> DataFrame:
    """Write a 29-field impression feed and return its rows with their ``row_id``."""
    pools = {
        "places.txt": {
            "city": _pool_field(1),
            "metro": _pool_field(1),
            "region_name": _pool_field(2),
            "postal_code": _pool_field(3),
        },
        "systems.txt": {"os": _pool_field(1), "os_version": _pool_field(2)},
        "agents.txt": {"browser": col("line")},
    }
    pool_name = col("file_name")
    lines = read_lines(spark, pool_source).filter(pool_name.isin(*pools))
    value_cols = [
        when(pool_name == file_name, expr).alias(name)
        for file_name, columns in pools.items()
        for name, expr in columns.items()
    ]
    pool_values = lines.select(pool_name.alias("pool"), line_order(lines), *value_cols)
    cols_by_pool = {file_name: list(columns) for file_name, columns in pools.items()}
    df = generate_table(spark, row_count, IMPRESSION_GENERATORS, seed)
    df = sample_from_each(df, "row_id", pool_values, "line_order", cols_by_pool, seed)

    elapsed = make_dt_interval(secs=lit(1)) * col("row_id") / EVENTS_PER_SECOND
    impressions = df.withColumn(
        "event_time", time_literal(FIRST_EVENT) + elapsed
    ).select(
        "row_id",
        *(col(field.name).cast(field.dataType) for field in impression_feed_schema()),
    )
    return _write_and_return(impressions, folder)


def generate_advertisers(
    spark: SparkSession,
    row_count: int,
    seed: int,
    pool_source: str,
    catalogue_source: str,
    folder: str,
) -> DataFrame:
    """Write and return advertisers, sampling names from the pool and regions from the catalogue."""
    businesses = read_lines(spark, pool_source, "businesses.txt")
    catalogue = read_lines(spark, catalogue_source)
    countries = accepted(
        parse_json_lines(catalogue, ["alpha3"], [], required_strings=["alpha3"])
    )
    advertisers = (
        generate_table(spark, row_count, ADVERTISER_GENERATORS, seed)
        .transform(
            _join_random_line,
            businesses,
            {"advertiser_name": _pool_field(2)},
            seed,
            "name",
        )
        .transform(
            _join_random_line,
            countries,
            {"advertiser_region": col("record.alpha3")},
            seed,
            "region",
        )
        .select("row_id", "advertiser_id", *ADVERTISER_ATTRIBUTES)
    )
    return _write_and_return(advertisers, folder)


def generate_countries(
    spark: SparkSession, row_count: int, seed: int, folder: str
) -> DataFrame:
    """Write a country file of random ids, codes and names, and return its rows."""
    return _write_and_return(
        generate_table(spark, row_count, COUNTRY_GENERATORS, seed), folder
    )


def _pool_field(field_number: int) -> Column:
    return extract_field("line", field_number - 1)


def _join_random_line(
    rows: DataFrame,
    lines: DataFrame,
    columns: Mapping[str, Column],
    seed: int,
    label: str,
) -> DataFrame:
    """Add ``columns`` to each row from a single sampled line so their values stay consistent."""
    pool = lines.select(
        line_order(lines), *(expr.alias(name) for name, expr in columns.items())
    )
    return sample_from(rows, "row_id", pool, "line_order", seed, label).drop(
        "line_order"
    )


def _write_and_return(rows: DataFrame, folder: str) -> DataFrame:
    write_csv(rows.drop("row_id"), folder, quoted=False)
    return rows
