"""Dimension quality reports: unmatched and duplicate keys, name mismatches and change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from feedmill.feeds import (
    filter_complete_impressions,
    filter_keyed_impressions,
    parse_raw_records,
)
from feedmill.functions.text import full_match, normalize_name
from feedmill.jobs.advertisers import get_current_advertisers
from feedmill.layouts import CATALOGUE_ARRAYS
from feedmill.operators.fuzzy import match_within_one_edit
from feedmill.operators.graphs import connected_components
from feedmill.operators.grouping import with_share
from feedmill.operators.joins import join_unique
from feedmill.operators.json_records import parse_json_lines
from feedmill.operators.lookups import lookup
from feedmill.operators.records import accepted
from feedmill.operators.sequences import OrderedGroups, in_ordered_groups
from feedmill.workspace import materialize

_DIMENSION_KEY = ["dimension", "raw_key"]


def _dimension_keys(country_lines: DataFrame, advertiser_lines: DataFrame) -> DataFrame:
    def get_keys(lines: DataFrame, dim: str) -> DataFrame:
        return parse_raw_records(lines, dim).select(
            lit(dim).alias("dimension"),
            col(f"{dim}id").alias("raw_key"),
            "line_id",
            "line",
        )

    return get_keys(country_lines, "country").unionByName(
        get_keys(advertiser_lines, "advertiser")
    )


def lookup_miss_report(
    impression_lines: DataFrame, country_lines: DataFrame, advertiser_lines: DataFrame
) -> DataFrame:
    """Report impression join keys that have no match in their dimension.

    A key is ``repairable`` if it matches after stripping leading zeros and surrounding spaces.
    """
    dim_keys = (
        _dimension_keys(country_lines, advertiser_lines)
        .select(*_DIMENSION_KEY)
        .distinct()
    )
    unmatched_keys = (
        filter_keyed_impressions(impression_lines)
        .select("line_id", "countryid", "advertiserid")
        .toDF("line_id", "country", "advertiser")
        .unpivot("line_id", None, "dimension", "raw_key")
        .groupBy(*_DIMENSION_KEY)
        .agg(count("*").alias("impressions"), F.min("line_id").alias("first_line_id"))
        .join(dim_keys, _DIMENSION_KEY, "anti")
    )
    repaired = _strip_padding(col("raw_key")).alias("repaired_key")
    repairs = (
        dim_keys.select("dimension", repaired)
        .distinct()
        .withColumn("repairable", lit(True))
    )
    return (
        unmatched_keys.select("*", repaired)
        .join(repairs, ["dimension", "repaired_key"], "left")
        .fillna(False, ["repairable"])
        .drop("repaired_key")
    )


def _strip_padding(key: Column) -> Column:
    """Strip surrounding spaces and leading zeros from numeric keys; leave others unchanged."""
    digits = regexp_replace(trim(key), "^0+(?=[0-9])", "")
    return when(full_match(key, " *[0-9]+ *"), digits).otherwise(key)


def dimension_key_conflicts(
    country_lines: DataFrame, advertiser_lines: DataFrame
) -> DataFrame:
    """Report duplicate dimension keys with their latest line, which a lookup would silently use."""
    variants = (
        _dimension_keys(country_lines, advertiser_lines)
        .groupBy(*_DIMENSION_KEY, "line")
        .agg(count("*").alias("copies"), F.max("line_id").alias("line_id"))
    )
    key_stats = variants.groupBy(*_DIMENSION_KEY).agg(
        F.sum("copies").alias("line_count"),
        count("*").alias("variants"),
        F.max("line_id").alias("winning_line_id"),
        max_by("line", "line_id").alias("winning_line"),
    )
    return key_stats.filter(col("line_count") > 1)


def country_name_mismatches(
    impressions: DataFrame, country_lines: DataFrame
) -> DataFrame:
    """Report impression country names that differ from the dimension's name for the same id.

    The comparison ignores case and surrounding spaces.
    """
    countries = parse_raw_records(country_lines, "country", at_least=3).select(
        "line_id",
        col("countryid").alias("country_id"),
        col("countryname").alias("dimension_name"),
    )
    name_counts = (
        impressions.dropna(subset=["country_id", "country_name"])
        .groupBy("country_id", "country_name")
        .agg(count("*").alias("impressions"))
        .transform(with_share, ["country_id"], "impressions")
    )
    return (
        lookup(
            name_counts, countries, "country_id", latest_by="line_id", aggregated=True
        )
        .filter(lower(trim("country_name")) != lower(trim("dimension_name")))
        .select("country_id", "country_name", "dimension_name", "impressions", "share")
    )


def match_advertiser_names(
    impression_lines: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Fuzzy-match the feed's advertiser names to ids, ignoring case and allowing one edit."""
    feed_names = materialize(
        filter_complete_impressions(impression_lines)
        .groupBy(normalize_name("advertiser").alias("name"))
        .agg(count("*").alias("impressions"))
        .dropna()
    )
    current = get_current_advertisers(
        advertisers.select("row_id", "advertiser_id", "advertiser_name")
    )
    candidates = current.select(
        col("advertiser_id").alias("id"),
        normalize_name("advertiser_name").alias("name"),
    ).dropna()
    return feed_names.join(
        match_within_one_edit(feed_names, candidates), "name", "left"
    ).select(
        col("name").alias("feed_name"),
        "impressions",
        col("id").alias("advertiser_id"),
        "distance",
        coalesce("candidates", lit(0)).alias("candidates"),
    )


def advertiser_identity_groups(advertisers: DataFrame) -> DataFrame:
    """Group advertiser ids that are linked by a shared name, directly or transitively."""
    id_names = advertisers.select(
        col("advertiser_id").alias("a"), normalize_name("advertiser_name").alias("name")
    ).dropna()
    # Link each id to the lowest id with the same name: one edge per id instead of one per pair.
    id_ranges = id_names.groupBy("name").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_names = id_ranges.filter(col("b") < col("last")).drop("last")
    edges = join_unique(id_names, shared_names, ["name"], "inner")
    nodes = advertisers.select(col("advertiser_id").alias("node")).dropna().distinct()
    return connected_components(nodes, edges).toDF(
        "advertiser_id", "group_id", "group_size"
    )


def catalogue_changes(catalogue_lines: DataFrame) -> DataFrame:
    """Report codes, currencies and languages added or removed since an entry's previous line."""
    key_cols = ["alpha2", "name"]

    def with_previous_line(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.with_previous(df, ["line_id"], CATALOGUE_ARRAYS)

    def diff_arrays(
        attribute: str, change_type: str, left_col: str, right_col: str
    ) -> Column:
        return struct(
            lit(attribute).alias("attribute"),
            lit(change_type).alias("change"),
            array_except(left_col, right_col).alias("items"),
        )

    parsed = parse_json_lines(
        catalogue_lines, key_cols, CATALOGUE_ARRAYS, required_strings=key_cols
    )
    records = materialize(accepted(parsed).select("line_id", "record.*"))
    diffs = [
        *(
            diff_arrays(name, "added", name, f"previous.{name}")
            for name in CATALOGUE_ARRAYS
        ),
        *(
            diff_arrays(name, "removed", f"previous.{name}", name)
            for name in CATALOGUE_ARRAYS
        ),
    ]
    changes = in_ordered_groups(
        records, key_cols, "line_id", with_previous_line
    ).select(
        "line_id",
        *key_cols,
        col("previous.line_id").alias("previous_line_id"),
        inline(array(*diffs)),
    )
    item = explode("items").alias("item")
    return changes.select(
        "line_id", "attribute", item, "change", *key_cols, "previous_line_id"
    )
