"""Maintain the current and history tables of the advertiser dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from feedmill.functions.delimited import split_quoted
from feedmill.layouts import ADVERTISER_ATTRIBUTES
from feedmill.operators.lookups import unique_by_key
from feedmill.operators.records import (
    field_at,
    parse_lines,
    reject,
    string_schema,
    type_fields,
)
from feedmill.operators.sequences import OrderedGroups, in_ordered_groups
from feedmill.sources.lines import line_order
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.versioned import VersionedTable

_KEY = ["advertiser_id"]
_LINE_SCHEMA = StructType(
    [
        StructField("advertiser_id", LongType(), False),
        *string_schema(ADVERTISER_ATTRIBUTES),
    ]
)
_ATTRIBUTES = "advertiser_name string, advertiser_type string, advertiser_region string"
_CURRENT_SCHEMA = f"advertiser_id bigint, {_ATTRIBUTES}, action string"
_HISTORY_SCHEMA = (
    f"advertiser_id bigint, version_no int, {_ATTRIBUTES}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def get_current_advertisers(advertisers: DataFrame) -> DataFrame:
    """Return the latest row for each advertiser id in the append-only table."""
    return unique_by_key(advertisers.dropna(subset=_KEY), _KEY, latest_by="row_id")


def get_current_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the current table: one row per advertiser, with its latest merge ``action``."""
    return VersionedTable(spark, path, _CURRENT_SCHEMA)


def initialize_current_table(table: VersionedTable, advertisers: DataFrame) -> None:
    """Populate the current table from the append-only table."""
    table.replace(
        get_current_advertisers(advertisers).withColumn("action", lit("inserted"))
    )


def upsert_advertisers(
    table: VersionedTable, lines: DataFrame, quarantine: Quarantine
) -> None:
    """Upsert each advertiser id's last valid line into the current table. No rows are deleted."""
    parsed = parse_lines(lines, split_quoted, len(_LINE_SCHEMA), len(_LINE_SCHEMA))
    validated = reject(parsed, when(field_at(0).startswith("-"), "bad_advertiser_id"))
    typed = quarantine.screen(type_fields(validated, _LINE_SCHEMA))
    valid_records = typed.select(line_order(typed), "record.*")

    attrs = struct(*ADVERTISER_ATTRIBUTES)
    incoming = unique_by_key(valid_records, _KEY, latest_by="line_order").select(
        *_KEY, attrs.alias("new")
    )
    existing = table.read().select(*_KEY, attrs.alias("old"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = existing.join(incoming, _KEY, "full").select(
        *_KEY, coalesce("new", "old").alias("values"), action.alias("action")
    )
    table.replace(merged.select(*_KEY, "values.*", "action"))


def build_advertiser_versions(advertisers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per version of an advertiser's attributes.

    ``valid_to`` is exclusive, and null for the current version. Reloading an unchanged row adds
    no version, and only the last row per id in each load is used.
    """
    return in_ordered_groups(
        advertisers.dropna(subset=_KEY), _KEY, "loaded_at", _build_versions
    )


def _build_versions(rows: DataFrame, advertisers: OrderedGroups) -> DataFrame:
    latest_per_load = unique_by_key(
        rows, [*_KEY, "loaded_at"], latest_by="row_id"
    ).select(*_KEY, "loaded_at", struct(*ADVERTISER_ATTRIBUTES).alias("values"))
    changes = (
        advertisers.with_previous(latest_per_load, ["loaded_at"], ["values"])
        .filter(~col("values").eqNullSafe(col("previous.values")))
        .drop("previous")
    )
    versions = advertisers.running_total(changes, ["loaded_at"], lit(1), "version_no")
    return advertisers.with_next(versions, ["loaded_at"]).select(
        *_KEY,
        col("version_no").cast("int"),
        "values.*",
        col("loaded_at").alias("valid_from"),
        col("next.loaded_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def get_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the SCD Type 2 advertiser history table."""
    return VersionedTable(spark, path, _HISTORY_SCHEMA)


def rebuild_history(table: VersionedTable, advertisers: DataFrame) -> None:
    """Overwrite the history table with the versions derived from all loads to date."""
    table.replace(build_advertiser_versions(advertisers))
