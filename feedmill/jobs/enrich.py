"""Enrich impressions with the country and advertiser dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedmill.feeds import FeedFormat, parse_raw_records
from feedmill.layouts import (
    ADVERTISER_ATTRIBUTES,
    COUNTRY_FIELDS,
    IMPRESSION_FIELDS,
    SOURCE_FIELDS,
)
from feedmill.operators.lookups import (
    OnMiss,
    lookup,
    lookup_as_of,
    prepare_lookup,
    unique_by_key,
)
from feedmill.operators.records import accepted, key_by, name_fields
from feedmill.sources.lines import line_order, read_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.sinks import Outputs, write_stages
from feedmill.sources.versioned import VersionedTable

INPUT_KINDS = ("impression", "country", "advertiser")
STAGES = ("impressions", "countries", "advertisers", "with_country", "with_advertiser")

Lookup = Callable[[DataFrame], DataFrame]

_ON_MISS = {"country": OnMiss.NULL, "advertiser": OnMiss.BLANK}
_IMPRESSION_KEYS = ("impression_id", "event_time", "advertiser_id")
_ENRICHED_SCHEMA = (
    "impression_id string, event_time timestamp_ntz, advertiser_id bigint, "
    "advertiser_name string, advertiser_type string, advertiser_region string, status string"
)


def enrich_impressions(
    spark: SparkSession,
    impression_source: str,
    country_source: str,
    advertiser_source: str,
    outputs: Outputs,
    quarantine: Quarantine,
    stage_folder: str | None = None,
    fields: Sequence[str] = IMPRESSION_FIELDS,
    quoted: bool = False,
    keep_line_id: bool = False,
) -> None:
    """Join raw impression lines to their country and advertiser lines, writing string columns.

    ``quoted`` applies to all three inputs. If ``stage_folder`` is set, the three keyed inputs and
    the result of each lookup are also written there, for tracing a record through the job.
    """
    feed = FeedFormat(fields, quoted)
    sources = {"country": country_source, "advertiser": advertiser_source}
    impressions = feed.parse_keyed(read_lines(spark, impression_source))
    parsed = {
        kind: feed.parse(read_lines(spark, source), kind)
        for kind, source in sources.items()
    }
    quarantine.set_aside(impressions, *parsed.values())

    dimensions = {
        kind: extract_dimension_records(lines, kind) for kind, lines in parsed.items()
    }
    lookups = {
        kind: build_dimension_lookup(records, kind)
        for kind, records in dimensions.items()
    }
    enriched = enrich_lines(impressions, lookups, feed, keep_line_id)
    if stage_folder:
        with_country = enrich_lines(impressions, {"country": lookups["country"]}, feed)
        stages = (
            key_by(enrich_lines(impressions, {}, feed), "impression_countryid"),
            *(
                key_by(dimensions[kind].drop("line_order"), f"{kind}_{kind}id")
                for kind in sources
            ),
            key_by(with_country, "impression_advertiserid"),
            enriched,
        )
        write_stages(spark, dict(zip(STAGES, stages)), stage_folder)
    outputs.write(enriched)


def extract_dimension_records(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the valid country or advertiser records with ``line_order`` and prefixed fields."""
    return accepted(parsed).select(
        line_order(parsed), *name_fields(get_prefixed_names(kind))
    )


def build_dimension_lookup(records: DataFrame, kind: str) -> Lookup:
    """Build a lookup that joins on the raw string id, using the last line for each id.

    Fields default to null for an unmatched country and to '' for an unmatched advertiser.
    """
    join_keys = f"{kind}id", f"{kind}_{kind}id"
    return prepare_lookup(
        records, *join_keys, latest_by="line_order", on_miss=_ON_MISS[kind]
    )


def enrich_lines(
    keyed: DataFrame,
    lookups: Mapping[str, Lookup],
    feed: FeedFormat,
    keep_line_id: bool = False,
) -> DataFrame:
    """Return the fields of each valid ``feed.parse_keyed`` line, followed by the lookup columns.

    The advertiser dimension may be too large to broadcast. It is joined first, while each
    impression is still a single line of text, to minimize the size of a potential shuffle.
    """
    enriched = accepted(keyed).drop("fields")
    for apply_lookup in reversed(lookups.values()):
        enriched = apply_lookup(enriched)
    columns = [*name_fields(feed.fields, "impression_"), *get_prefixed_names(*lookups)]
    return feed.parse(enriched, "impression").select(
        *["line_id"] * keep_line_id, *columns
    )


def get_prefixed_names(*kinds: str) -> list[str]:
    """Return the sources' field names as ``<kind>_<field>`` to avoid collisions in joins."""
    return [f"{kind}_{name}" for kind in kinds for name in SOURCE_FIELDS[kind]]


def with_current_advertiser(facts: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add ``advertiser_found`` and the advertiser's latest attributes ('' if unmatched)."""
    return lookup(
        facts,
        advertisers.select("advertiser_id", "row_id", *ADVERTISER_ATTRIBUTES),
        "advertiser_id",
        latest_by="row_id",
        on_miss=OnMiss.BLANK,
        found="advertiser_found",
    )


def enrich_star(
    impressions: DataFrame, advertisers: DataFrame, country_lines: DataFrame
) -> DataFrame:
    """Enrich typed impressions with their advertiser, served country and billing currency.

    The currency comes from the advertiser's region, so the third lookup depends on the first.
    """
    countries = parse_raw_records(
        country_lines, "country", at_least=len(COUNTRY_FIELDS)
    )
    country_names = countries.select(
        "line_id",
        col("countryid").alias("country_id"),
        col("countryname").alias("served_country"),
    )
    currencies = countries.select(
        "line_id", "countryabbrev", col("countrycurrency").alias("billing_currency")
    )
    # Null out the join key for unmatched advertisers so their default '' can't match a country.
    region_key = when(col("advertiser_found"), col("advertiser_region"))
    return (
        impressions.select(*_IMPRESSION_KEYS, "country_id")
        .transform(with_current_advertiser, advertisers)
        .transform(lookup, country_names, "country_id", latest_by="line_id")
        .withColumn("countryabbrev", region_key)
        .transform(lookup, currencies, "countryabbrev", latest_by="line_id")
        .select(
            *_IMPRESSION_KEYS,
            "country_id",
            *ADVERTISER_ATTRIBUTES,
            "served_country",
            "billing_currency",
        )
    )


def enrich_as_of(impressions: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Join each impression to the latest advertiser row loaded as of its event time."""
    with_id = advertisers.filter(col("advertiser_id").isNotNull())
    versions = unique_by_key(
        with_id, ["advertiser_id", "loaded_at"], latest_by="row_id"
    )
    facts = impressions.select(*_IMPRESSION_KEYS)
    joined = lookup_as_of(facts, versions, ["advertiser_id"], "event_time", "loaded_at")
    version = col("version")

    def get_attribute_or_blank(name: str) -> Column:
        return when(version.isNotNull(), version[name]).otherwise("").alias(name)

    return joined.select(
        *_IMPRESSION_KEYS,
        version["row_id"].alias("advertiser_row_id"),
        *map(get_attribute_or_blank, ADVERTISER_ATTRIBUTES),
    )


def get_enriched_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the enriched table, partitioned by ``status`` to isolate rows needing a backfill."""
    return VersionedTable(spark, path, _ENRICHED_SCHEMA, partition_by=col("status"))


def append_enriched(
    table: VersionedTable, impressions: DataFrame, advertisers: DataFrame
) -> None:
    """Append impressions enriched with the current advertisers, as 'matched' or 'missing'."""
    table.commit(_enrich_with_status(impressions, advertisers, "matched"))


def backfill_advertisers(table: VersionedTable, advertisers: DataFrame) -> None:
    """Retry the lookup for 'missing' rows. Already matched rows are neither read nor rewritten."""
    backfilled = _enrich_with_status(table.read(["missing"]), advertisers, "backfilled")
    table.commit(backfilled, replacing=["missing"])


def _enrich_with_status(
    impressions: DataFrame, advertisers: DataFrame, matched_status: str
) -> DataFrame:
    enriched = with_current_advertiser(
        impressions.select(*_IMPRESSION_KEYS), advertisers
    )
    status = when(col("advertiser_found"), matched_status).otherwise("missing")
    return enriched.withColumn("status", status)
