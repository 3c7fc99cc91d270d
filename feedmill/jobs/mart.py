"""Build a daily reporting table from both raw impression feeds and reconcile the line counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    nullif,
    size,
    struct,
    to_date,
    when,
    zeroifnull,
)

from feedmill.feeds import FeedFormat
from feedmill.functions.delimited import split_quoted
from feedmill.functions.values import parse_time
from feedmill.jobs.enrich import build_dimension_lookup, extract_dimension_records
from feedmill.layouts import IMPRESSION_FIELDS, SMALL_IMPRESSION_FIELDS
from feedmill.operators.checksums import ChecksumMismatchError
from feedmill.operators.records import (
    accepted,
    with_pushdown_barrier,
    field_at,
    name_fields,
    reject,
)
from feedmill.sources.lines import line_order, read_lines
from feedmill.sources.quarantine import QUARANTINE_SCHEMA, rejected_lines
from feedmill.sources.versioned import VersionedTable
from feedmill.workspace import materialize_table

# Field names by feed. If two deliveries have the same landed_at, the feed listed last wins.
FEEDS = {"small": SMALL_IMPRESSION_FIELDS, "full": IMPRESSION_FIELDS}

_KEYS = ("countryid", "advertiserid")
_NAMES = "country_name string, advertiser_name string"
_IMPRESSION_SCHEMA = ", ".join(
    [
        "event_day date, feed string, line_id bigint",
        *(f"{name} string" for name in IMPRESSION_FIELDS),
        _NAMES,
        *(f"{feed}_deliveries bigint" for feed in FEEDS),
    ]
)
_REPORT_SCHEMA = (
    f"event_day date, country_id string, advertiser_id string, {_NAMES}, "
    "impressions bigint, deliveries bigint, users bigint"
)
_TOTALS = ("input_lines", "rejected", "superseded", "kept")


class ReportingMart:
    """The ``impressions``, ``report``, ``quarantine`` and ``control_totals`` tables in one folder.

    A load overwrites the tables only after all four are staged and the control totals reconcile.
    Loads are idempotent, so they can be rerun after a failure without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        day = col("event_day")
        totals_ddl = ", ".join(f"{name} bigint" for name in _TOTALS)
        self._spark = spark
        self.impressions = VersionedTable(
            spark, f"{folder}/impressions", _IMPRESSION_SCHEMA, day
        )
        self.report = VersionedTable(spark, f"{folder}/report", _REPORT_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"{QUARANTINE_SCHEMA}, feed string"
        )
        self.totals = VersionedTable(
            spark, f"{folder}/control_totals", f"feed string, {totals_ddl}"
        )

    def load(self, sources: Mapping[str, str]) -> None:
        """Load the sources named ``full``, ``small``, ``country`` and ``advertiser``."""
        lines = {
            name: read_lines(self._spark, source) for name, source in sources.items()
        }
        parsed = {name: _validate_feed(lines[name], name) for name in sources}
        rejects = self.quarantine.stage(
            _union_feeds({name: rejected_lines(parsed[name]) for name in sources}).hint(
                "rebalance"
            )
        )
        impressions = self.impressions.stage(
            _with_dimension_names(_get_latest_deliveries(parsed), parsed)
        )
        report = self.report.stage(_build_report(impressions.rows))
        totals = self.totals.stage(
            _compute_control_totals(lines, rejects.rows, impressions.rows)
        )
        if mismatch := totals.rows.filter(
            "input_lines != rejected + superseded + kept"
        ).first():
            raise ChecksumMismatchError(
                f"lines are unaccounted for: {mismatch.asDict()}"
            )
        tables = self.quarantine, self.impressions, self.report, self.totals
        for table, staged in zip(tables, (rejects, impressions, report, totals)):
            table.publish([staged], replacing=table.partitions())


def load_reporting_mart(
    spark: SparkSession,
    full_source: str,
    small_source: str,
    country_source: str,
    advertiser_source: str,
    folder: str,
) -> DataFrame:
    """Validate both feeds, keep each impression's latest delivery, enrich and aggregate by day.

    All lines are quoted CSV. A valid impression line has all its fields, a timestamp and an id.
    The two feeds must both be text files or both be line tables. Returns the reporting table.
    """
    mart = ReportingMart(spark, folder)
    sources = {"full": full_source, "small": small_source}
    mart.load(sources | {"country": country_source, "advertiser": advertiser_source})
    return mart.report.read()


def _union_feeds(dfs: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (dfs[feed].withColumn("feed", lit(feed)) for feed in dfs)
    )


def _validate_feed(lines: DataFrame, name: str) -> DataFrame:
    if name not in FEEDS:
        return FeedFormat(quoted=True).parse(lines, name)
    parsed = FeedFormat(FEEDS[name], quoted=True).parse(
        lines, "impression", len(FEEDS[name])
    )
    bad_time = when(parse_time(field_at(0)).isNull(), "bad_time")
    return reject(
        parsed, bad_time, when(field_at(len(FEEDS[name]) - 1) == "", "missing_id")
    )


def _get_latest_deliveries(parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest raw line and the per-feed delivery counts for each impression id."""

    def select_deliveries(feed: str, fields: Sequence[str]) -> DataFrame:
        keys = [
            field_at(fields.index(name)).alias(name)
            for name in ("impressionid", *_KEYS)
        ]
        precedence = lit(list(FEEDS).index(feed)).alias("precedence")
        sort_key = struct("landed_at", precedence, line_order(parsed[feed])).alias(
            "order"
        )
        return accepted(parsed[feed]).select(*keys, "line_id", "line", sort_key)

    deliveries = _union_feeds(
        {feed: select_deliveries(feed, fields) for feed, fields in FEEDS.items()}
    )
    row = struct("feed", "line_id", "line", *_KEYS)
    counts = [
        count_if(col("feed") == feed).alias(f"{feed}_deliveries") for feed in FEEDS
    ]
    latest = deliveries.groupBy("impressionid").agg(
        max_by(row, "order").alias("row"), *counts
    )
    return materialize_table(latest.select("*", "row.*").drop("row"))


def _with_dimension_names(
    kept: DataFrame, parsed: Mapping[str, DataFrame]
) -> DataFrame:
    for kind in ("advertiser", "country"):
        name_col = f"{kind}_{kind}name"
        dimension = extract_dimension_records(parsed[kind], kind).select(
            "line_order", f"{kind}_{kind}id", name_col
        )
        kept = build_dimension_lookup(dimension, kind)(kept).withColumnRenamed(
            name_col, f"{kind}_name"
        )
    # Except for the id (last in both feeds), the small feed's fields are a prefix of the full feed's.
    with_fields = with_pushdown_barrier(
        kept.drop(*_KEYS), "fields", split_quoted(col("line"))
    )
    trimmed = with_fields.withColumn("fields", F.slice("fields", 1, size("fields") - 1))
    impressions = trimmed.select("*", *name_fields(IMPRESSION_FIELDS[:-1]))
    return impressions.withColumn("event_day", to_date(parse_time(col("time"))))


def _build_report(kept: DataFrame) -> DataFrame:
    id_cols = col("countryid").alias("country_id"), col("advertiserid").alias(
        "advertiser_id"
    )
    return kept.groupBy("event_day", *id_cols, "country_name", "advertiser_name").agg(
        count("*").alias("impressions"),
        F.sum(sum(col(f"{feed}_deliveries") for feed in FEEDS)).alias("deliveries"),
        count_distinct(nullif("userid", lit(""))).alias("users"),
    )


def _compute_control_totals(
    lines: Mapping[str, DataFrame], rejects: DataFrame, kept: DataFrame
) -> DataFrame:
    """Return each feed's input line count alongside the counts derived from the output tables."""

    def compute_feed_totals(feed: str) -> DataFrame:
        matches_feed = col("feed") == feed
        stored_counts = kept.agg(
            zeroifnull(F.sum(f"{feed}_deliveries")), count_if(matches_feed)
        )
        totals = stored_counts.toDF("delivered", "kept").select(
            lines[feed].agg(count("*")).scalar(),
            rejects.agg(count_if(matches_feed)).scalar(),
            col("delivered") - col("kept"),
            "kept",
        )
        return totals.toDF(*_TOTALS)

    return _union_feeds({feed: compute_feed_totals(feed) for feed in FEEDS})
