"""Ingest delimited text into files and tables.

Every ``source`` is a text file, a folder, a glob or a line table. The loaders append, so rerunning
one duplicates its rows; see ``feedmill.jobs.incremental`` for an idempotent load.
Parsing needs no shuffle, and each output re-parses the source instead of caching all of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import LongType, StringType, StructType

from feedmill.feeds import FeedFormat, parse_source_lines
from feedmill.functions.delimited import WORD_FIELD, extract_fields, split_quoted
from feedmill.functions.values import parse_time
from feedmill.layouts import (
    ADVERTISER_SCHEMA,
    COUNTRY_SCHEMA,
    IMPRESSION_FIELDS,
    IMPRESSION_FILE_PATTERN,
    SMALL_IMPRESSION_FIELDS,
    SOURCE_FIELDS,
    WINDOW_SECONDS,
    SourceKind,
)
from feedmill.operators.records import (
    accepted,
    conform_columns,
    name_fields,
    parse_lines,
    string_schema,
    type_fields,
)
from feedmill.operators.windows import with_window
from feedmill.sources.lines import LINE_COLUMNS, read_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.schemas import impression_feed_schema, load_schema, parse_schema
from feedmill.sources.sinks import Outputs


def ingest_impressions(
    spark: SparkSession,
    source: str,
    outputs: Outputs,
    quarantine: Quarantine,
    pattern: str = IMPRESSION_FILE_PATTERN,
    fields: Sequence[str] = IMPRESSION_FIELDS,
    quoted: bool = False,
) -> None:
    """Load the impression files whose names match ``pattern``, adding each record's time window."""
    parsed = FeedFormat(fields, quoted).parse(
        read_lines(spark, source, pattern), "impression"
    )
    records = assign_impression_windows(accepted(parsed), fields)
    quarantine.set_aside(parsed)
    outputs.write(records)


def assign_impression_windows(
    parsed: DataFrame, fields: Sequence[str] = IMPRESSION_FIELDS
) -> DataFrame:
    """Return the named fields with their 15-second window bounds (null if the time is invalid)."""
    if "time" not in fields:
        raise ValueError("the field list lacks time")
    records = parsed.select(*name_fields(fields))
    return with_window(records, parse_time(col("time")), WINDOW_SECONDS)


def ingest_by_source(
    spark: SparkSession,
    kind: SourceKind,
    source: str,
    outputs: Outputs,
    quarantine: Quarantine,
) -> None:
    """Load raw impression, advertiser or country lines into named string columns."""
    if kind not in SOURCE_FIELDS:
        raise ValueError(
            f"unknown source {kind!r}; expected one of {', '.join(SOURCE_FIELDS)}"
        )
    parsed = parse_source_lines(read_lines(spark, source), kind)
    outputs.write(quarantine.screen(parsed).select(*name_fields(SOURCE_FIELDS[kind])))


def load_countries(
    spark: SparkSession,
    source: str,
    outputs: Outputs,
    quarantine: Quarantine,
    quoted: bool = False,
) -> None:
    """Load country lines into five columns with an integer id; extra fields are ignored.

    By default each word is a field, so a two-word name shifts the later fields. Set ``quoted`` to
    read the lines as quoted CSV instead.
    """
    schema = parse_schema(COUNTRY_SCHEMA)
    splitter = split_quoted if quoted else partial(extract_fields, pattern=WORD_FIELD)
    parsed = parse_lines(read_lines(spark, source), splitter, at_least=len(schema))
    outputs.write(quarantine.screen(type_fields(parsed, schema)).select("record.*"))


def load_advertisers(
    spark: SparkSession,
    source: str,
    outputs: Outputs,
    quarantine: Quarantine,
    schema: str = ADVERTISER_SCHEMA,
    quoted: bool = False,
) -> None:
    """Load advertiser lines using a schema given as a ``name:TYPE`` list or a JSON schema file.

    By default special characters end a field, so an '&' or an accent splits a name. Set ``quoted``
    to read the lines as quoted CSV instead.
    """
    target_schema = load_schema(spark, schema)
    splitter = split_quoted if quoted else extract_fields
    parsed = parse_lines(
        read_lines(spark, source), splitter, at_least=1, at_most=len(target_schema)
    )
    typed = type_fields(parsed, target_schema, trim_values=True)
    outputs.write(quarantine.screen(typed).select("record.*"))


def apply_schema(
    spark: SparkSession,
    source: str,
    outputs: Outputs,
    quarantine: Quarantine,
    schema: str | None = None,
) -> None:
    """Load quoted CSV into typed columns, enforcing the schema's types and required fields.

    Defaults to the schema of the 29-field impression feed.
    """
    target_schema = load_schema(spark, schema) if schema else impression_feed_schema()
    typed = parse_typed(read_lines(spark, source), target_schema)
    outputs.write(quarantine.screen(typed).select("record.*"))


def parse_typed(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse quoted CSV lines, adding a typed ``record`` or a rejection ``reason`` to each."""
    return type_fields(parse_lines(lines, split_quoted, at_most=len(schema)), schema)


def conform_feeds(
    spark: SparkSession,
    full_source: str,
    small_source: str,
    outputs: Outputs,
    quarantine: Quarantine,
) -> None:
    """Load the 53-field and 29-field feeds into one schema of ``impression_`` string columns."""
    prefix = "impression_"
    lineage_schema = StructType().add("feed", StringType()).add("line_id", LongType())
    schema = StructType([*lineage_schema, *string_schema(IMPRESSION_FIELDS, prefix)])

    def parse_feed(source: str, fields: Sequence[str]) -> DataFrame:
        return parse_lines(
            read_lines(spark, source), split_quoted, len(fields), len(fields)
        )

    def conform_to_schema(
        feed: str, parsed: DataFrame, fields: Sequence[str]
    ) -> DataFrame:
        columns = [lit(feed).alias("feed"), "line_id", *name_fields(fields, prefix)]
        return conform_columns(accepted(parsed).select(*columns), schema)

    full_feed = parse_feed(full_source, IMPRESSION_FIELDS)
    small_feed = parse_feed(small_source, SMALL_IMPRESSION_FIELDS)
    quarantine.set_aside(full_feed, small_feed)
    records = conform_to_schema("full", full_feed, IMPRESSION_FIELDS)
    outputs.write(
        records.union(conform_to_schema("small", small_feed, SMALL_IMPRESSION_FIELDS))
    )


def replay_quarantine(
    spark: SparkSession, source: str, outputs: Outputs, quarantine: Quarantine
) -> DataFrame:
    """Reprocess the 'too_long' lines in the quarantine folder ``source`` as quoted CSV.

    Most were rejected only because of a comma in a quoted user agent. Lines that still fail go to
    the new quarantine. Returns each line's ``status`` and, if it was recovered, its fields.
    """
    too_long_lines = Quarantine(source).read(spark).filter(col("reason") == "too_long")
    parsed = parse_lines(
        too_long_lines.select(*LINE_COLUMNS), split_quoted, 0, len(IMPRESSION_FIELDS)
    )
    outputs.write(quarantine.screen(parsed).select(*name_fields(IMPRESSION_FIELDS)))
    results = parsed.select(
        "line_id",
        coalesce("reason", lit("recovered")).alias("status"),
        when(col("reason").isNull(), col("fields")).alias("fields"),
    )
    return results.select("line_id", "status", *name_fields(IMPRESSION_FIELDS))
