"""Raw feed parsers and filters shared by jobs, reports and models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from feedmill.functions.delimited import (
    has_fields,
    extract_field,
    split_fields,
    split_quoted,
)
from feedmill.functions.values import parse_digits
from feedmill.layouts import (
    CATALOGUE_ARRAYS,
    CATALOGUE_VALUES,
    IMPRESSION_FIELDS,
    SMALL_IMPRESSION_FIELDS,
    SOURCE_FIELDS,
)
from feedmill.operators.json_records import parse_json_lines
from feedmill.operators.records import (
    accepted,
    field_at,
    name_fields,
    parse_lines,
    split_lines,
)
from feedmill.sources.lines import LINE_COLUMNS

_LOOKUP_KEYS = ("advertiserid", "countryid")


@dataclass(frozen=True)
class FeedFormat:
    """Impression field layout and CSV quoting setting for a feed."""

    fields: Sequence[str] = IMPRESSION_FIELDS
    quoted: bool = False

    def names(self, kind: str) -> Sequence[str]:
        """Return the field names for impression, advertiser or country lines."""
        return self.fields if kind == "impression" else SOURCE_FIELDS[kind]

    def position(self, name: str) -> int:
        """Return the zero-based index of a required impression field."""
        if name not in self.fields:
            raise ValueError(f"the field list lacks {name}")
        return self.fields.index(name)

    def parse(self, lines_df: DataFrame, kind: str, at_least: int = 0) -> DataFrame:
        """Parse lines into ``fields``, setting a rejection ``reason`` on malformed lines."""
        if self.quoted:
            return parse_lines(lines_df, split_quoted, at_least, len(self.names(kind)))
        return split_lines(lines_df, at_least, len(self.names(kind)))

    def parse_keyed(self, lines_df: DataFrame) -> DataFrame:
        """Parse impression lines and add the required ``advertiserid`` and ``countryid`` keys."""
        key_positions = {name: self.position(name) for name in _LOOKUP_KEYS}
        key_columns = {
            name: field_at(position) if self.quoted else extract_field("line", position)
            for name, position in key_positions.items()
        }
        return self.parse(
            lines_df, "impression", max(key_positions.values()) + 1
        ).withColumns(key_columns)


def parse_source_lines(lines_df: DataFrame, kind: str, at_least: int = 0) -> DataFrame:
    """Split impression, advertiser or country lines on every comma, with a rejection ``reason``."""
    return FeedFormat().parse(lines_df, kind, at_least)


def parse_raw_records(lines_df: DataFrame, kind: str, at_least: int = 0) -> DataFrame:
    """Parse source lines into named columns, dropping lines with too few or too many fields."""
    field_names = SOURCE_FIELDS[kind]
    parsed_df = parse_lines(lines_df, split_fields, at_least, len(field_names))
    return accepted(parsed_df).select(*LINE_COLUMNS, *name_fields(field_names))


def filter_keyed_impressions(lines_df: DataFrame) -> DataFrame:
    """Keep impression lines with ``advertiserid`` and ``countryid``, adding both as columns."""
    return accepted(FeedFormat().parse_keyed(lines_df)).select(
        *LINE_COLUMNS, *_LOOKUP_KEYS
    )


def filter_complete_impressions(lines_df: DataFrame) -> DataFrame:
    """Return the parsed impression lines that have exactly 53 fields."""
    return parse_raw_records(lines_df, "impression", at_least=len(IMPRESSION_FIELDS))


def extract_feed_ids(small_feed_df: DataFrame) -> DataFrame:
    """Extract the impression ID and creative version from small-feed lines with enough fields.

    The ID is the last field and the version precedes the user agent, so both can be extracted
    even from a line with malformed quoting.
    """
    complete_df = small_feed_df.filter(has_fields("line", len(SMALL_IMPRESSION_FIELDS)))
    version = extract_field("line", SMALL_IMPRESSION_FIELDS.index("creativeversion"))
    return complete_df.select(
        "line_id",
        "file_name",
        "landed_at",
        substring_index("line", ",", -1).alias("impression_id"),
        parse_digits(version).alias("creative_version"),
    ).filter(col("impression_id") != "")


def parse_catalogue(lines_df: DataFrame) -> DataFrame:
    """Parse each country catalogue JSON line into a ``record`` or a rejection ``reason``."""
    return parse_json_lines(lines_df, CATALOGUE_VALUES, CATALOGUE_ARRAYS)
