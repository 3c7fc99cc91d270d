"""Strict conversions between feed strings and typed values. Invalid input parses to null.

A plain cast is too permissive for feeds: it accepts ' 7' as a number and '2025' as a timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split, struct, to_csv, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from feedmill.functions.text import full_match

# Feed timestamp format: microsecond precision, no time zone.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    LongType(): "-?[0-9]+",
    DoubleType(): r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    BooleanType(): "(?i:true|false)",
    DateType(): _DATE,
    TimestampNTZType(): _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}",
}


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type`` only if it exactly matches the feed format for that type."""
    if data_type == StringType():
        return text
    return when(full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def parse_time(text: Column) -> Column:
    """Parse a valid date and time in ``TIME_FORMAT`` as a ``timestamp_ntz``."""
    return parse_value(text, TimestampNTZType())


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse an integer consisting only of 1 to ``max_digits`` ASCII digits."""
    return when(full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse an exact decimal price with 1 to 9 integer digits and up to 4 fractional digits."""
    is_valid_price = full_match(text, r"[0-9]{1,9}(?:\.[0-9]{1,4})?")
    return when(is_valid_price, text.try_cast("decimal(13,4)"))


def format_time(timestamp: Column, pattern: str = TIME_FORMAT) -> Column:
    """Format a ``timestamp_ntz`` as a string. The pattern must not produce commas or quotes."""
    # date_format would convert via the session time zone and shift timestamps in a DST gap.
    return when(
        timestamp.isNotNull(),
        to_csv(struct(timestamp), {"timestampNTZFormat": pattern}),
    )


def format_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that round-trips through ``parse_value``."""
    return (
        format_time(value) if data_type == TimestampNTZType() else value.cast("string")
    )


def constant_array(items: Iterable[object], item_type: DataType) -> Column:
    """Build a numeric or timestamp array from a single literal instead of one per element."""
    text = ",".join(map(str, items))
    return (split(lit(text), ",") if text else array()).cast(ArrayType(item_type))
