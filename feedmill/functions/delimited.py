"""Column expressions for parsing and serializing delimited text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from feedmill.functions.text import full_match

# Field patterns for ``extract_fields``. Country files use single words, while advertiser and
# staff files also allow spaces and '#'.
WORD_FIELD = "[0-9A-Za-z_']+"
PHRASE_FIELD = "[0-9A-Za-z #_']+"

# Matches a line whose quotes either enclose whole fields or are doubled inside them. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CSV = r'[^"\n]*+(?:(?<![^,])(?:"[^"\n]*+")++(?![^,])[^"\n]*+)*+'


def split_fields(line: Column | str, separator: str = ",") -> Column:
    """Split on every separator, treating quotes as literal text and preserving empty fields."""
    return split(line, re.escape(separator), -1)


def count_fields(line: Column | str) -> Column:
    """Count comma-separated fields, ignoring CSV quoting."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def has_fields(line: Column | str, min_fields: int) -> Column:
    """Check for at least ``min_fields`` comma-separated fields; cheaper than counting them."""
    if min_fields <= 1:
        return lit(True)
    return octet_length(substring_index(line, ",", min_fields - 1)) < octet_length(line)


def extract_field(line: Column | str, position: int) -> Column:
    """Return the field at a zero-based position, or null if absent, without a full split."""
    field = substring_index(substring_index(line, ",", position + 1), ",", -1)
    return when(has_fields(line, position + 1), field)


def extract_fields(line: Column | str, pattern: str = PHRASE_FIELD) -> Column:
    """Extract each match of ``pattern`` as a field, dropping empty fields."""
    return regexp_extract_all(line, lit(pattern), 0)


def split_quoted(line: Column) -> Column:
    """Split a quoted CSV line into unquoted fields, or return null if it is malformed.

    Spark's ``from_csv`` tolerates unescaped quotes and does not expose the field count, so it
    cannot detect malformed lines. Instead, replace the delimiting commas with newlines, which
    never occur within a line, and split on those.
    """
    trimmed_line = when(line.endswith('"'), left(line, length(line) - 1)).otherwise(
        line
    )
    newline_delimited = array_join(
        transform(split(trimmed_line, '"', -1), _mark_separators), ""
    )
    return when(~line.contains('"'), split_fields(line)).when(
        full_match(line, _QUOTED_CSV), split(newline_delimited, "\n", -1)
    )


def _mark_separators(piece: Column, place: Column) -> Column:
    """Replace unquoted commas with newlines and unescape doubled quotes.

    After splitting a line on quotes, even-indexed segments are outside quoted fields and
    odd-indexed segments are inside them.
    """
    is_escaped_quote = (piece == "") & (place > 0)
    return (
        when(place % 2 == 1, piece)
        .when(is_escaped_quote, '"')
        .otherwise(replace(piece, lit(","), lit("\n")))
    )


def quote_field(value: Column) -> Column:
    """Quote a value for CSV if it contains a comma, a quote or a line break."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)


def join_items(items: Column | str, separator: str = ",") -> Column:
    """Join array elements, preserving empty and null elements as empty fields."""
    return array_join(items, separator, "")


def join_fields(values: Iterable[Column], separator: str = ",") -> Column:
    """Join values of any type into a delimited line, writing nulls as empty fields."""
    return join_items(array(*(value.cast("string") for value in values)), separator)


def redelimit(line: Column | str, old: str = ",", new: str = "|") -> Column:
    """Replace every occurrence of the ``old`` delimiter with ``new``."""
    return replace(line, lit(old), lit(new))
