"""String matching, tokenization, formatting and normalization helpers."""

from __future__ import annotations

import fnmatch
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    explode,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)

# A word is a sequence of ASCII letters and straight apostrophes.
WORD_PATTERN = "[A-Za-z']+"


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, allow no trailing line terminator."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def matches_glob(name: Column | str, pattern: str) -> Column:
    """Check whether the entire name matches a case-sensitive glob such as ``data_*.csv``."""
    return lit(True) if pattern == "*" else full_match(name, fnmatch.translate(pattern))


def explode_words(text: Column | str) -> Column:
    """Tokenize text into one row per word, preserving case."""
    return explode(regexp_extract_all(text, lit(WORD_PATTERN), 0))


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Format a key-value pair as ``key: value``."""
    return concat(key, lit(": "), value)


def zero_pad(number: Column | str, width: int = 3) -> Column:
    """Zero-pad a non-negative integer to ``width`` digits without truncating longer values."""
    return lpad(number, greatest(length(number), lit(width)), "0")


def strip_non_ascii(text: Column | str) -> Column:
    """Remove all non-ASCII characters."""
    return regexp_replace(text, r"[^\x00-\x7F]+", "")


def normalize_name(name: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    normalized = translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)
    return when(trim(name) != "", normalized)
