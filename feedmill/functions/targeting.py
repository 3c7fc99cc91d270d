"""Parse custom targeting strings: semicolon-delimited ``key=value`` pairs whose keys may repeat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, concat, lit, regexp_extract_all


def targeting_pairs(targeting: Column | str) -> Column:
    """Extract the distinct ``key=value`` pairs with a non-empty key."""
    return _extract_distinct_matches(targeting, "([^;=]++=[^;]*+)")


def audience_segments(targeting: Column | str) -> Column:
    """Extract the distinct, non-empty values of the ``aud`` key."""
    return _extract_distinct_matches(targeting, "aud=([^;]++)")


def _extract_distinct_matches(targeting: Column | str, pattern: str) -> Column:
    """Match ``pattern`` at the start of each entry and return distinct capture group 1 values."""
    prefixed = concat(lit(";"), targeting)
    return array_distinct(regexp_extract_all(prefixed, lit(f";{pattern}"), 1))
