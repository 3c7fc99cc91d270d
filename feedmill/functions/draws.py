"""Deterministic pseudorandom value generators.

Random bits come from hashing a seed, a label and a row ID, so they are stable across
repartitioning and task retries. A ``ValueGenerator`` maps those bits to a column value.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    char,
    concat,
    concat_ws,
    get,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

ValueGenerator = Callable[[Column], Column]

_GUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def random_bits(seed: int, label: str, row_id: Column | str) -> Column:
    """Return 64 pseudorandom bits per row. Different labels produce independent values."""
    return xxhash64(lit(f"{seed}:{label}"), row_id)


def to_unit_interval(bits: Column) -> Column:
    """Map random bits to a double in [0, 1)."""
    return shiftrightunsigned(bits, 11) / float(2**53)


def random_integer(low: int, high: int) -> ValueGenerator:
    """Return a generator of integers from ``low`` to ``high``, inclusive."""
    if high < low:
        raise ValueError(f"empty range {low} to {high}")
    return lambda bits: pmod(bits, lit(high - low + 1)) + low


def random_choice(values: Sequence[str]) -> ValueGenerator:
    """Return a generator that samples uniformly from ``values``."""
    random_index = random_integer(0, len(values) - 1)
    return lambda bits: get(lit(list(values)), random_index(bits).cast("int"))


def random_letters(length: int) -> ValueGenerator:
    """Return a generator of strings of ``length`` lowercase ASCII letters."""
    random_char_code = random_integer(
        ord(string.ascii_lowercase[0]), ord(string.ascii_lowercase[-1])
    )
    return lambda bits: concat(
        *(char(random_char_code(xxhash64(bits, lit(i)))) for i in range(length))
    )


def guid(bits: Column) -> Column:
    """Generate a lowercase GUID from random bits."""
    digest = md5(bits.cast("string"))
    return concat_ws(
        "-", *(substring(digest, start, size) for start, size in _GUID_GROUPS)
    )
