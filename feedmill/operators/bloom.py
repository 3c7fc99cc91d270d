"""A blocked Bloom filter stored as a table, so it never has to fit on one machine.

Each value sets a few bits in a single 64-bit word. Building the filter therefore takes one
aggregation, and probing it takes one join on the word index.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from feedmill.operators.joins import join_unique

# Four values per word at six bits each give a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6
# 64 MB, including the word indexes.
_MAX_BROADCAST_WORDS = 2**22


def build_filter(df: DataFrame, name: str) -> DataFrame:
    """Build a filter table (``word_no``, ``bits``, ``word_count``) from non-null column values."""
    values = df.select(name).dropna()
    distinct_count = values.agg(approx_count_distinct(name)).first()[0]
    word_count = math.ceil(distinct_count / _VALUES_PER_WORD) + 1
    return _words(values, name, word_count).withColumn(
        "word_count", lit(word_count).cast("long")
    )


def probe_filter(
    df: DataFrame, name: str, words: DataFrame, output_col: str
) -> DataFrame:
    """Add boolean ``output_col``: true for every value in the filter, with rare false positives."""
    first_row = words.select("word_count").first()
    indexed = df.withColumn(
        "word_no", _word_index(name, first_row.word_count if first_row else 1)
    )
    joined = join_unique(indexed, words.select("word_no", "bits"), ["word_no"])
    return joined.select(*df.columns, _has_bits(name).alias(output_col))


def screen(
    df: DataFrame, name: str, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for a materialized lookup table.

    Only the possible matches need to be shuffled for the join. The filter is broadcast, so its size
    is capped; beyond tens of millions of values, the false positive rate keeps rising.
    """
    word_count = min(lookup_df.count() // _VALUES_PER_WORD + 1, _MAX_BROADCAST_WORDS)
    word_index = _word_index(name, word_count).alias("word_no")
    packed = df.select(name, word_index, struct("*").alias("row"))
    joined = packed.join(
        broadcast(_words(lookup_df, name, word_count)), "word_no", "left"
    )
    might_match = _has_bits(name)
    return joined.filter(might_match).select("row.*"), joined.filter(
        ~might_match
    ).select("row.*")


def _words(values: DataFrame, name: str, word_count: int) -> DataFrame:
    by_word = values.groupBy(_word_index(name, word_count).alias("word_no"))
    return by_word.agg(bit_or(_bit_mask(name)).alias("bits"))


def _has_bits(name: str) -> Column:
    return _bit_mask(name).bitwiseAND(bitwise_not("bits")).eqNullSafe(0)


def _word_index(name: str, word_count: int) -> Column:
    return pmod(xxhash64(lit("word"), name), lit(word_count))


def _bit_mask(name: str) -> Column:
    digest = xxhash64(lit("bits"), name)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(digest, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_VALUE)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
