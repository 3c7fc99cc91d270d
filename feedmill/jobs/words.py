"""Word count jobs for text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.text import explode_words, format_pair
from feedmill.sources.lines import read_lines
from feedmill.sources.sinks import append_table, write_text


def count_words(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each ``word``, optionally per group. Supports streaming input."""
    return (
        lines.select(*per, explode_words("line").alias("word"))
        .groupBy(*per, "word")
        .count()
    )


def word_count_text(
    spark: SparkSession, source: str, folder: str, pattern: str = "*"
) -> None:
    """Write one ``word: count`` line per word to a new folder."""
    counts = count_words(read_lines(spark, source, pattern))
    write_text(counts.select(format_pair("word", "count").alias("line")), folder)


def word_count_table(
    spark: SparkSession,
    source: str,
    table: str,
    table_location: str | None = None,
    pattern: str = "*",
) -> None:
    """Append one ``(word, count)`` row per word to a table without updating existing counts."""
    append_table(count_words(read_lines(spark, source, pattern)), table, table_location)
