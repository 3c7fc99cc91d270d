"""Word count plans for the text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.jobs import words
from feedmill.plans.scratch import ScratchDir
from feedmill.reports import vocabulary
from feedmill.sources.warehouse import read_raw, table_path


def word_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts to text files and return the ``word: count`` lines."""
    output_dir = ScratchDir(spark, "word_count_text").path("out")
    words.word_count_text(spark, table_path(data_dir, "text_lines"), output_dir)
    return spark.read.text(output_dir).toDF("line")


def word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job once and return the ``(word, count)`` table."""
    outputs = ScratchDir(spark, "word_count_table").outputs()
    source_path = table_path(data_dir, "text_lines")
    words.word_count_table(spark, source_path, outputs.table, outputs.table_location)
    return spark.table(outputs.table)


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per file, with their lift relative to all files."""
    return vocabulary.top_words_per_file(read_raw(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the text, with approximate counts."""
    return vocabulary.approx_frequent_words(read_raw(spark, data_dir, "text_lines"))
