"""Word frequency reports for text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, desc, inline, lit

from feedmill.functions.text import explode_words
from feedmill.jobs.words import count_words
from feedmill.operators.ordering import top_per_group
from feedmill.operators.skew import merge_group
from feedmill.workspace import materialize


def top_words_per_file(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent words in each file.

    ``lift`` is a word's relative frequency in the file divided by that across all files.
    """
    counts = materialize(count_words(lines, per=["file_name"]))
    file_totals = counts.groupBy("file_name").agg(F.sum("count").alias("in_file"))
    word_totals = counts.groupBy("word").agg(
        F.sum("count").alias("everywhere"), count("*").alias("files_with_word")
    )
    overall_share = col("everywhere") / counts.agg(F.sum("count")).scalar()
    return (
        top_per_group(counts, ["file_name"], [desc("count"), "word"], top_n)
        .join(file_totals, "file_name")
        .join(word_totals, "word")
        .select(
            "file_name",
            "rank_no",
            "word",
            col("count").alias("occurrences"),
            "files_with_word",
            (col("count") / col("in_file") / overall_share).alias("lift"),
        )
    )


def approx_frequent_words(lines: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find words with a frequency of at least ``1 / one_in_n``, in one pass and bounded memory.

    The sketch is sized to keep the count error below 25% of that threshold, and a word is reported
    when its estimate reaches 75% of it. No word above the threshold is missed, and no word below
    half of it is reported.
    """
    max_tracked = lit(12 * one_in_n)
    partial_sketches = (
        lines.select(explode_words("line").alias("word"))
        .withColumn("group", merge_group())
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total_words"),
        )
    )
    # Without a grouping key Spark would emit a sketch for an empty partition too, and fail on it.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total_words").alias("total_words"),
    )
    top_words = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in_n))
    estimates = merged.select(
        inline(top_words).alias("word", "estimated_count"), "total_words"
    )
    return estimates.filter(
        4 * one_in_n * col("estimated_count") >= 3 * col("total_words")
    )
