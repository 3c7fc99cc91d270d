"""Fuzzy matching of names within an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    md5,
    sequence,
    struct,
    substr,
    unhex,
    when,
)

from feedmill.workspace import materialize

# Edit codes for insertion and deletion; a substitution is encoded as its 1-based position.
_CANDIDATE_IS_LONGER = 0
_NAME_IS_LONGER = -1


def match_within_one_edit(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each distinct ``name`` to the candidates within an edit distance of 1.

    ``candidates`` has ``id`` and ``name`` columns. For each matched name, return the minimum
    ``distance`` (0 or 1), the number of ``candidates`` at that distance and their minimum ``id``.
    There are no false negatives and no pairwise comparisons: both sides are exploded into edit
    keys, candidates are counted per key, and a candidate at distance 1 shares exactly one key with
    the name.
    """
    name_counts = materialize(
        candidates.groupBy("name").agg(
            F.min("id").alias("id"), count("*").alias("candidates")
        )
    )
    queries = names.select("name")
    exact_matches = queries.join(name_counts, "name").withColumn("distance", lit(0))

    aggs = [F.min("id").alias("id"), F.sum("candidates").alias("candidates")]
    candidate_keys = (
        _explode_edit_keys(name_counts, _CANDIDATE_IS_LONGER, _NAME_IS_LONGER)
        .groupBy("way")
        .agg(*aggs)
    )
    query_keys = _explode_edit_keys(
        queries.join(name_counts, "name", "anti"), _NAME_IS_LONGER, _CANDIDATE_IS_LONGER
    )
    fuzzy_matches = query_keys.join(candidate_keys, "way").groupBy("name").agg(*aggs)
    return exact_matches.unionByName(fuzzy_matches.withColumn("distance", lit(1)))


def _explode_edit_keys(
    df: DataFrame, code_if_longer: int, code_if_shorter: int
) -> DataFrame:
    """Return one row per edit key (``way``): an edit code and a digest of the unedited text."""
    name, position = col("name"), col("_position")
    # Each name explodes into dozens of rows, so repartition even small inputs across all cores.
    repartitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "name"
    )
    exploded = repartitioned.withColumn(
        "_position", explode(sequence(lit(0), length(name)))
    )
    shared_text = concat(left(name, position - 1), substr(name, position + 1))
    # Deleting any character in a run of repeats gives the same text, so emit one deletion per run.
    is_run_end = name.substr(position, lit(1)) != name.substr(position + 1, lit(1))
    edits = (
        when(position == 0, array(lit(code_if_shorter)))
        .when(is_run_end, array(position, lit(code_if_longer)))
        .otherwise(array(position))
    )
    hashed = exploded.select(
        *df.columns, _digest(shared_text).alias("_text"), edits.alias("_edits")
    )
    edit_keys = hashed.withColumn("_edit", explode("_edits"))
    return edit_keys.select(*df.columns, struct("_edit", "_text").alias("way"))


def _digest(text: Column) -> Column:
    return unhex(md5(text))
