"""Impute device categories that are missing from the feed.

The model is one rule table per level of granularity: a global default, one category per operating
system, and overrides for increasingly specific feature combinations. This supports any number of
categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    nullif,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feedmill.operators.joins import JoinSide
from feedmill.workspace import materialize

LABEL = "devicecategory"
FEATURES = ("os", "mobiledevice", "mobilecapability", "bandwidthgroupid")

_LEVELS = (0, 1, 2, len(FEATURES))
_RULE_SCHEMA = "key bigint, category string"
# Standard deviations by which an override must beat the coarser rule, to avoid fitting noise.
_MIN_EVIDENCE = 2.0


def train_device_model(impressions: DataFrame, folder: str) -> None:
    """Train on all labelled impressions and write each level's rules to ``folder``."""
    labelled = impressions.filter(col(LABEL) != "").groupBy(*FEATURES, LABEL).count()
    training_df = materialize(_with_null_prediction(labelled))
    count = col("count")
    majority_count = col("best")
    correct_count = col("right")
    for level in _LEVELS:
        by_label = _keyed(training_df, level).groupBy("key", "predicted", LABEL)
        label_counts = by_label.agg(F.sum(count).alias("count"))
        key_stats = label_counts.groupBy("key").agg(
            F.min(struct(-count, LABEL))[LABEL].alias("category"),
            F.max(count).alias("best"),
            F.max(when(col(LABEL) == col("predicted"), count).otherwise(0)).alias(
                "right"
            ),
        )
        min_gain = (
            _MIN_EVIDENCE * sqrt(majority_count + correct_count)
            if level > 1
            else lit(0)
        )
        rules = key_stats.filter(majority_count - correct_count >= min_gain).select(
            "key", "category"
        )
        rules.write.parquet(f"{folder}/level_{level}")
        training_df = _apply_level_rules(training_df, folder, level)


def predict_devices(impressions: DataFrame, folder: str) -> DataFrame:
    """Return each line's ``actual`` category (null if empty) and the saved model's prediction."""
    df = _with_null_prediction(impressions.select("line_id", LABEL, *FEATURES))
    for level in _LEVELS:
        df = _apply_level_rules(df, folder, level)
    return df.select("line_id", nullif(LABEL, lit("")).alias("actual"), "predicted")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if none are labelled."""
    return predictions.agg(
        avg((col("actual") == col("predicted")).cast("int"))
    ).first()[0]


def _with_null_prediction(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted", lit(None).cast("string"))


def _keyed(df: DataFrame, level: int) -> DataFrame:
    return df.withColumn("key", xxhash64(F.slice(array(*FEATURES), 1, level)))


def _apply_level_rules(df: DataFrame, folder: str, level: int) -> DataFrame:
    """Override the prediction for rows that match a rule at the given level."""
    rules = df.sparkSession.read.schema(_RULE_SCHEMA).parquet(f"{folder}/level_{level}")
    joined = JoinSide(rules, is_stored=True).join_to(_keyed(df, level), ["key"])
    return joined.withColumn("predicted", coalesce("category", "predicted")).select(
        df.columns
    )
