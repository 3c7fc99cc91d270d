"""Build feature vectors from the string columns of raw impressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame


def with_features(
    df: DataFrame, input_cols: Sequence[str], num_features: int
) -> DataFrame:
    """Add a ``features`` vector by hashing each input value to one of ``num_features`` indicators.

    Hashing needs no vocabulary, so the model size is fixed and unseen values need no handling.
    """
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=num_features
    )
    return hasher.transform(df)
