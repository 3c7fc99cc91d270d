"""Commands for model training and batch inference."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import SparkSession

from feedmill.feeds import filter_complete_impressions
from feedmill.models import audiences, devices, prices
from feedmill.sources.lines import read_lines
from feedmill.sources.warehouse import load_impressions

Target = Literal["device", "price"]

_TRAINERS = {"device": devices.train_device_model, "price": prices.train_price_model}
_PREDICTORS = {"device": devices.predict_devices, "price": prices.predict_prices}


def train(spark: SparkSession, target: Target, source: str, model_folder: str) -> None:
    """Train a device category or reserve price model on impression lines and save it."""
    _TRAINERS[target](
        filter_complete_impressions(read_lines(spark, source)), model_folder
    )


def predict(
    spark: SparkSession, target: Target, source: str, model_folder: str, folder: str
) -> None:
    """Score impression lines with a saved model and write the actual and predicted values."""
    impressions = filter_complete_impressions(read_lines(spark, source))
    _PREDICTORS[target](impressions, model_folder).write.parquet(folder)


def train_audiences(
    spark: SparkSession, impressions: str, model_folder: str, count: int = 8
) -> None:
    """Cluster users into audiences by segment membership and save the model."""
    user_segments_df = audiences.user_segments(
        load_impressions(spark.read, impressions)
    )
    audiences.train_audiences(user_segments_df, model_folder, count)


def assign_audiences(
    spark: SparkSession, impressions: str, model_folder: str, folder: str
) -> None:
    """Assign each user to the nearest saved audience cluster and write the assignments."""
    user_segments_df = audiences.user_segments(
        load_impressions(spark.read, impressions)
    )
    audiences.assign_audiences(user_segments_df, model_folder).write.parquet(folder)
