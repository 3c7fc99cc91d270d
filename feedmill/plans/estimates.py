"""Plans for sketch-based approximations and model predictions."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.feeds import filter_complete_impressions
from feedmill.functions.times import time_literal
from feedmill.models import audiences, devices, forecast, lookalikes, robots
from feedmill.models import prices as price_model
from feedmill.plans.scratch import ScratchDir
from feedmill.reports import prices, reach
from feedmill.sources.files import create_file
from feedmill.sources.warehouse import read_impressions, read_raw
from feedmill.workspace import materialize

# Lines that landed at or after this timestamp are held out from training.
HELD_OUT_FROM = dt.datetime(2025, 2, 8)
FORECAST_DAY = dt.date(2025, 2, 9)

_log = logging.getLogger(__name__)


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per advertiser from stored daily sketches."""
    sketch_dir = ScratchDir(spark, "approx_reach").path("summaries")
    reach.store_reach_sketches(read_impressions(spark, data_dir), sketch_dir)
    return reach.reach_to_date(spark, sketch_dir)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise user overlap between the top 20 sites."""
    return reach.approx_audience_overlap(read_impressions(spark, data_dir))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible duplicates in the small feed using a stored filter of loaded impression ids."""
    filter_dir = ScratchDir(spark, "approx_already_loaded").path("filter")
    reach.store_loaded_id_filter(read_impressions(spark, data_dir), filter_dir)
    return reach.flag_possible_duplicates(
        read_raw(spark, data_dir, "small_impression_lines"), filter_dir
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reserve price percentiles per creative size."""
    return prices.approx_price_quantiles(read_raw(spark, data_dir, "impression_lines"))


def predict_device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the device model, score the holdout set and report accuracy."""
    model_dir = ScratchDir(spark, "predict_device_category").path("model")
    train_df, holdout_df = _split_by_landing(spark, data_dir)
    devices.train_device_model(train_df, model_dir)
    predictions = materialize(devices.predict_devices(holdout_df, model_dir))
    _report_metrics(spark, model_dir, accuracy=devices.accuracy(predictions))
    return predictions


def predict_reserve_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the price model, score the holdout set and report the log error."""
    model_dir = ScratchDir(spark, "predict_reserve_price").path("model")
    train_df, holdout_df = _split_by_landing(spark, data_dir)
    price_model.train_price_model(train_df, model_dir)
    predictions = materialize(price_model.predict_prices(holdout_df, model_dir))
    _report_metrics(spark, model_dir, log_error=price_model.log_error(predictions))
    return predictions


def _split_by_landing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    impressions = filter_complete_impressions(
        read_raw(spark, data_dir, "impression_lines")
    )
    is_held_out = col("landed_at") >= time_literal(HELD_OUT_FROM)
    return impressions.filter(~is_held_out), impressions.filter(is_held_out)


def _report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    create_file(spark, f"{folder}/held_out.json", json.dumps(metrics))
    _log.info("held-out results of the model in %s: %s", folder, metrics)


def forecast_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one day's hourly impressions per country from the preceding days."""
    return forecast.forecast_traffic(read_impressions(spark, data_dir), FORECAST_DAY)


def cluster_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight audiences by their segments and save the centroids."""
    centroid_dir = ScratchDir(spark, "cluster_audiences").path("centres")
    return audiences.cluster_audiences(read_impressions(spark, data_dir), centroid_dir)


def lookalike_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unreached users for each advertiser that has reached at least 5% of users."""
    return lookalikes.lookalike_audiences(read_impressions(spark, data_dir))


def flag_robot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user for bot-like traffic."""
    return robots.flag_robot_users(read_impressions(spark, data_dir))
