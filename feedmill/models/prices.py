"""Predict an impression's reserve price, to impute missing prices and detect outliers."""

from __future__ import annotations

import json

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, ln, nullif, sqrt

from feedmill.functions.values import parse_price
from feedmill.models.features import with_features
from feedmill.sources.files import create_file, read_file
from feedmill.workspace import materialize

FEATURES = (
    "creativesize",
    "countryid",
    "devicecategory",
    "mobilecapability",
    "dealtype",
)

_NUM_HASH_FEATURES = 2**15
# Regularize each coefficient with this many zero-effect pseudo-rows, so rare values don't overfit.
_PRIOR_LINES = 3


def _price() -> Column:
    return nullif(parse_price(col("sellerreserveprice")).cast("double"), lit(0.0))


def train_price_model(impressions: DataFrame, folder: str) -> None:
    """Fit and save a ridge regression on log price, so feature effects are multiplicative.

    For least squares, rows with identical features can be aggregated into their mean label,
    weighted by row count.
    """
    training_df = materialize(
        impressions.select(*FEATURES, ln(_price()).alias("label"))
        .dropna(subset=["label"])
        .groupBy(*FEATURES)
        .agg(avg("label").alias("label"), F.count("*").alias("lines"))
    )
    count, log_min, log_max = training_df.agg(
        F.sum("lines"), F.min("label"), F.max("label")
    ).first()
    if log_min != log_max:
        estimator = LinearRegression(
            weightCol="lines",
            regParam=_PRIOR_LINES / count,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        estimator.fit(with_features(training_df, FEATURES, _NUM_HASH_FEATURES)).save(
            f"{folder}/regression"
        )
    create_file(
        impressions.sparkSession,
        f"{folder}/log_range.json",
        json.dumps([log_min, log_max]),
    )


def predict_prices(impressions: DataFrame, folder: str) -> DataFrame:
    """Return each line's ``actual`` price and a ``predicted`` one clipped to the training range."""
    log_min, log_max = json.loads(
        read_file(impressions.sparkSession, f"{folder}/log_range.json")
    )
    df = impressions.select("line_id", _price().alias("actual"), *FEATURES)
    log_price = lit(log_min).cast("double")
    if log_min != log_max:
        model = LinearRegressionModel.load(f"{folder}/regression")
        df = model.transform(with_features(df, FEATURES, model.numFeatures))
        log_price = least(greatest("prediction", log_price), lit(log_max))
    return df.select("line_id", "actual", exp(log_price).alias("predicted"))


def log_error(predictions: DataFrame) -> float | None:
    """Return the RMSE of the log price over rows with a price, or None if there are none."""
    residual = ln(col("predicted") / col("actual"))
    return predictions.agg(sqrt(avg(residual * residual))).first()[0]
