"""Spark session setup and recommended default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, and codegen for wide records can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Let Spark clean up this run's checkpoints once no DataFrame references them.
_STARTUP_CONFIG = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(
    app_name: str = "feedmill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Jobs also accept an external classic (non-Connect) session."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_CONFIG, **(overrides or {})}).getOrCreate()
    _apply_config(spark, get_unset_defaults(spark, SQL_DEFAULTS))
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults for config keys that neither the caller nor the cluster has set."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    _apply_config(spark, values)
    try:
        yield
    finally:
        _apply_config(spark, previous_values)


def _apply_config(spark: SparkSession, values: Mapping[str, str | None]) -> None:
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
