"""Many-to-one joins that broadcast based on measured size and salt hot keys."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from feedmill.operators.skew import find_hot_keys, is_hot, shuffle_partitions
from feedmill.workspace import materialize

# Spark's default threshold is lower because it applies to size estimates from compressed files.
DEFAULT_BROADCAST_LIMIT = "64m"

_BYTES_PER_CELL = 16
_HASHED_BYTES_PER_TASK = 32 * 2**20
_MAX_HOT_KEY_REPLICAS = 2048
_UNITS = ("", "k", "m", "g", "t", "p")


def broadcast_limit(spark: SparkSession) -> int:
    """The bytes that may be broadcast: ``spark.sql.autoBroadcastJoinThreshold`` if it is set."""
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


class JoinSide:
    """The dimension side of a many-to-one join, materialized once with its size measured.

    If it fits within the session's broadcast limit, the fact side is not shuffled. Otherwise both
    sides are shuffled and hot keys are salted across many tasks. Set ``is_stored`` to skip
    materialization when the DataFrame is read directly from a checkpoint or table.
    """

    def __init__(self, df: DataFrame, is_stored: bool = False):
        text_bytes = F.sum(octet_length(struct("*").cast("string")))
        aggregates = count(lit(1)).alias("rows"), text_bytes.alias("bytes")
        if is_stored:
            self.rows = df
            metrics = df.agg(*aggregates).first()
        else:
            observation = Observation()
            self.rows = materialize(df.observe(observation, *aggregates))
            metrics = observation.get
        self.count = metrics["rows"]
        self.size = (metrics["bytes"] or 0) + self.count * len(
            df.columns
        ) * _BYTES_PER_CELL
        self.fits_broadcast = self.size <= broadcast_limit(df.sparkSession)

    def select(self, *names: str) -> JoinSide:
        """Return a copy with only the given columns, reusing the full size as an upper bound."""
        projected = copy.copy(self)
        projected.rows = self.rows.select(*names)
        return projected

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        hot_keys: Iterable[int] | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this side on shared key columns (left, inner, semi or anti).

        Pass a precomputed ``find_hot_keys`` result as ``hot_keys`` to save a scan.
        """
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), list(keys), how)

        is_hot_key = is_hot(
            keys, find_hot_keys(facts, keys) if hot_keys is None else hot_keys
        )
        num_salts = min(4 * shuffle_partitions(facts), _MAX_HOT_KEY_REPLICAS)
        # Salting by partition id distributes even identical rows and is stable across task retries.
        salt = when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
        all_salts = explode(
            sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
        )
        # Equal join keys only produce the same hash if they have the same type.
        cast_keys = {key: col(key).try_cast(facts.schema[key].dataType) for key in keys}
        replicated = self.rows.withColumns(cast_keys).withColumn("_salt", all_salts)
        salted = facts.withColumn("_salt", salt)
        return salted.join(
            replicated.hint(self._strategy()), [*keys, "_salt"], how
        ).drop("_salt")

    def _strategy(self) -> str:
        """Choose a shuffle hash join if the build side per task is small, otherwise sort-merge.

        A hash join avoids sorting the fact side but cannot spill to disk.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        bytes_per_task = self.size / min(shuffle_partitions(self.rows), cores)
        return "shuffle_hash" if bytes_per_task <= _HASHED_BYTES_PER_TASK else "merge"


def join_unique(
    facts: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a DataFrame with at most one row per join key; see ``JoinSide``."""
    return JoinSide(side).join_to(facts, keys, how)
