"""Cluster users into audiences by segment membership.

A user with k segments is represented as a vector with value 1/sqrt(k) for each segment. Audiences
are k-means clusters of those vectors. Vectors and centroids are both stored as one row per segment,
so neither the full set of segments nor a single user's segments have to fit in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nullif,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feedmill.functions.targeting import audience_segments
from feedmill.operators.joins import JoinSide
from feedmill.workspace import materialize

# Fixed-point scale for centroid values: integer sums give identical users identical distances.
_SCALE = 10**9


def user_segments(impressions: DataFrame) -> DataFrame:
    """Return the distinct (user, segment) pairs found in the impressions."""
    segment = explode(audience_segments("custom_targeting")).alias("segment")
    return impressions.dropna(subset=["user_id"]).select("user_id", segment).distinct()


def train_audiences(
    memberships: DataFrame, folder: str, audiences: int = 8, tolerance: float = 1e-4
) -> None:
    """Fit k-means on the output of ``user_segments`` and save the centroids.

    Clusters are initialized by grouping users on the most popular segment they belong to. Unlike
    random initialization, this is deterministic and works on nearly orthogonal vectors, and each
    iteration can only improve on it. Training stops when the mean squared distance to the
    centroids decreases by no more than ``tolerance``.
    """
    # Every iteration groups and joins by user, so hash the ids and partition by them up front.
    hashed = memberships.withColumn("user_id", xxhash64("user_id"))
    training_df = materialize(hashed.repartition("user_id"))
    segment_counts = (
        training_df.groupBy("segment").count().orderBy(desc("count"), "segment")
    )
    seeds = lit([row.segment for row in segment_counts.take(audiences - 1)]).cast(
        "array<string>"
    )
    seed_index = nullif(array_position(seeds, col("segment")), lit(0)) - 1
    assignments = training_df.groupBy("user_id").agg(
        count("*").alias("segment_count"),
        coalesce(F.min(seed_index), lit(audiences - 1)).alias("cluster_id"),
    )
    model = _Centroids(_compute_centroids(training_df, assignments, audiences))
    prev_cost = math.inf
    while prev_cost - model.mean_cost > tolerance:
        prev_cost = model.mean_cost
        model = _Centroids(
            _compute_centroids(training_df, model.nearest(training_df), audiences)
        )
    model.side.rows.write.parquet(folder)


def assign_audiences(memberships: DataFrame, folder: str) -> DataFrame:
    """Return each user's ``segment_count`` and the ``cluster_id`` of the nearest saved centroid."""
    return _Centroids(memberships.sparkSession.read.parquet(folder)).nearest(
        memberships
    )


def cluster_audiences(
    impressions: DataFrame, folder: str, audiences: int = 8
) -> DataFrame:
    """Train and save an audience model, then assign the training users to its clusters."""
    memberships = materialize(user_segments(impressions))
    train_audiences(memberships, folder, audiences)
    return assign_audiences(memberships, folder)


def _compute_centroids(
    memberships: DataFrame, assignments: DataFrame, audiences: int
) -> DataFrame:
    """Aggregate each cluster's vector components and fractional user count by segment."""
    aggregates = []
    for cluster_id in range(audiences):
        segment_count = when(col("cluster_id") == cluster_id, col("segment_count"))
        aggregates += [
            F.sum(1 / sqrt(segment_count)).alias(f"sum_{cluster_id}"),
            F.sum(1 / segment_count).alias(f"users_{cluster_id}"),
        ]
    return memberships.join(assignments, "user_id").groupBy("segment").agg(*aggregates)


class _Centroids:
    """The output of ``_compute_centroids`` with each cluster's size and squared norm."""

    def __init__(self, centroids: DataFrame):
        self.side = JoinSide(centroids)
        cluster_ids = range(len(centroids.columns) // 2)
        totals = self.side.rows.agg(
            *(
                struct(F.sum(f"users_{i}"), F.sum(col(f"sum_{i}") ** 2))
                for i in cluster_ids
            )
        ).first()
        self._totals = {i: total for i, total in zip(cluster_ids, totals) if total[0]}
        user_count = sum(size for size, _ in self._totals.values())
        explained = sum(sq_norm / size for size, sq_norm in self._totals.values())
        self.mean_cost = 1 - explained / user_count if user_count else 0.0

    def nearest(self, memberships: DataFrame) -> DataFrame:
        # Squared distance to each centroid, omitting the user's squared norm, which is always 1.
        candidates = [
            struct(lit(math.inf).alias("distance"), lit(0).alias("cluster_id"))
        ]
        for i, (size, sq_norm) in self._totals.items():
            scaled = (coalesce(f"sum_{i}", lit(0.0)) * (_SCALE / size)).cast("bigint")
            distance = sq_norm / size**2 - 2 * F.sum(scaled) / _SCALE / sqrt(count("*"))
            candidates.append(
                struct(distance.alias("distance"), lit(i).alias("cluster_id"))
            )
        return (
            self.side.join_to(memberships, ["segment"])
            .groupBy("user_id")
            .agg(
                count("*").cast("int").alias("segment_count"),
                array_min(array(*candidates))["cluster_id"].alias("cluster_id"),
            )
        )
