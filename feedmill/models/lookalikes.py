"""Find users who resemble an advertiser's audience but have not seen its ads."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bround,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    ln,
    map_from_arrays,
    xxhash64,
)

from feedmill.functions.targeting import audience_segments
from feedmill.operators.joins import join_unique
from feedmill.operators.ordering import row_index
from feedmill.workspace import materialize

# Smoothing prior: each trait's reach rate includes this many pseudo-users at the base rate.
_PRIOR_USERS = 10


def lookalike_audiences(impressions: DataFrame, min_reach: float = 0.05) -> DataFrame:
    """Rank unreached users for each advertiser that reached at least ``min_reach`` of all users.

    A user's traits are their segments and sites. A trait's weight for an advertiser is its log
    lift: the log ratio of the reach rate among users with the trait to the overall reach rate.
    A user's ``score`` is the mean weight of their traits, so a positive score means above-average
    similarity to the audience. Users are scored against one profile per advertiser, never pairwise.
    """
    known_df = impressions.dropna(subset=["user_id"])
    reached = materialize(
        known_df.select("advertiser_id", "user_id").dropna().distinct()
    )
    num_users = known_df.select("user_id").distinct().count()
    # The collected result is bounded by the mean number of advertisers per user / min_reach.
    eligible = (
        reached.groupBy("advertiser_id")
        .count()
        .filter(col("count") >= min_reach * num_users)
    )
    reach = dict(sorted(eligible.collect()))

    advertisers_by_user = (
        reached.filter(col("advertiser_id").isin(list(reach)))
        .groupBy("user_id")
        .agg(collect_set("advertiser_id").alias("seen"))
    )
    traits = materialize(
        _user_traits(known_df).join(advertisers_by_user, "user_id", "left")
    )

    weights = []
    for advertiser_id, num_reached in reach.items():
        base_rate = num_reached / num_users
        hits = (
            count_if(array_contains("seen", advertiser_id)) + _PRIOR_USERS * base_rate
        )
        weights.append(ln(hits / (F.count("*") + _PRIOR_USERS) / base_rate))
    profiles = traits.groupBy("trait").agg(
        array(*weights).cast("array<double>").alias("weights")
    )

    means = [bround(avg(col("weights")[i]), 9) for i in range(len(reach))]
    scores = map_from_arrays(lit(list(reach)), array(*means)).cast(
        "map<bigint, double>"
    )
    prospects = (
        join_unique(traits, profiles, ["trait"])
        .groupBy("user_id", "seen")
        .agg(scores.alias("scores"))
        .select("user_id", "seen", explode("scores").alias("advertiser_id", "score"))
        .filter(~array_contains("seen", col("advertiser_id")).eqNullSafe(True))
    )
    sort_cols = ["advertiser_id", "distance", "user_id"]
    indexed = row_index(
        prospects.drop("seen").withColumn("distance", -col("score")), sort_cols
    )
    offsets = list(
        accumulate((num_users - count for count in reach.values()), initial=0)
    )
    offset_map = map_from_arrays(lit(list(reach)), lit(offsets[:-1])).cast(
        "map<bigint, bigint>"
    )
    rank = col("row_index") - offset_map[col("advertiser_id")] + 1
    return indexed.select("advertiser_id", rank.alias("rank_no"), "user_id", "score")


def _user_traits(impressions: DataFrame) -> DataFrame:
    segment = explode(audience_segments("custom_targeting")).alias("value")
    segments = impressions.select("user_id", lit("segment").alias("kind"), segment)
    sites = impressions.select("user_id", lit("site"), "site_domain").dropna()
    trait = xxhash64("kind", "value").alias("trait")
    return segments.union(sites).select("user_id", trait).distinct()
