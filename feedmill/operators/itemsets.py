"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
)

from feedmill.operators.joins import JoinSide, join_unique
from feedmill.workspace import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets (``items``) whose support (``baskets``) is at least ``min_count``.

    ``basket_items`` has one row per ``basket`` and ``item``. Itemsets grow by one item per level.
    Each basket is projected to the suffix that can still extend a frequent prefix, and identical
    projections are merged with a count. MLlib's FP-growth has no size limit, so a few baskets
    sharing thirty items would make it enumerate a billion itemsets.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = JoinSide(item_counts.filter(col("baskets") >= min_count))
    levels = [frequent_items.rows.select(array("item").alias("items"), "baskets")]
    projections = (
        frequent_items.join_to(basket_items, ["item"], "semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("baskets"))
    )
    for size in range(2, max_size + 1):
        projections = materialize(_extend_prefixes(projections))
        frequent_sets = materialize(
            projections.select("prefix", explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_count)
        )
        items = concat("prefix", array("item"))
        levels.append(frequent_sets.select(items.alias("items"), "baskets"))
        if size < max_size:
            projections = _keep_frequent(projections, frequent_sets)
    return reduce(DataFrame.unionByName, levels)


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix item, keeping the items after it as the new suffix."""
    exploded = projections.select("*", posexplode("rest").alias("place", "item"))
    return (
        exploded.filter(col("place") + 1 < F.size("rest"))
        .groupBy(
            concat("prefix", array("item")).alias("prefix"),
            F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _keep_frequent(projections: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Prune suffix items that do not form a frequent itemset with their prefix."""
    extensions = frequent_sets.groupBy("prefix").agg(
        collect_list("item").alias("followers")
    )
    extendable = extensions.filter(F.size("followers") > 1)
    return join_unique(projections, extendable, ["prefix"], "inner").select(
        "prefix",
        sort_array(array_intersect("followers", "rest")).alias("rest"),
        "baskets",
    )
