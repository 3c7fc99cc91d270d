"""Partitioning of a corpus into regions for the pivot join. No similar pair spans two regions.

Pivots can only distinguish texts that overlap with them, and nearly all pairs in a corpus are
disjoint. Shingle sets are therefore first connected by the signatures that similar sets must share.
A region that is too large for one task, for example because of shared boilerplate, is
repartitioned using the rarest shingles of each set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    row_number,
    sort_array,
    xxhash64,
)

from feedmill.llm.batches import map_batches, map_texts
from feedmill.llm.shingles import Similarity
from feedmill.operators.graphs import component_labels
from feedmill.operators.skew import find_hot_keys, is_hot
from feedmill.workspace import materialize_table


def assign_regions(keys: DataFrame) -> DataFrame:
    """Assign a ``region`` (connected component) to each ``set_no`` that shares a ``key``.

    Each key's leader is its smallest ``set_no``, and each set is assigned to its smallest leader.
    This resolves most regions, leaving only leaders that share a set to be merged. A hot key is its
    own leader, which avoids shuffling its sets to one partition. Other columns are treated as
    attributes of the set and pass through.
    """
    is_hot_key = is_hot(["key"], find_hot_keys(keys, ["key"]))
    by_key = Window.partitionBy("key")
    bounds = {
        "leader": F.min("set_no").over(by_key),
        "last": F.max("set_no").over(by_key),
    }
    cold_leaders = (
        keys.filter(~is_hot_key)
        .withColumns(bounds)
        .filter("leader != last")
        .drop("last")
    )
    key_leaders = cold_leaders.union(
        keys.filter(is_hot_key).withColumn("leader", col("key"))
    )
    set_columns = keys.drop("key").columns
    leaders = sort_array(collect_set("leader"))
    set_leaders = materialize_table(
        key_leaders.groupBy(*set_columns).agg(leaders.alias("leaders"))
    )
    min_leader = col("leaders")[0]
    edges = set_leaders.select(min_leader.alias("a"), explode("leaders").alias("b"))
    labels = materialize_table(component_labels(edges, finish=_union_find))
    labelled = set_leaders.join(labels, min_leader == col("node"), "left")
    return labelled.select(*set_columns, coalesce("label", min_leader).alias("region"))


def refine_regions(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Split regions by prefix filtering on the rarest shingles, dropping members that cannot match.

    A similar set lacks at most ``100 - percent`` percent of a set's shingles. If each prefix holds
    one more shingle than that, rarest first, the rarest shared shingle appears in both prefixes.
    """

    def extract_shingles(texts: pa.Array) -> Sequence:
        return [[shingles.view(np.int64) for shingles in similarity.sets(texts)]]

    members = materialize_table(
        members.withColumn("set_no", monotonically_increasing_id())
    )
    sets = map_texts(
        members, extract_shingles, "shingles array<long>", ["region", "set_no"]
    )
    exploded = sets.select("region", "set_no", explode("shingles").alias("shingle"))
    keys = exploded.select("set_no", xxhash64("region", "shingle").alias("key"))
    shared_key_counts = materialize_table(
        keys.groupBy("key").count().filter(col("count") > 1)
    )
    by_frequency = Window.partitionBy("set_no").orderBy("count", "key")
    set_window = by_frequency.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    keys_with_counts = keys.join(shared_key_counts, "key", "left").fillna(1, ["count"])
    ranked = keys_with_counts.select(
        "*",
        (row_number().over(by_frequency) - 1).cast("long").alias("rarer"),
        count("*").over(set_window).alias("size"),
        avg("count").over(set_window).alias("typical"),
    )
    in_prefix = 100 * col("rarer") <= (100 - similarity.percent) * col("size")
    prefix_keys = ranked.filter(in_prefix & (col("count") > 1)).select(
        "set_no", "key", "typical"
    )
    regions = assign_regions(materialize_table(prefix_keys))
    return (
        members.select("set_no", "node", "text").join(regions, "set_no").drop("set_no")
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for batch in batches:
            for a, b in zip(*batch.to_pydict().values()):
                parents[find_root(a)] = find_root(b)
        yield list(parents), [find_root(node) for node in parents]

    return map_batches(edges.coalesce(1), label_components, "node long, label long")
