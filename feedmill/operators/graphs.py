"""Iterative graph algorithms on edge tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from feedmill.operators.joins import JoinSide, join_unique
from feedmill.operators.skew import find_hot_keys, shuffle_partitions
from feedmill.workspace import materialize, materialize_table

# A multiple of both 2 and 3, so cycles of either length are in the same phase at each checkpoint.
_STEPS_PER_CHECKPOINT = 6
_LINKS_PER_TASK = 50_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and component ``size``."""
    joined = join_unique(nodes.select("node"), component_labels(edges), ["node"])
    labelled = materialize(joined.withColumn("label", coalesce("label", "node")))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_unique(labelled, components, ["label"]).select(
        "node", "component", "size"
    )


def component_labels(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return each non-isolated ``node`` with a representative of its component as ``label``.

    ``edges`` has columns ``a`` and ``b``. In each pass, every node picks the lowest-ordered of
    itself and its neighbours as leader, and the graph is contracted. The first pass orders by node
    id, which resolves cliques and stars centred on their minimum node. Later passes order by hash,
    which halves even a long chain, so the number of passes is logarithmic and each is cheaper than
    the last. If given, ``finish`` labels the remaining graph once its edges fit in a single task.
    """
    mappings: list[DataFrame] = []
    edges = _simple_graph(edges)
    while edges.count() > (_LINKS_PER_TASK if finish else 0):
        leaders = JoinSide(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(leaders.rows)
        endpoints = edges.select(explode(array("a", "b")).alias("node"))
        hot_keys = () if leaders.fits_broadcast else find_hot_keys(endpoints, ["node"])
        for _ in range(2):
            joined = leaders.join_to(
                edges.toDF("node", "b"), ["node"], hot_keys=hot_keys
            )
            edges = joined.select("b", "leader").toDF("a", "b")
        edges = _simple_graph(edges)

    labels = (
        finish(edges)
        if finish
        else (mappings.pop() if mappings else edges).toDF("node", "label")
    )
    for leaders in reversed(mappings):
        joined = join_unique(leaders, labels.toDF("leader", "label"), ["leader"])
        labels = joined.select("node", coalesce("label", "leader").alias("label"))
    return labels


def _simple_graph(edges: DataFrame) -> DataFrame:
    loop_free = edges.filter(col("a") != col("b"))
    normalized = loop_free.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_table(normalized.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    leader = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", sort_key("leader")).alias("leader")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-null ``node`` within relative error ``tolerance``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. A dangling node
    (one with no outgoing edges) distributes its score over all nodes. That scales every score by
    the same factor, so it is handled by the final step, which normalizes the scores to sum to 1.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out")
    )
    node_side = JoinSide(nodes.select("node").join(out_weights, "node", "left"))
    links = materialize_table(_links(node_side, edges))
    if node_side.fits_broadcast:
        # Partition by target to avoid a shuffle per step. In-degree is bounded by the node count.
        num_partitions = min(
            links.count() // _LINKS_PER_TASK + 1, shuffle_partitions(links)
        )
        links = links.repartition(num_partitions, "target")
    try:
        links.persist().count()
        scores = _iterate_until_converged(links, node_side, damping, tolerance)
    finally:
        links.unpersist()
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )


def _iterate_until_converged(
    links: DataFrame, nodes: JoinSide, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until the scores converge."""
    teleport = (1 - damping) / max(nodes.count, 1)
    new_score = teleport + damping * F.sum(col("share") * col("score"))
    hot_keys = () if nodes.fits_broadcast else find_hot_keys(links, ["node"])

    def propagate_scores(scores: DataFrame) -> DataFrame:
        # Scores are the same size as the node table, so if that can be broadcast, they can too.
        if nodes.fits_broadcast:
            contributions = links.join(broadcast(scores), "node")
        else:
            contributions = JoinSide(scores).join_to(links, ["node"], "inner", hot_keys)
        return contributions.groupBy("target").agg(new_score).toDF("node", "score")

    scores = nodes.rows.select("node", lit(1 / max(nodes.count, 1)).alias("score"))
    slowest_decay = damping**_STEPS_PER_CHECKPOINT
    prev_delta = math.inf
    while True:
        previous = scores
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = propagate_scores(scores)
        scores = materialize_table(scores)
        delta = (
            _weighted_sum(scores, 1, previous, -1).agg(F.max(F.abs("score"))).first()[0]
            or 0.0
        )
        # Every score is a positive combination of teleport terms. Once no score changes by more
        # than a fraction of the teleport term, that fraction also bounds each relative error.
        if delta <= teleport * tolerance / 2:
            return scores
        # Error in closed cycles decays only at the damping rate, so extrapolate to the limit.
        if delta > 0.8 * slowest_decay * prev_delta:
            factor = slowest_decay / (1 - slowest_decay)
            scores, delta = (
                _weighted_sum(scores, 1 + factor, previous, -factor),
                math.inf,
            )
        prev_delta = delta


def _weighted_sum(
    a: DataFrame, a_weight: float, b: DataFrame, b_weight: float
) -> DataFrame:
    """Return the per-node weighted sum of two score tables."""
    unioned = a.withColumn("weight", lit(a_weight)).union(
        b.withColumn("weight", lit(b_weight))
    )
    return unioned.groupBy("node").agg(
        F.sum(col("weight") * col("score")).alias("score")
    )


def _links(nodes: JoinSide, edges: DataFrame) -> DataFrame:
    """Return transition probabilities (``share``), plus zero-weight self-loops to keep all nodes."""
    joined = nodes.join_to(edges.withColumnRenamed("source", "node"), ["node"])
    transitions = joined.select(
        "node", "target", (col("weight") / col("out")).alias("share")
    )
    return transitions.union(nodes.rows.select("node", "node", lit(0.0)))
