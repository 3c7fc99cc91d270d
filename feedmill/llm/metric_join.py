"""Distributed Jaccard similarity join: partition regions by pivots until each fits in a task.

Each member has a ``region``, a ``node`` id of any type, its ``text``, and a ``typical`` score for
how representative it is of its neighborhood. Oversized regions are recursively partitioned into
Voronoi cells with windows (see ``voronoi``). If pivots do not shrink a region, it is split into
blocks and each host block is compared with every other block. Both strategies are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedmill.llm.batches import map_batches
from feedmill.llm.shingles import Similarity
from feedmill.llm.voronoi import NUM_PIVOTS, Region, voronoi_cells
from feedmill.llm.words import run_starts
from feedmill.operators.joins import join_unique
from feedmill.operators.ordering import top_per_group
from feedmill.workspace import materialize_table

_BYTES_PER_MEMBER = 256
_MAX_SPLIT_RATIO = 0.75


def estimate_member_bytes() -> Column:
    """Estimate a member's contribution to the size of a task, in bytes."""
    return octet_length("text").cast("long") + _BYTES_PER_MEMBER


def join_small_regions(
    members: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the edges (``a``, ``b``) between similar nodes in regions that each fit in a task.

    Members also need a ``host`` flag. The same edge may be found in several regions. With
    ``spanning``, ``a`` is instead the smallest node connected to ``b`` within the region.
    """

    def join_region(region: pa.Table) -> Sequence:
        shingle_sets = similarity.sets(region["text"].combine_chunks())
        pairs = Region(shingle_sets, similarity, spanning).join(
            region["host"].to_numpy()
        )
        return [
            region["node"].combine_chunks().take(endpoints) for endpoints in pairs.T
        ]

    node_type = _node_type(members)
    projected = members.select("region", "node", "host", "text")
    return _map_regions(projected, join_region, f"a {node_type}, b {node_type}")


def join_large_regions(
    members: DataFrame, similarity: Similarity, spanning: bool, task_bytes: int
) -> DataFrame:
    """Return the edges (``a``, ``b``) between similar nodes in regions of any size."""
    is_host, weight = F.col("host"), F.col("weight")
    null_pivot = lit(None).cast(_node_type(members))
    infinity = lit(float("inf"))
    initial_cols = {"host": lit(True), "linked_pivot": null_pivot, "before": infinity}
    members = members.withColumns(initial_cols)
    cost = weight * F.col("host_weight").cast("double")
    should_split = (F.col("host_weight") > task_bytes) & (
        cost < _MAX_SPLIT_RATIO * F.col("before")
    )
    tiles, pivot_edges = [], []
    for level in count():
        with_stats = materialize_table(
            _with_region_stats(members).filter(F.col("host_weight") > 0)
        )
        tiles.append(_tile_regions(with_stats.filter(~should_split), task_bytes))
        oversized = with_stats.filter(should_split).withColumn("before", cost)
        if oversized.isEmpty():
            break
        pivot_order = [
            F.col("node") != F.col("centre"),
            ~is_host,
            xxhash64("node", lit(level)),
        ]
        pivots = top_per_group(oversized, ["region"], pivot_order, NUM_PIVOTS)
        members = materialize_table(
            _divide(oversized, pivots, similarity, spanning, task_bytes)
        )
        pivot_edges.append(members.select("linked_pivot", "node").dropna())
    tile_edges = join_small_regions(
        reduce(DataFrame.union, tiles), similarity, spanning
    )
    return reduce(DataFrame.union, pivot_edges, tile_edges)


def _node_type(members: DataFrame) -> str:
    return members.schema["node"].dataType.simpleString()


def _with_region_stats(members: DataFrame) -> DataFrame:
    """Add each region's ``weight``, ``host_weight`` and most representative node (``centre``).

    Members linked to their cell's pivot are already connected through it. If the unlinked members
    total fewer bytes than the hosts, they become the hosts instead, so a large cluster of near
    duplicates has few or no hosts.
    """
    is_unlinked = F.col("linked_pivot").isNull()
    region_stats = members.groupBy("region").agg(
        F.sum(estimate_member_bytes()).alias("weight"),
        F.sum(estimate_member_bytes() * F.col("host").cast("int")).alias("host_weight"),
        F.sum(estimate_member_bytes() * is_unlinked.cast("int")).alias("loose_weight"),
        max_by("node", "typical").alias("centre"),
    )
    is_host = when(F.col("loose_weight") < F.col("host_weight"), is_unlinked).otherwise(
        F.col("host")
    )
    host_cols = {"host": is_host, "host_weight": least("host_weight", "loose_weight")}
    return join_unique(members, region_stats, ["region"]).withColumns(host_cols)


def _count_blocks(size_bytes: Column, task_bytes: int) -> Column:
    return ceil(size_bytes / task_bytes)


def _divide(
    members: DataFrame,
    pivots: DataFrame,
    similarity: Similarity,
    spanning: bool,
    task_bytes: int,
) -> DataFrame:
    """Assign members to Voronoi cells, replicating each region's pivots to all of its blocks."""
    n_blocks = _count_blocks(F.col("weight"), task_bytes)
    bucketed = members.withColumns(
        {"block": pmod(xxhash64("node"), n_blocks), "rank_no": lit(0)}
    )
    replicated_pivots = pivots.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    passthrough_cols = ["parent", "node", "text", "typical", "before"]
    rows = bucketed.unionByName(replicated_pivots).withColumnRenamed("region", "parent")

    def assign_cells(block: pa.Table) -> Sequence:
        ranks = block["rank_no"].to_numpy()
        member_rows, pivot_rows = np.split(
            np.argsort(ranks), [np.count_nonzero(ranks == 0)]
        )
        if not len(member_rows):
            return [[]] * (len(passthrough_cols) + 3)
        region = Region(
            similarity.sets(block["text"].combine_chunks()), similarity, spanning
        )
        distances, link_masks = zip(
            *(region.measure(pivot, member_rows) for pivot in pivot_rows)
        )
        is_host = block["host"].to_numpy()[member_rows]
        cells, host_masks = zip(
            *voronoi_cells(np.transpose(distances), is_host, similarity.radius)
        )
        cell_ids = np.repeat(np.arange(len(cells)), [len(cell) for cell in cells])
        indices = np.concatenate(cells)
        # The last cell holds the outliers far from every pivot, so it has no pivot to link to.
        is_linked = (
            np.array([*link_masks, np.zeros(len(member_rows), bool)])[cell_ids, indices]
            & spanning
        )
        pivot_nodes = block["node"].take(
            pa.array(np.append(pivot_rows, 0)[cell_ids], mask=~is_linked)
        )
        columns = [
            *block.select(passthrough_cols).take(member_rows[indices]).columns,
            pivot_nodes,
        ]
        return (
            *(col.combine_chunks() for col in columns),
            cell_ids,
            np.concatenate(host_masks),
        )

    schema = (
        f"parent long, node {_node_type(members)}, text binary, typical double, before double, "
        f"linked_pivot {_node_type(members)}, cell long, host boolean"
    )
    keyed = rows.select(
        xxhash64("parent", "block").alias("region"),
        *passthrough_cols,
        "host",
        "rank_no",
    )
    assigned = _map_regions(keyed, assign_cells, schema)
    return assigned.withColumn("region", xxhash64("parent", "cell")).drop(
        "parent", "cell"
    )


def _tile_regions(members: DataFrame, task_bytes: int) -> DataFrame:
    """Split regions into tiles of at most two blocks that together cover every host-member pair."""
    is_host = F.col("host")
    host_weight = F.col("host_weight")
    n_host_blocks = _count_blocks(host_weight, task_bytes)
    n_non_host_blocks = _count_blocks(F.col("weight") - host_weight, task_bytes)
    node_hash = xxhash64("node")
    non_host_block = n_host_blocks + pmod(node_hash, n_non_host_blocks)
    block = when(is_host, pmod(node_hash, n_host_blocks)).otherwise(non_host_block)
    targets = sequence(
        lit(0), n_host_blocks + when(is_host, n_non_host_blocks).otherwise(0) - 1
    )
    replicated = members.select(
        "region", "node", "text", block.alias("own"), explode(targets).alias("met")
    )
    tile_id = xxhash64("region", least("own", "met"), greatest("own", "met"))
    return replicated.withColumns(
        {"region": tile_id, "host": F.col("own") <= F.col("met")}
    )


def _map_regions(
    members: DataFrame, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each region and return its output columns as a DataFrame.

    Most regions contain just two texts, so they are sent to Python in batches, not individually.
    """

    def iter_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            region_ids = batch["region"].to_numpy()
            starts = run_starts(region_ids).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield region_ids[start], batch.slice(start, end - start)

    def apply_per_region(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, region_slices in groupby(iter_slices(batches), key=lambda pair: pair[0]):
            yield func(pa.Table.from_batches(batch for _, batch in region_slices))

    partitioned = members.repartition("region").sortWithinPartitions("region", "node")
    return map_batches(partitioned, apply_per_region, schema)
