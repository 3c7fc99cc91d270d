"""Shard assignment that balances bytes, tokens and rows together using vector bin packing.

Each group of identical texts is a vector of these three loads, normalized by the corpus totals.
Groups are assigned largest first: among the shards with enough byte capacity, a group goes to the
one whose remaining capacity has the highest dot product with its vector. The few heavy groups are
assigned first, in a single pass. The rest are hash-partitioned into blocks, and each block fills a
proportional share of the remaining capacity, so blocks can be processed independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from feedmill.functions.values import constant_array
from feedmill.llm.batches import ship_library, text_as_bytes
from feedmill.operators.joins import JoinSide
from feedmill.operators.ordering import row_index
from feedmill.workspace import materialize_table

GROUPS_PER_BLOCK = 8192

_LOAD_COLUMNS = ("size", "tokens", "rows")
# A group is heavy if any load reaches this fraction of a shard, so at most 3 * 64 exist per shard.
_HEAVY_FRACTION = 1 / 64
_PARTS_PER_SHARD = 16


def assign_shards(
    documents: DataFrame,
    shards: int,
    tokens: Column | None = None,
    weights: Sequence[float] = (8.0, 1.0, 1.0),
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` per document.

    ``size`` is the text's byte length plus one for a terminator. ``tokens`` is an optional column
    of exact token counts, with nulls treated as 0; it defaults to the word count. ``weights`` sets
    the relative importance of bytes, tokens and rows when they cannot all be balanced. Slots are
    numbered from 0 within each shard, ordered by ``doc_id``.

    Identical texts, including null and empty ones, share a shard unless their total bytes exceed
    the target shard size, in which case the group is salted by ``doc_id``. Texts are read once and
    never shuffled.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(documents.sparkSession)
    tokens = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    items = materialize_table(
        documents.select(
            "doc_id",
            (octet_length(text_as_bytes()).cast("long") + 1).alias("size"),
            coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
            crc32(text_as_bytes()).alias("text_crc32"),
            # Hash collisions are harmless: the colliding texts just share a shard.
            xxhash64(text_as_bytes()).alias("group"),
        )
    )
    totals = [max(total or 0, 1) for total in _sum_loads(items).first()]
    items = _split_oversized(items, totals[0] / shards)
    groups = materialize_table(_sum_loads(items, "group"))
    shard_map = materialize_table(
        _place_groups(groups, totals, weights, shards, groups_per_block)
    )

    row_counts = dict(shard_map.groupBy("shard").sum("rows").collect())
    shard_offsets = np.cumsum(
        [0, *(row_counts.get(shard, 0) for shard in range(shards))]
    ).tolist()
    assigned = (
        JoinSide(shard_map.drop("rows"), is_stored=True)
        .join_to(items, ["group"])
        .drop("group")
    )
    indexed = row_index(assigned, ["shard", "doc_id", "text_crc32"], "slot")
    shard_offset = get(constant_array(shard_offsets, LongType()), "shard")
    return indexed.withColumn("slot", col("slot") - shard_offset)


def place_by_dot_product(
    vectors: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's assigned bin and the remaining capacity. Ties go to the first bin.

    The first dimension is the binding constraint: a vector goes to a bin with enough capacity in
    that dimension or, if there is none, to the bin with the smallest shortfall.
    """
    bins = np.empty(len(vectors), np.int32)
    remaining = capacity.copy()
    for item in np.argsort(-vectors.sum(axis=1), kind="stable"):
        fits = remaining[:, 0] >= min(vectors[item, 0], remaining[:, 0].max())
        bins[item] = best_bin = np.where(
            fits, remaining @ vectors[item], -np.inf
        ).argmax()
        remaining[best_bin] -= vectors[item]
    return bins, remaining


def _sum_loads(items: DataFrame, *keys: str) -> DataFrame:
    sums = items.groupBy(*keys).agg(F.sum("size"), F.sum("tokens"), count("*"))
    return sums.toDF(*keys, *_LOAD_COLUMNS)


def _split_oversized(items: DataFrame, shard_bytes: float) -> DataFrame:
    """Salt groups larger than a shard into small parts. There are fewer such groups than shards."""
    oversized = _sum_loads(items, "group").filter(col("size") > shard_bytes)
    group_key = col("group")
    for key, size in oversized.select("group", "size").collect():
        salt = pmod(
            xxhash64("doc_id"), lit(math.ceil(size / shard_bytes * _PARTS_PER_SHARD))
        )
        group_key = when(col("group") == key, xxhash64("group", salt)).otherwise(
            group_key
        )
    return items.withColumn("group", group_key)


def _place_groups(
    groups: DataFrame,
    totals: Sequence[int],
    weights: Sequence[float],
    shards: int,
    groups_per_block: int,
) -> DataFrame:
    """Assign each group to a shard and return ``group``, ``rows`` and ``shard``."""
    scale = np.sqrt(weights)

    def to_vectors(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in _LOAD_COLUMNS])
            / totals
            * scale
        )

    def with_shards(table: pa.Table, shard_ids: np.ndarray) -> pa.Table:
        return table.select(["group", "rows"]).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    largest_share = greatest(
        *(col(name) / total for name, total in zip(_LOAD_COLUMNS, totals))
    )
    is_heavy = largest_share >= _HEAVY_FRACTION / shards
    heavy = groups.filter(is_heavy).toArrow().sort_by("group")
    heavy_shards, remaining = place_by_dot_product(
        to_vectors(heavy), np.tile(scale / shards, (shards, 1))
    )
    free_capacity = np.maximum(remaining, np.finfo(float).tiny)
    capacity_shares = free_capacity / free_capacity.sum(axis=0)

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        loads = to_vectors(block)
        # Rotate the tie-breaking order per block so that small imbalances do not accumulate.
        shard_order = np.roll(np.arange(shards), block["block"][0].as_py())
        bins, _ = place_by_dot_product(
            loads, capacity_shares[shard_order] * loads.sum(axis=0)
        )
        return with_shards(block, shard_order[bins])

    schema = "group long, rows long, shard int"
    n_blocks = max(1, math.ceil(groups.count() / groups_per_block))
    light = groups.filter(~is_heavy).withColumn("block", pmod("group", lit(n_blocks)))
    assigned_heavy = groups.sparkSession.createDataFrame(
        with_shards(heavy, heavy_shards), schema
    )
    return (
        light.groupBy("block").applyInArrow(assign_block, schema).union(assigned_heavy)
    )
