"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

``tokenize_and_split`` produces the pieces, ``pack_pieces`` assigns each a sequence and offset, and
``assemble_sequences`` concatenates their token ids. A document that fits a window is never split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.batches import (
    binary_array,
    map_batches,
    ship_library,
    text_as_bytes,
    iter_text_chunks,
)
from feedmill.llm.encoding import ENCODING_CHUNK_BYTES, load_encoder
from feedmill.operators.joins import JoinSide
from feedmill.operators.skew import find_hot_keys, is_hot
from feedmill.workspace import materialize_table

# Each block wastes about half a window on its last sequence; at this size that is one in thousands.
PIECES_PER_BLOCK = 8192

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "row long, sequence_id long, offset long"
_SEQUENCE_BITS = 32


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and a remainder.

    Each piece has ``doc_id``, its ``start`` offset in the document, ``length``, ``doc_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only ``end_id``.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = load_encoder(tokenizer_path).encode(chunk["text"], end_id)
            n_tokens = np.diff(offsets)
            n_pieces = (n_tokens + window - 1) // window
            doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            starts = (
                np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
            ) * window
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            id_bytes = binary_array(ids.astype("<u4", copy=False), 4 * bounds)
            yield chunk["doc_id"].take(doc_idx), starts, np.diff(bounds), n_tokens[
                doc_idx
            ], id_bytes

    return map_batches(
        documents.select("doc_id", text_as_bytes()), split_documents, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, window: int, pieces_per_block: int = PIECES_PER_BLOCK
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Other columns pass
    through, and any existing placement is overwritten. Pieces are hash-partitioned into blocks of
    about ``pieces_per_block``, so each block reflects the corpus's length distribution, and blocks
    are packed in parallel. Ties on length are broken by ``doc_id`` and ``start``. Sequence ids are
    unique but not consecutive. Packing uses only those three columns and joins the placements back
    afterwards, so no task has to collect a block's token ids.
    """
    ship_library(pieces.sparkSession)
    columns = struct("*").alias("piece"), monotonically_increasing_id().alias("row")
    indexed = materialize_table(pieces.drop("sequence_id", "offset").select(*columns))
    sizes = indexed.select("piece.doc_id", "piece.start", "piece.length", "row")
    n_blocks = max(1, math.ceil(indexed.count() / pieces_per_block))
    key = ["doc_id", "start"]
    salt = when(
        is_hot(key, find_hot_keys(sizes, key) if n_blocks > 1 else []), col("row")
    )
    bucketed = sizes.withColumn("block", pmod(xxhash64(*key, salt), lit(n_blocks)))
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in (*key, "row")),
    ]

    def pack_block(block: pa.Table) -> pa.Table:
        ordered = block.sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(ordered["length"].to_pylist(), window)
        sequence_ids += block["block"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {"row": ordered["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    placements = JoinSide(
        bucketed.groupBy("block").applyInArrow(pack_block, _PLACEMENT_SCHEMA)
    )
    packed = placements.join_to(indexed, ["row"], hot_keys=())
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Build a row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    ``ids`` is padded to ``window`` tokens unless the sequence length is a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    size = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, 4 * size, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def pack_best_fit(lengths: Sequence[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order using best fit; return their sequence ids and offsets."""
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        if not length or not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not suit a window of {window}"
            )
        if best_fit := open_sequences.take(length):
            sequence_id, capacity = best_fit
        else:
            sequence_id = n_sequences
            capacity = window
            n_sequences = n_sequences + 1
        sequence_ids[i], offsets[i] = sequence_id, window - capacity
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node holds its subtree maximum."""

    def __init__(self, window: int):
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._set_leaf(capacity, capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and capacity, or None if no sequence fits."""
        if self._most_room[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node = node // 2
