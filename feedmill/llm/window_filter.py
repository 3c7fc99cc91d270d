"""Single-scan prefilter that rules out texts with no n-gram overlap with a benchmark of any size.

The hashes of all benchmark word windows go into a Bloom filter, whose size is capped so that it can
be broadcast. For benchmarks beyond a few hundred megabytes the false positive rate rises, but there
are never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, collect_set, zeroifnull

from feedmill.llm.batches import (
    apply_text_udf,
    map_batches,
    map_texts,
    text_as_bytes,
    iter_text_chunks,
)
from feedmill.llm.words import ALPHANUMERIC, TokenizedTexts, mix64

MAX_FILTER_BYTES = 2**26

# At one filter byte per benchmark byte, the false positive rate is about one in a million windows.
_NUM_PROBES = 8


def may_contain_window(
    items: DataFrame, window_size: int, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Flag a ``text`` containing ``window_size`` consecutive words of an item, or a whole shorter item.

    False positives are rare. The result is false for a null text or one without words.
    """
    texts = items.select(text_as_bytes())
    lengths, total_bytes = _measure_windows(texts, window_size)
    bloom_filter = _build_bloom_filter(
        texts, window_size, min(total_bytes, max_bytes) // 8 + 1
    )
    broadcast_filter = items.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(candidates: pa.Array) -> Sequence:
        words = _words(candidates)
        passes = np.zeros(len(candidates), bool)
        for length in lengths:
            hashes = words.ngrams(length)
            starts = np.flatnonzero(words.remaining >= length)
            for probe in range(_NUM_PROBES):
                cell_indices, masks = _bit_positions(
                    hashes[starts], probe, len(broadcast_filter.value)
                )
                starts = starts[(broadcast_filter.value[cell_indices] & masks) != 0]
            passes[words.owners[starts]] = True
        return [passes]

    return apply_text_udf(items.sparkSession, probe_filter, "passes boolean")["passes"]


def window_starts(items: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return the word index where each window starts. An item shorter than a window counts as one."""
    is_first = items.remaining == items.counts[items.owners]
    return np.flatnonzero((items.remaining >= window_size) | is_first)


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ALPHANUMERIC, lower=True)


def _measure_windows(texts: DataFrame, window_size: int) -> tuple[list[int], int]:
    """Return the distinct window lengths and the total size of the items in bytes."""

    def measure_batch(items: pa.Array) -> Sequence:
        words = _words(items)
        return np.minimum(words.counts, window_size), np.diff(words.text_starts)

    item_stats = map_texts(
        texts, measure_batch, "length long, size long", keep=[]
    ).filter("length > 0")
    return item_stats.agg(collect_set("length"), zeroifnull(F.sum("size"))).first()


def _build_bloom_filter(
    texts: DataFrame, window_size: int, cell_count: int
) -> np.ndarray:
    def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        cells = np.zeros(cell_count, np.int64)
        for chunk in iter_text_chunks(batches):
            words = _words(chunk["text"])
            hashes = words.ngrams(window_size)[window_starts(words, window_size)]
            for probe in range(_NUM_PROBES):
                np.bitwise_or.at(cells, *_bit_positions(hashes, probe, cell_count))
        yield np.flatnonzero(cells), cells[cells != 0]

    partial_filters = map_batches(texts, build_partial_filter, "cell long, bits long")
    cell_indices, bits = (
        partial_filters.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    )
    cells = np.zeros(cell_count, np.int64)
    cells[cell_indices.to_numpy()] = bits.to_numpy()
    return cells


def _bit_positions(
    hashes: np.ndarray, probe: int, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit cell and its bit mask for the given probe."""
    mixed = mix64(hashes + probe)
    return ((mixed >> 6) % cell_count).view(np.int64), (1 << (mixed & 63)).view(
        np.int64
    )
