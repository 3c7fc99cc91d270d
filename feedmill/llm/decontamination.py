"""Benchmark contamination detection using a prefix-filtered set containment join.

Each benchmark item is split into sliding word windows, each represented by its set of shingles. A
document can contain a window only if it contains all of those shingles, so with shingles ordered
by corpus frequency, the join prefix is just the rarest one. That shingle's offset in the window
determines the candidate span in the document. Candidates that cross a document boundary are
dropped, and the rest are verified word by word.

The benchmark side is broadcast in bounded-size blocks to avoid shuffling text. One block is matched
against the full corpus; any others are matched only against texts that pass ``window_filter``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from feedmill.llm.batches import (
    apply_text_udf,
    map_batches,
    text_as_bytes,
    iter_text_chunks,
)
from feedmill.llm.window_filter import may_contain_window, window_starts
from feedmill.llm.words import ALPHANUMERIC, TokenizedTexts, run_starts, sorted_unique
from feedmill.operators.joins import join_unique
from feedmill.workspace import materialize_table

WINDOW_WORDS = 13
BLOCK_BYTES = 2**23

_SHINGLE_WORDS = 3
_FILTER_BITS = 22
_ITEM_BUCKETS = 2**16
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or overwrite the ``n_words``, ``hit_words`` and ``item_ids`` columns of ``documents``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. ``hit_words``
    holds the positions of words covered by a match of any ``window`` consecutive words of an item,
    or of an entire shorter item. ``item_ids`` holds the distinct ids of the matched items, sorted
    as strings. Null text is treated as empty in both ``documents`` and ``benchmark`` (``item_id``,
    ``text``). An item with a null id contributes to ``hit_words`` but not to ``item_ids``.

    The corpus is scanned twice for a benchmark of up to ``block_bytes``. A larger benchmark adds
    a fixed number of scans, regardless of its block count.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    *extra_blocks, last_block = _split_into_blocks(benchmark, block_bytes)
    annotated = documents.withColumn("hit_words", _hits(documents, last_block, window))
    fields = "n_words", "hit_words", "item_ids"
    annotated = annotated.withColumns({name: col("hit_words")[name] for name in fields})
    if not extra_blocks:
        return annotated

    digest = unhex(sha2(text_as_bytes(), 256)).alias("digest")
    flagged = documents.select(
        "text", may_contain_window(benchmark, window).alias("is_suspect")
    )
    candidates = materialize_table(flagged.filter("is_suspect").select("text"))
    block_hits = []
    for items in extra_blocks:
        hits = candidates.select(digest, _hits(candidates, items, window).alias("hits"))
        block_hits.append(
            materialize_table(hits.filter(F.size("hits.hit_words") > 0).distinct())
        )
    extra_hits = (
        reduce(DataFrame.union, block_hits).groupBy("digest").agg(collect_list("hits"))
    )
    keyed = annotated.select(digest, struct("*").alias("row"))
    joined = join_unique(keyed, extra_hits.toDF("digest", "more"), ["digest"])
    row = col("row")
    for name in fields[1:]:
        existing = col("row")[name]
        extra = flatten(col("more")[name])
        row = row.withField(
            name, coalesce(sort_array(array_union(existing, extra)), existing)
        )
    return joined.select(row.alias("row")).select("row.*")


def is_contaminated(min_percent: int = 5) -> Column:
    """Flag ``find_benchmark_passages`` rows with hits in at least ``min_percent`` of the words."""
    hit_count = F.size("hit_words").cast("long")
    return (hit_count > 0) & (100 * hit_count >= min_percent * col("n_words"))


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them by size into one or more ranges of hash buckets."""
    items = benchmark.select(col("item_id").cast("string"), text_as_bytes()).distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    bucket_sizes = items.groupBy(bucket.alias("bucket")).agg(
        F.sum(item_bytes).alias("size")
    )
    byte_offset = F.sum("size").over(Window.orderBy("bucket")) - col("size")
    bucket_blocks = bucket_sizes.withColumn("block", floor(byte_offset / block_bytes))
    ranges = (
        bucket_blocks.groupBy("block").agg(F.min("bucket"), F.max("bucket")).collect()
    )
    return [items.filter(bucket.between(low, high)) for _, low, high in ranges] or [
        items
    ]


def _hits(documents: DataFrame, items: DataFrame, window: int) -> Column:
    """Return each document's matches against one block of items as a ``_HITS_SCHEMA`` struct."""
    spark = documents.sparkSession
    block = items.toArrow()
    words = TokenizedTexts(block["text"].combine_chunks(), ALPHANUMERIC, lower=True)
    shingles = _ShingleTable(words, min(_SHINGLE_WORDS, window))
    counts = _count_in_corpus(documents, shingles)
    index = _WindowIndex(words, block["item_id"].to_pylist(), window, shingles, counts)
    index_bc = spark.sparkContext.broadcast(index)
    return apply_text_udf(
        spark, lambda texts: index_bc.value.search(texts), _HITS_SCHEMA
    )


class _ShingleTable:
    """Lookup table of distinct item shingles. An item shorter than ``size`` is a single shingle."""

    def __init__(self, items: TokenizedTexts, size: int):
        self.size = size
        is_start = (items.remaining >= size) | (
            items.remaining == items.counts[items.owners]
        )
        self.hashes = sorted_unique(items.ngrams(size)[is_start])
        self._lengths = sorted_unique(
            np.minimum(items.remaining[is_start], size)
        ).tolist()
        self._may_have = np.zeros(2**_FILTER_BITS, bool)
        self._may_have[self._filter_slots(self.hashes)] = True

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and shingle id of each match in ``words``."""
        positions = [np.empty(0, np.int64)]
        shingle_ids = [np.empty(0, np.int64)]
        for length in self._lengths:
            hashes = words.ngrams(length)
            starts = np.flatnonzero(self._may_have[self._filter_slots(hashes)])
            ids = np.searchsorted(self.hashes[:-1], hashes[starts])
            is_match = (self.hashes[ids] == hashes[starts]) & (
                words.remaining[starts] >= length
            )
            positions.append(starts[is_match])
            shingle_ids.append(ids[is_match])
        return np.concatenate(positions), np.concatenate(shingle_ids)

    @staticmethod
    def _filter_slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _count_in_corpus(documents: DataFrame, shingles: _ShingleTable) -> np.ndarray:
    """Count the occurrences of each shingle across all documents."""
    shingles_bc = documents.sparkSession.sparkContext.broadcast(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(len(shingles_bc.value.hashes), np.int64)
        for chunk in iter_text_chunks(batches):
            _, ids = shingles_bc.value.find(
                TokenizedTexts(chunk["text"], ALPHANUMERIC, lower=True)
            )
            np.add.at(counts, ids, 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partials = map_batches(
        documents.select(text_as_bytes()), count_shingles, "shingle long, count long"
    )
    shingle_ids, totals = partials.groupBy("shingle").sum("count").toArrow().columns
    counts = np.zeros(len(shingles.hashes), np.int64)
    counts[shingle_ids.to_numpy()] = totals.to_numpy()
    return counts


class _WindowIndex:
    """Inverted index of distinct item windows, keyed by each window's rarest shingle."""

    def __init__(
        self,
        items: TokenizedTexts,
        item_ids: Sequence[str | None],
        window: int,
        shingles: _ShingleTable,
        corpus_counts: np.ndarray,
    ):
        self._shingles = shingles
        self._item_ids = item_ids
        self._item_words = items.spelled(np.arange(len(items.starts)))

        starts = window_starts(items, window)
        window_hashes = items.ngrams(window)[starts]
        hash_order = np.argsort(window_hashes)
        group_starts = run_starts(window_hashes[hash_order])
        self._items = items.owners[starts[hash_order]]
        self._item_bounds = np.append(group_starts, len(starts))
        self._starts = starts[hash_order[group_starts]]
        self._lengths = np.minimum(items.remaining[self._starts], window)

        shingle_ids = np.searchsorted(shingles.hashes[:-1], items.ngrams(shingles.size))
        # A shingle's candidate count is the product of its frequencies on both sides of the join.
        costs = (corpus_counts[shingle_ids] + 1.0) * np.bincount(shingle_ids)[
            shingle_ids
        ]
        rarest = self._starts.copy()
        for offset in range(1, window - shingles.size + 1):
            positions = self._starts + np.clip(self._lengths - shingles.size, 0, offset)
            np.copyto(rarest, positions, where=costs[positions] < costs[rarest])
        self._prefix_offsets = rarest - self._starts
        self._by_prefix = np.argsort(shingle_ids[rarest])
        windows_per_prefix = np.bincount(
            shingle_ids[rarest], minlength=len(shingles.hashes)
        )
        self._prefix_bounds = np.concatenate([[0], np.cumsum(windows_per_prefix)])

    def search(self, texts: pa.Array) -> Sequence:
        """Match ``texts`` against the index and return the ``_HITS_SCHEMA`` columns."""
        words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        is_hit = np.zeros(len(words.starts), bool)
        windows_by_doc = defaultdict(set)
        for starts, window_ids in self._candidates(words):
            starts, window_ids = self._verified(words, starts, window_ids)
            for offset in range(self._lengths[window_ids].max(initial=0)):
                is_hit[starts[self._lengths[window_ids] > offset] + offset] = True
            for doc_idx, window_id in zip(
                words.owners[starts].tolist(), window_ids.tolist()
            ):
                windows_by_doc[doc_idx].add(window_id)
        hits = np.flatnonzero(is_hit)
        bounds = np.searchsorted(hits, words.bounds)
        positions = hits - np.repeat(words.bounds[:-1], np.diff(bounds))
        hit_words = pa.ListArray.from_arrays(
            bounds.astype(np.int32), positions.astype(np.int32)
        )
        item_ids = [
            self._ids_of(windows_by_doc.get(doc_idx, ()))
            for doc_idx in range(len(texts))
        ]
        return words.counts, hit_words, item_ids

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield starts and ids of in-bounds candidate windows, one per prefix match at a time."""
        positions, shingle_ids = self._shingles.find(words)
        cursors = self._prefix_bounds[shingle_ids]
        ends = self._prefix_bounds[shingle_ids + 1]
        while (has_next := cursors < ends).any():
            positions = positions[has_next]
            cursors = cursors[has_next]
            ends = ends[has_next]
            window_ids = self._by_prefix[cursors]
            offsets = self._prefix_offsets[window_ids]
            valid_start = positions - words.bounds[words.owners[positions]] >= offsets
            valid = valid_start & (
                words.remaining[positions] >= self._lengths[window_ids] - offsets
            )
            yield (positions - offsets)[valid], window_ids[valid]
            cursors = cursors + 1

    def _verified(
        self, words: TokenizedTexts, starts: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(self._lengths[window_ids].max(initial=0)):
            offsets = np.minimum(offset, self._lengths[window_ids] - 1)
            expected = self._item_words.take(self._starts[window_ids] + offsets)
            is_match = pc.equal(words.spelled(starts + offsets), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            window_ids = window_ids[is_match]
        return starts, window_ids

    def _ids_of(self, window_ids: Sequence[int]) -> list[str]:
        postings = (
            self._items[self._item_bounds[i] : self._item_bounds[i + 1]]
            for i in window_ids
        )
        item_indices = {
            idx for posting_list in postings for idx in posting_list.tolist()
        }
        return sorted({self._item_ids[idx] for idx in item_indices} - {None})
