"""Word shingle sets, Jaccard similarity thresholds and signatures for candidate generation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedmill.llm.words import TokenizedTexts, run_starts, sorted_unique


@dataclass(frozen=True)
class Similarity:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``words`` is
    one shingle; a text without words has none and matches nothing. Shingles are 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance of a match, plus a floating-point tolerance."""
        return (100 - self.percent) / 100 + 1e-9

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, using exact integer arithmetic."""
        return 100 * intersection_sizes >= self.percent * union_sizes

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(texts, lower=True)
        hashes = words.ngrams(self.words)
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        return [
            sorted_unique(hashes[start : start + count])
            for start, count in zip(words.bounds, counts)
        ]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys such that any two distinct matching sets share at least one.

        The hash space is bucketed by leading bits. Matching sets differ in at most k shingles, so
        if each emits signatures for its k + 1 largest buckets, one bucket is identical in both.
        A pair uses the bucketing of its larger set. A bucket holds several shingles from across
        the text, so unrelated texts rarely share a signature.
        """
        num_signatures = self._most_differences(len(shingles)) + 1
        if num_signatures == 1:
            return np.empty(0, np.int64)
        max_match_size = 100 * len(shingles) // self.percent
        signatures = []
        for bits in range(
            self._part_bits(len(shingles)), self._part_bits(max_match_size) + 1
        ):
            starts = run_starts(shingles >> (64 - bits))
            size_order = np.argsort(
                starts - np.append(starts[1:], len(shingles)), kind="stable"
            )
            signatures.append(
                np.add.reduceat(shingles, starts)[size_order[:num_signatures]] + bits
            )
            if len(starts) < num_signatures:
                # Sets with this few non-empty buckets may only have an empty bucket in common.
                signatures.append(np.array([bits], np.uint64))
        return np.concatenate(signatures).view(np.int64)

    def _most_differences(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent

    def _part_bits(self, size: int) -> int:
        """Return the number of leading bits that gives at least 1.5 buckets per signature."""
        return (3 * self._most_differences(size) // 2 + 1).bit_length()


class OverlapCounter:
    """Computes exact intersection sizes between shingle sets, which are indexed from 0.

    Each set is stored as its deviations from the shingles that a majority of the sets contain.
    Near-duplicates have few deviations regardless of their length, and the symmetric difference
    of two sets equals that of their deviations.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        num_sets = len(sets)
        set_ids = np.repeat(np.arange(num_sets), self.sizes)
        _, codes, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.with_any_other = np.bincount(
            set_ids[doc_freqs[codes] > 1], minlength=num_sets
        )

        is_majority = 2 * doc_freqs > num_sets
        majority_mask = is_majority[codes]
        is_missing = np.ones((num_sets, is_majority.sum()), bool)
        is_missing[
            set_ids[majority_mask], np.cumsum(is_majority)[codes[majority_mask]] - 1
        ] = False
        missing_set_ids, missing_columns = is_missing.nonzero()
        set_ids = np.concatenate([set_ids[~majority_mask], missing_set_ids])
        codes = np.concatenate(
            [codes[~majority_mask], np.flatnonzero(is_majority)[missing_columns]]
        )

        self._counts = np.bincount(set_ids, minlength=num_sets)
        self._deviations = np.split(
            codes[np.argsort(set_ids)], np.cumsum(self._counts[:-1])
        )
        self._deviators = set_ids[np.argsort(codes)]
        self._list_sizes = np.bincount(codes)
        self._list_ends = np.cumsum(self._list_sizes)

    def between(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``set_id`` with each set in ``other_ids``."""
        codes = self._deviations[set_id]
        sizes = self._list_sizes[codes]
        indices = np.arange(sizes.sum()) + np.repeat(
            self._list_ends[codes] - sizes.cumsum(), sizes
        )
        shared_counts = np.bincount(
            self._deviators[indices], minlength=len(self.sizes)
        )[other_ids]
        differences = self._counts[set_id] + self._counts[other_ids] - 2 * shared_counts
        return (self.sizes[set_id] + self.sizes[other_ids] - differences) // 2
